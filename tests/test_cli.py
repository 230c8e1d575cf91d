"""End-to-end CLI tests, from file ingestion to reports. All names and malformed values are synthetic."""

import json

import pytest

from staylake.cli import main
from staylake.cli.reports import FILE_AUDITS, REPORTS
from staylake.feeds import BOOKINGS
from staylake.plans.warehouse import Warehouse
from staylake.sources.landing import LandingArea
from staylake.streaming.figures import DailyRevenue
from tests.helpers import booking, deliveries, land_csv, collect_sorted_rows

FIRST_FILES = {
    "hosts/hosts.csv": ["1,Ann Lee,2020-01-01,true,97"],
    "listings/listings.csv": ["1,1,House,Entire home,Port Ash,Norland,4,2,1,150"],
    "bookings/bookings.csv": [
        "a,1,2026-05-10,2,100,20,10,confirmed",
        "early,2,2026-05-11,1,80,0,0,pending",
    ],
}
LATE_LISTING = "2,1,Flat,Private room,Port Ash,Norland,2,1,1,80"


def land_first_files(landing: LandingArea) -> None:
    for path, records in FIRST_FILES.items():
        land_csv(landing, path, *records)


@pytest.fixture
def staylake(warehouse, capsys):
    """Provide a function that runs a CLI command on the warehouse and returns its exit code and parsed JSON report."""

    def run_command(*args: str) -> tuple[int, dict]:
        exit_code = main(["--warehouse", warehouse.root, *args])
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the root paths of a populated warehouse and the landing area it was loaded from."""
    root = str(tmp_path_factory.mktemp("filled"))
    landing = LandingArea(spark, str(tmp_path_factory.mktemp("files")))
    land_first_files(landing)
    main(["--warehouse", root, "run", "--landing", landing.root])
    return root, landing.root


def test_warehouse_workflow_end_to_end(staylake, landing, spark, tmp_path):
    land_first_files(landing)
    assert (
        staylake("bootstrap", "--landing", landing.root, "--at", "2026-03-01")[0] == 0
    )
    exit_code, report = staylake("refresh", "--strict")
    assert (exit_code, report["outcome"], report["rows_written"]["obt"]) == (
        3,
        "checks_failed",
        2,
    )
    assert staylake("screen") == (
        0,
        {"table_rows": {"passed_bookings": 1, "quarantined_bookings": 1}},
    )

    staylake(
        "check",
        "--violations",
        "listing_id_not_null",
        "--output",
        str(tmp_path / "orphans"),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "orphans")), "booking_id"
    ) == [("early",)]

    land_csv(landing, "listings/listings_2.csv", "two")
    exit_code, report = staylake("run", "--landing", landing.root)
    assert (exit_code, report["failed_stage"], report["loads"][1]["bad_files"]) == (
        1,
        "load",
        ["listings/listings_2.csv"],
    )
    land_csv(landing, "listings/listings_2.csv", LATE_LISTING, "NULL,1")
    assert staylake("run", "--landing", landing.root)[1]["failures"] == {
        "raw_listings_id_not_null": 1
    }
    assert staylake("evict-keyless")[1]["evicted_rows"] == {
        "raw_hosts": 0,
        "raw_listings": 1,
        "raw_bookings": 0,
    }
    assert staylake("run", "--landing", landing.root, "--patch-mart")[0] == 3
    assert staylake("repair-orphans") == (0, {"repaired_rows": 1})
    assert staylake("calendar") == (0, {"table_rows": {"dim_date": 2}})
    assert staylake("compact")[1]["unused"]
    assert staylake("check")[0] == 0

    query = "SELECT city, is_weekend FROM obt JOIN dim_date ON calendar_date = date(booking_date)"
    staylake("sql", query, "--output", str(tmp_path / "answer"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Port Ash", False),
        ("Port Ash", True),
    ]


def test_loads_custom_csv_dialect_extract_and_reports_backlog(
    staylake, landing, spark, tmp_path
):
    extract_landing = LandingArea(spark, str(tmp_path / "extract"))
    land_csv(extract_landing, "export.txt", "1;'O''Neil; Ann';2020-01-01;true;90")
    command = [
        "load-extract",
        "hosts",
        "--landing",
        extract_landing.root,
        "--delimiter",
        ";",
        "--quote",
        "'",
    ]
    assert staylake(*command, "--strict-field-count")[0] == 1
    assert staylake(*command)[0] == 0
    staylake(
        "sql", "SELECT host_name FROM raw_hosts", "--output", str(tmp_path / "names")
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "names"))) == [
        ("O'Neil; Ann",)
    ]

    land_csv(landing, "hosts/hosts.csv", "2")
    staylake(
        "backlog", "--landing", landing.root, "--output", str(tmp_path / "backlog")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "backlog")), "state"
    ) == [("waiting",)]


def test_backfill_rebuild_and_recover_after_pipe_ingestion(
    staylake, landing, warehouse
):
    land_first_files(landing)
    assert staylake("pipes", "--landing", landing.root)[0] == 0
    assert [month["fact_rows"] for month in staylake("backfill")[1]["months"]] == [2]
    assert staylake("rebuild")[1]["table_rows"]["obt"] == 2
    mart_rows = collect_sorted_rows(warehouse.read_mart())
    assert staylake("recover-fact") == (0, {"fact_rows": 2})
    assert collect_sorted_rows(warehouse.read_mart()) == mart_rows


def test_standalone_jobs_run_on_raw_tables_without_refresh(
    staylake, landing, spark, tmp_path
):
    def run_and_collect(*args: str) -> list[tuple]:
        staylake(*args, "--output", str(tmp_path / args[0]))
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / args[0])))

    land_first_files(landing)
    assert staylake("load", "--landing", landing.root)[0] == 0
    assert (
        staylake("change-feed")
        == staylake("change-feed")
        == (0, {"table_rows": {"booking_changes": 2}})
    )
    assert [row[2:] for row in run_and_collect("activity")] == [(2, 2, 2)] * 3
    assert len(run_and_collect("sql", "FROM raw_bookings SELECT *")) == 2
    assert staylake("merge-late", "pipe", str(tmp_path / "sql")) == (
        0,
        {"bookings_offered": 2},
    )

    model_args = ("--model", str(tmp_path / "model"), "--cutoff", "2026-05-01")
    staylake("train-cancellations", *model_args)
    assert run_and_collect("score-cancellations", *model_args) == [
        ("a", False, pytest.approx(0.5))
    ]


def test_streaming_job_processes_all_available_input(
    staylake, spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    deliveries(spark, BOOKINGS, booking("a", "03-01")).write.parquet(input_dir)
    assert staylake("stream", "daily_revenue", input_dir)[0] == 0
    assert collect_sorted_rows(DailyRevenue(warehouse).read(), "revenue") == [(230,)]
    with pytest.raises(SystemExit, match="inboxes"):
        staylake("stream", "late_listing_match", input_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_populated_warehouse(spark, filled, tmp_path, name):
    assert (
        main(
            ["--warehouse", filled[0], "report", name, "--output", str(tmp_path / name)]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / name)).columns


@pytest.mark.parametrize("name", FILE_AUDITS)
def test_file_audit_prints_results_without_loading_data(
    spark, filled, tmp_path, capsys, name
):
    assert (
        main(
            ["--warehouse", str(tmp_path), "audit-files", name, "--landing", filled[1]]
        )
        == 0
    )
    assert "file_path" in capsys.readouterr().out
    assert not any(
        table.version() for table in Warehouse(spark, str(tmp_path)).tables()
    )


def test_rejects_timestamp_with_time_zone(capsys):
    with pytest.raises(SystemExit):
        main(["--warehouse", "unused", "mart-as-of", "2026-03-01T10:00+02:00"])
    assert "no time zone" in capsys.readouterr().err
