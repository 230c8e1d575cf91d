"""Tests for discovering and reading CSV files in the landing area. All names and malformed text are synthetic."""

import hashlib
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from staylake.audits import files as file_audits
from staylake.feeds import HOSTS, SOURCE_FILE, Feed
from staylake.sources import csv
from staylake.sources import files as file_work
from staylake.sources.archive import Archive, restore
from staylake.sources.csv import BAD_VALUE, CsvDialect
from staylake.sources.exports import ARCHIVE_COLUMNS, ExportedTables
from staylake.sources.landing import LandingArea
from tests.helpers import create_df, sort_rows, land_csv, land_text, collect_sorted_rows

NOTES_FEED = Feed("notes", dict.fromkeys(("first", "second", "third"), "string"))


@pytest.fixture
def spark_with_tiny_splits(spark, monkeypatch):
    """Return a session that reads large CSV files in 150-byte splits. Other files are unaffected."""
    session = spark.newSession()
    original_stored_lines = csv._stored_lines

    def read_with_tiny_splits(reader, *args):
        session.conf.set("spark.sql.files.maxPartitionBytes", "150")
        lines = original_stored_lines(reader, *args)
        session.conf.unset("spark.sql.files.maxPartitionBytes")
        return lines

    monkeypatch.setattr(csv, "_stored_lines", read_with_tiny_splits)
    return session


@pytest.fixture(params=["whole", "split"])
def either_landing(request, landing, spark_with_tiny_splits) -> LandingArea:
    """Run a test once with whole-file reads and once with every file treated as large and read in many splits."""
    if request.param == "whole":
        return landing
    return LandingArea(spark_with_tiny_splits, landing.root, CsvDialect(split_above=0))


def read_notes(landing: LandingArea) -> list[tuple]:
    return collect_sorted_rows(
        landing.read_text(NOTES_FEED, landing.files()), *NOTES_FEED.fields
    )


def test_fields_are_mapped_by_position_in_irregular_records(either_landing):
    text = (
        '\ufeff\r\n"a wrapped\nheader",b\n'
        "1,plain,x,own time\r\n"
        "\n \t\r\n"
        ' 2\t, " kept, ""as is"" " ,#y\n'
        '3,"one\r\n\n ""two""\nthree","and\nfour",own time,more,"and\nmore"\r\n'
        "4\n"
        ",,z\n"
        "5,back\\slash,no line end\n  "
    )
    land_text(either_landing, "notes.csv", text)
    assert read_notes(either_landing) == [
        (None, None, "z"),
        ("1", "plain", "x"),
        ("2", ' kept, "as is" ', "#y"),
        ("3", 'one\r\n\n "two"\nthree', "and\nfour"),
        ("4", None, None),
        ("5", "back\\slash", "no line end"),
    ]


def test_stray_quotes_do_not_drop_records(either_landing):
    land_csv(either_landing, "plain.csv", '1,5" nail', "2,b")
    land_csv(
        either_landing,
        "wrapped.csv",
        '3,"a\nb"',
        '4,5" nail',
        "5,c",
        '6,7" nail',
        "7,d",
    )
    assert [first for first, *_ in read_notes(either_landing)] == list("1234567")


def test_stray_quote_does_not_corrupt_subsequent_multiline_records(either_landing):
    land_csv(
        either_landing,
        "notes.csv",
        *['1,5" Ann,x', '2,"two\nlines",y'] * 20,
        '3,"never closed',
        "4,z",
    )
    expected = [("1", '5" Ann', "x")] * 20 + [("2", "two\nlines", "y")] * 20
    assert read_notes(either_landing) == [
        *expected,
        ("3", "never closed", None),
        ("4", "z", None),
    ]


@pytest.mark.parametrize(
    "dialect",
    [CsvDialect(), CsvDialect("\t", "'", header_records=2)],
    ids=["commas", "tabs"],
)
def test_both_readers_and_audits_parse_random_text_identically(
    spark_with_tiny_splits, tmp_path, dialect
):
    rng = Random(1)
    delimiter = dialect.delimiter
    quote = dialect.quote
    tokens = [
        quote,
        quote * 2,
        delimiter + quote,
        delimiter,
        "\n",
        "\r\n",
        "\r",
        " ",
        "\x0c",
        "\x00",
        "é",
        "plain\n",
    ]
    texts = [
        rng.choices(tokens, [rng.random() ** 3 for _ in tokens], k=rng.randrange(400))
        for _ in range(20)
    ]
    files = [
        {"file_path": f"{n}.csv", "csv_text": "\ufeff" * (n % 2) + "".join(text)}
        for n, text in enumerate(texts)
    ]
    archive = Archive(
        create_df(spark_with_tiny_splits, ARCHIVE_COLUMNS, *files), dialect
    )
    expected = collect_sorted_rows(archive.records(archive.files()))
    for split_threshold in (2**20, 0):
        landing = replace(
            restore(archive.table, str(tmp_path)),
            dialect=replace(dialect, split_above=split_threshold),
        )
        assert collect_sorted_rows(landing.records(landing.files())) == expected


def test_loader_and_validator_preserve_control_characters(either_landing):
    land_csv(either_landing, "hosts.csv", "1,\x0cAnn\x0b,,,90", "2,Bob,,,\x0c90")
    loaded_df = either_landing.read(HOSTS, either_landing.files())
    assert collect_sorted_rows(loaded_df, "host_name", BAD_VALUE) == [
        ("\x0cAnn\x0b", False),
        ("Bob", True),
    ]
    assert collect_sorted_rows(
        file_audits.bad_values(either_landing), "record_no", "raw_value"
    ) == [(2, "\x0c90")]


def test_dialect_with_semicolons_no_header_and_strict_field_count(either_landing):
    overrides = {
        "delimiter": ";",
        "quote": "'",
        "header_records": 0,
        "null_tokens": ["-"],
        "strict_field_count": True,
    }
    landing = replace(
        either_landing, dialect=replace(either_landing.dialect, **overrides)
    )
    land_text(
        landing,
        "hosts.csv",
        "1; 'O''Neil;\nAnn' ;-;yes;90;now\n2;\"NA\",x;;;;\n3;short\n",
    )
    assert collect_sorted_rows(
        landing.read(HOSTS, landing.files()), "host_id", "host_name", BAD_VALUE
    ) == [
        (1, "O'Neil;\nAnn", False),
        (2, '"NA",x', False),
        (3, "short", True),
    ]


fields = st.text(alphabet='ab ,"\n\r\t\\é#', min_size=1, max_size=12)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(fields, fields, fields), min_size=25, max_size=40),
    st.sampled_from(["\n", "\r\n"]),
)
def test_quoted_text_survives_a_round_trip(either_landing, records, line_end):
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in record)
        for record in records
    ]
    land_text(either_landing, "notes.csv", line_end.join(["header", *lines]))
    assert read_notes(either_landing) == sort_rows(records)


def test_split_and_whole_file_reads_match_on_dirty_files(spark, dirty_dir, tmp_path):
    whole = restore(ExportedTables(spark, dirty_dir).landing_files(), str(tmp_path))
    split = replace(whole, dialect=CsvDialect(split_above=500))
    assert collect_sorted_rows(split.read(HOSTS, split.files())) == collect_sorted_rows(
        whole.read(HOSTS, whole.files())
    )


@pytest.mark.parametrize("name", ["Ann Lee", '"Ann\nLee"'])
def test_large_file_is_parsed_by_multiple_tasks(spark_with_tiny_splits, landing, name):
    session = spark_with_tiny_splits.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landing = LandingArea(session, landing.root, CsvDialect(split_above=1000))
    land_csv(landing, "hosts.csv", *(f"{number},{name}" for number in range(1500)))
    partition_counts_df = (
        landing.read(HOSTS, landing.files()).groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 1500
    assert max(counts) < 500


def test_null_tokens_and_bad_values(landing):
    land_csv(
        landing,
        "hosts.csv",
        "1,Null,2020-01-02,yes,99.5",
        '2,"NA",NULL,"",null',
        "3,N/A,someday,no,80",
    )
    assert collect_sorted_rows(
        landing.read(HOSTS, landing.files()), *HOSTS.fields, BAD_VALUE
    ) == [
        (1, "Null", date(2020, 1, 2), True, 100, False),
        (2, None, None, None, None, False),
        (3, "N/A", None, False, 80, True),
    ]


def test_file_names_with_special_characters_are_preserved(either_landing):
    names = [
        "hosts/2026/hosts_a b+c.csv",
        "hosts/_late%41_hosts.csv",
        "hosts/_resent/hosts_9.csv",
    ]
    names += [
        "hosts/day=1/hosts.csv",
        "hosts/hosts_%20[1]{x,y}*.csv",
        "hosts/hosts_1.csv",
    ]
    for name in names:
        land_csv(either_landing, name, "1")
    land_text(either_landing, "hosts/hosts_empty.csv", "")
    for ignored in (
        "hosts/.hosts_uploading.csv",
        "hosts/hosts2.csv",
        "hosts/hosts.CSV",
        "other/hosts.csv",
    ):
        land_csv(either_landing, ignored, "2")

    files_df = either_landing.scheduled_files(HOSTS)
    assert collect_sorted_rows(files_df, SOURCE_FILE) == [
        (name,) for name in (*names, "hosts/hosts_empty.csv")
    ]
    assert collect_sorted_rows(either_landing.read(HOSTS, files_df), SOURCE_FILE) == [
        (name,) for name in names
    ]


def test_missing_feed_directory_is_allowed_but_missing_root_raises(landing):
    assert landing.read(HOSTS, landing.scheduled_files(HOSTS)).collect() == []
    with pytest.raises(FileNotFoundError, match="mistyped"):
        replace(landing, root=f"{landing.root}/mistyped").scheduled_files(HOSTS)


def test_nested_directories_are_listed_by_multiple_tasks(
    landing, tmp_path, monkeypatch
):
    names = sorted(
        ["top.csv", *(f"a/b/c/day {number}/hosts.csv" for number in range(24))]
    )
    for name in (*names, "a/.uploading/hosts.csv"):
        land_csv(landing, name, "1")
    original_reach = file_work._reach

    def reach_spy(uri):
        (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
        return original_reach(uri)

    monkeypatch.setattr(file_work, "_reach", reach_spy)
    assert collect_sorted_rows(landing.files(), SOURCE_FILE) == [
        (name,) for name in names
    ]
    assert len(list(tmp_path.glob("task-*"))) > 1


def test_directory_audits_include_empty_and_large_files(landing):
    landing = replace(landing, dialect=CsvDialect(split_above=1000))
    land_csv(
        landing,
        "hosts/hosts.csv",
        *(f"{number},Ann" for number in range(2500)),
        "x,Ann",
    )
    land_text(landing, "hosts/hosts_empty.csv", "")
    paths = sorted(Path(landing.root, "hosts").iterdir())
    for path in paths:
        os.utime(path, (0, 86_400))

    expected_files = [
        (f"hosts/{path.name}", datetime(1970, 1, 2), path.stat().st_size)
        for path in paths
    ]
    assert collect_sorted_rows(file_audits.listing(landing)) == expected_files
    checksums = [hashlib.md5(path.read_bytes()).hexdigest() for path in paths]
    assert collect_sorted_rows(file_audits.manifest(landing)) == [
        (*row, md5, None) for row, md5 in zip(expected_files, checksums)
    ]
    assert collect_sorted_rows(file_audits.shapes(landing), "record_count") == [
        (0,),
        (2501,),
    ]
    assert collect_sorted_rows(file_audits.bad_values(landing)) == [
        ("hosts/hosts.csv", "hosts", 2501, "host_id", "x")
    ]


def test_archive_restore_prevents_path_traversal(spark, tmp_path):
    paths = ["../outside.csv", "/absolute.csv", "_hidden/.a:b é.csv", "a//b%41.csv"]
    archive_df = create_df(
        spark,
        ARCHIVE_COLUMNS,
        *({"file_path": path, "csv_text": f"é\r\n{path}"} for path in paths),
    )
    restored = restore(archive_df, str(tmp_path / "landing"))
    assert collect_sorted_rows(
        restored.digests(), SOURCE_FILE, "md5"
    ) == collect_sorted_rows(Archive(archive_df).digests(), SOURCE_FILE, "md5")
    assert os.listdir(tmp_path) == ["landing"]
