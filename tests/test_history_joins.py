"""Tests for the join strategy between snapshot and silver tables. All rows are synthetic."""

from unittest.mock import patch

import pytest

from staylake.feeds import HOSTS
from staylake.plans import steps
from staylake.plans.warehouse import Warehouse
from staylake.sources.layout import TableLayout
from tests.helpers import at, host, get_physical_plan, raw_tables, collect_sorted_rows


@pytest.mark.parametrize("first_limit", ["-1", "10m"], ids=["bucketed", "plain"])
def test_snapshot_is_not_broadcast_even_below_threshold(spark, tmp_path, first_limit):
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path), catalog_prefix=None)
    for load_timestamp, broadcast_threshold in (
        ("03-01", first_limit),
        ("04-01", "10m"),
    ):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        steps.update_silver(
            warehouse, HOSTS, raw_tables(session, host(1, load_timestamp))[HOSTS]
        )
        with patch.object(
            TableLayout, "write", autospec=True, side_effect=TableLayout.write
        ) as write_spy:
            steps.update_snapshot(warehouse, HOSTS)
    assert "Broadcast" not in get_physical_plan(write_spy.call_args.args[1])
    assert collect_sorted_rows(warehouse.snapshot(HOSTS).read(), "valid_from") == [
        (at("03-01"),),
        (at("04-01"),),
    ]
