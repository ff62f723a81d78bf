"""Plan shape: no Python UDFs, filters reach the scan, no window over a whole table."""

from __future__ import annotations

import pytest

from fieldops.plans import feeds, rollups, search
from fieldops.streaming import outbox

from helpers import data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feeds.run_clients_page, feeds.run_messages_page,
                                 search.run_bulk_search,
                                 rollups.run_client_aggregates, feeds.run_first_pages_by_parent,
                                 outbox.run_pending_deliveries])
def test_no_python_udf(spark, job):
    plan = _plan(job(spark, data("sf0.001")))
    for marker in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas"]:
        assert marker not in plan


def test_page_filter_reaches_the_scan(spark):
    df = feeds.run_client_invoices_page(spark, data("sf0.001"), client_id="x")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,x)" in plan


def test_keyset_page_has_no_whole_table_window(spark):
    plan = _plan(feeds.run_keyset_page(spark, data("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    window_inputs = [line for line in plan.splitlines() if "Window [" in line]
    assert all("rank" not in line and "row_number" not in line for line in window_inputs)


def test_first_pages_use_group_limit(spark):
    plan = _plan(feeds.run_first_pages_by_parent(spark, data("sf0.001")))
    assert "WindowGroupLimit" in plan
