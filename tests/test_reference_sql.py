"""Every job with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldops.plans import (
    
    reports, search,
)
from fieldops.streaming import mentions, outbox

from helpers import data, assert_same, reference_sql


def test_login_links_have_fresh_tokens(spark):
    root = data("sf0.001")
    mails = outbox.run_login_link_delivery(spark, root)
    assert_same(mails, reference_sql("login_link_delivery"), root,
                columns=["request_id", "recipient", "subject"])
    links = {r.link for r in mails.collect()}
    assert len(links) == mails.count()
    assert links.isdisjoint(r.link for r in outbox.run_login_link_delivery(spark, root).collect())


def test_notification_outbox_addresses(spark):
    root = data("sf0.001")
    emails = outbox.run_notification_outbox(spark, root)
    assert_same(emails, reference_sql("notification_outbox"), root,
                columns=["notification_id", "recipient", "subject"])
    bodies = emails.select("body").collect()
    assert all(b.body.startswith("You have a new notification:") for b in bodies)
    assert all("Content: " in b.body and "Created at: " in b.body for b in bodies)


def test_route_latency_matches_exact_quantiles_on_small_groups(spark):
    """With fewer rows per group than the sketch's accuracy, the approximate quantiles are
    the exact smallest values covering half and 95% of the calls."""
    import math

    root = data("sf0.001")
    got = {(r.day, r.path): r for r in reports.run_route_latency_daily(spark, root).collect()}
    calls = spark.read.parquet(f"{root}/api_request.parquet").dropDuplicates(["request_id"])
    groups = {}
    for r in calls.select(F.to_date("received_at").alias("day"), "path", "latency_ms").collect():
        groups.setdefault((r.day, r.path), []).append(r.latency_ms)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.calls == n and row.max_ms == values[-1]
        assert row.p50_ms == values[max(0, math.ceil(0.5 * n) - 1)]
        assert row.p95_ms == values[max(0, math.ceil(0.95 * n) - 1)]
