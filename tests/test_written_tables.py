"""Sequence numbers, written tables read back, and rows kept out of clean tables."""

import os

import pytest
from pyspark.sql import functions as F

from fieldops.operators.identity import rank_by
from fieldops.operators.keyset import keyset_page
from fieldops.operators.versioned import append_rows
from fieldops.plans import quality, sessions
from fieldops.sources.tables import Tables
from fieldops.streaming import outbox
from helpers import data
from tables import table, ts


def test_rank_numbers_every_row_once(spark):
    rows = spark.range(120_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("more"))
    got = rank_by(rows, ["key"], buckets=8)
    assert got.select("request_seq").distinct().count() == 120_000
    order = [r.key for r in got.orderBy("request_seq").select("key").collect()]
    assert order == sorted(order)
    assert got.agg(F.min("request_seq"), F.max("request_seq")).first() == (1, 120_000)


def test_malformed_cursor_is_an_error(spark):
    with pytest.raises(ValueError):
        keyset_page(spark.range(1), cursor_id="not-a-uuid")


def test_rerun_of_a_batch_adds_no_rows(spark, scratch_dir):
    rules = table(spark, "access_rule", [{"id": 1, "ptype": "p"}, {"id": 2, "ptype": "g", "v5": "x"}])
    for batch in ("a", "a", "b"):
        append_rows(rules, scratch_dir, "access_rule", batch)
    stored = Tables(spark, scratch_dir).access_rule
    assert stored.columns == rules.columns and stored.count() == 4


def test_redeemed_links_are_consumed(spark):
    links = table(spark, "magic_link", [{"uuid": u, "consumed": False} for u in ("l1", "l2")])
    outcomes = spark.createDataFrame([("l1", "redeemed"), ("l2", "expired")], "link_uuid string, outcome string")
    assert {r.uuid: r.consumed for r in sessions.consume_links(links, outcomes).collect()} == {"l1": True, "l2": False}


def test_null_and_empty_category_do_not_clash(spark):
    rows = table(spark, "lookup_value", [{"id": "1", "source_table": "q", "value": "v"},
                                         {"id": "2", "source_table": "q", "category": "", "value": "v"},
                                         {"id": "3", "source_table": "s", "value": "v"},
                                         {"id": "4", "source_table": "s", "value": "v"}])
    found = quality._clashes(rows, "lookup_value", "lookup_value", F.lit("k"), quality.LOOKUP_KEY).collect()
    assert [r.n for r in found] == [2]


def test_clashing_emails_stay_out_of_the_clean_table(spark, scratch_dir):
    quality.integrity_report(spark, data("sf0.01"), scratch_dir)
    users = spark.read.parquet(os.path.join(scratch_dir, "tables", "app_user")).where("not quarantined")
    assert users.groupBy(F.lower("email")).count().where("count > 1").count() == 0
    assert users.count() > 0


def test_mail_goes_when_its_event_becomes_an_error(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    first = {"event_id": 1, "ts": ts("2024-01-01T00:00:00"), "event_type": "click", "user_id": 5, "props": "{}"}
    args = (spark, source, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint"))
    table(spark, "events", [first, {**first, "event_id": 2}]).write.parquet(f"{source}/events.parquet")
    assert outbox.stream_notification_outbox(*args).count() == 2
    later = {**first, "ts": ts("2024-01-02T00:00:00"), "event_type": "error"}
    table(spark, "events", [later]).write.mode("append").parquet(f"{source}/events.parquet")
    assert outbox.stream_notification_outbox(*args).count() == 1
