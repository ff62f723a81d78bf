"""Streams equal their batch results, also across a stop and restart from the checkpoint.

Each case copies a table into a fresh folder in two appends: the stream runs after the
first, stops, and runs again from the same checkpoint after the second.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from fieldops.sources.tables import read_table, table_path
from fieldops.streaming import mentions, outbox

from helpers import data, rows_of


def _split_copy(spark, src_root, dst_root, name, first, redeliver=None):
    """Write ``name`` under ``dst_root`` holding only rows matching ``first``; return a
    function that appends the remaining rows plus, when ``redeliver`` is given, copies of
    the first part's rows matching it (the same rows delivered again in a later batch)."""
    df = read_table(spark, src_root, name)
    target = table_path(dst_root, name)
    df.where(first).write.parquet(target)

    def append_rest():
        rest = df.where(~first)
        if redeliver is not None:
            rest = rest.unionByName(df.where(first & redeliver))
        rest.write.mode("append").parquet(target)

    return append_rest


def _link_tables(spark, scratch):
    src = data("sf0.001")
    rest = _split_copy(spark, src, scratch, "magic_link", F.col("uuid") < "8")
    return src, rest


def test_link_outbox_restart_neither_loses_nor_repeats(spark, scratch_dir):
    src, rest = _link_tables(spark, f"{scratch_dir}/in")
    box, ckpt = f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt"
    first = outbox.stream_link_outbox(spark, f"{scratch_dir}/in", box, ckpt).count()
    rest()
    final = outbox.stream_link_outbox(spark, f"{scratch_dir}/in", box, ckpt)
    batch = outbox.link_outbox(read_table(spark, src, "magic_link"))
    assert 0 < first < final.count()
    assert rows_of(final.collect()) == rows_of(batch.collect())


def test_insert_feed_payload_round_trips(spark, scratch_dir):
    src, rest = _link_tables(spark, f"{scratch_dir}/in")
    box, ckpt = f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt"
    outbox.stream_insert_feed(spark, f"{scratch_dir}/in", box, ckpt)
    rest()
    feed = outbox.stream_insert_feed(spark, f"{scratch_dir}/in", box, ckpt)
    links = read_table(spark, src, "magic_link")
    parsed = feed.select(F.from_json("payload", links.schema).alias("r")).select("r.*")
    assert rows_of(parsed.collect()) == rows_of(links.collect())
    assert feed.where(F.col("payload").contains('"is_sent":')).count() == links.count()


def _log_tables(spark, scratch):
    src = data("odd")
    rest = _split_copy(spark, src, scratch, "api_request", F.col("request_id") % 2 == 0,
                       redeliver=F.col("request_id") % 10 == 0)
    for name in ["app_user", "access_rule", "magic_link", "lookup_value"]:
        read_table(spark, src, name).write.parquet(table_path(scratch, name))
    return src, rest


def test_pending_deliveries_requeue_on_a_timer(spark, scratch_dir):
    import time

    root = data("sf0.001")
    links = read_table(spark, root, "magic_link")
    pending = outbox.pending_deliveries(links)
    receipted = pending.orderBy("link_uuid").limit(1).select("link_uuid")
    receipted.write.parquet(f"{scratch_dir}/receipts")
    gone = receipted.collect()[0].link_uuid
    query = outbox.schedule_pending_deliveries(spark, root, f"{scratch_dir}/receipts",
                                               f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt",
                                               f"{scratch_dir}/sent", interval="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and len(query.recentProgress) < 3:
            time.sleep(1)
    finally:
        query.stop()
    ticks = spark.read.parquet(f"{scratch_dir}/outbox")
    assert ticks.select("batch_id").distinct().count() >= 2
    per_tick = ticks.groupBy("batch_id").count().select("count").distinct().collect()
    assert [r["count"] for r in per_tick] == [pending.count() - 1]
    assert ticks.where(F.col("link_uuid") == gone).count() == 0
    marks = spark.read.parquet(f"{scratch_dir}/sent")
    assert [r.link_uuid for r in marks.collect()] == [gone]  # marked by one tick only
    before = {r.uuid for r in links.where("is_sent").collect()}
    after = {r.uuid for r in outbox.delivered_links(spark, root, f"{scratch_dir}/sent").where("is_sent").collect()}
    assert after == before | {gone}


def test_mention_alerts_restart_neither_loses_nor_repeats(spark, scratch_dir):
    src, source = data("odd"), f"{scratch_dir}/in"
    rest = _split_copy(spark, src, source, "message", F.col("id") < "8")
    read_table(spark, src, "app_user").write.parquet(table_path(source, "app_user"))
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = mentions.stream_mention_alerts(spark, source, out, ckpt).count()
    rest()
    alerts = mentions.stream_mention_alerts(spark, source, out, ckpt)
    stored = spark.read.parquet(f"{out}/notifications").drop("batch_id")
    batch = mentions.mention_notifications(read_table(spark, src, "message"), read_table(spark, src, "app_user"))
    assert 0 < first < alerts.count()
    assert rows_of(stored.collect()) == rows_of(batch.collect())
    events, mails = (spark.read.parquet(f"{out}/{name}") for name in ("events", "mails"))
    parsed = events.select(F.from_json("payload", stored.schema).alias("r")).select("r.*")
    assert rows_of(parsed.collect()) == rows_of(stored.collect())
    assert (rows_of(mails.select("notification_id", "recipient").collect())
            == rows_of(stored.select("id", "triggered_by_user").collect()))
