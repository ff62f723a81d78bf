"""Alerts for people mentioned in project chat: notifications, their insert events and mails."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.ids import uuid_from
from fieldops.plans.details import normalized_mentions
from fieldops.session import prepare, scratch_path
from fieldops.sources.tables import read_table
from fieldops.streaming.common import delta_writer, read_stream, run_available
from fieldops.streaming.outbox import notification_emails, row_json

NOTIFICATION_CHANNEL = "new_notification_row"
CATEGORY = "mention"


def mention_notifications(message: DataFrame, app_user: DataFrame) -> DataFrame:
    """One notification per message that is not deleted and mentioned email that some user has.

    Ids derive from message and email, so a repeated run gives the same rows.
    """
    known = app_user.select(F.lower("email").alias("triggered_by_user")).distinct()
    mentioned = message.where(~F.col("is_deleted")).select(
        F.col("id").alias("message_id"), "project_id", "content", "created_at",
        F.explode(normalized_mentions()).alias("triggered_by_user"))
    return mentioned.join(known, "triggered_by_user", "left_semi").select(
        uuid_from(F.lit(CATEGORY), "message_id", "triggered_by_user").alias("id"),
        F.lit(CATEGORY).alias("triggered_by_category"), "triggered_by_user", "content",
        F.lit(False).alias("isprocessed"), "created_at", "message_id", "project_id")


def notification_feed(notifications: DataFrame) -> DataFrame:
    """One event (channel, notification_id, payload) per inserted notification."""
    return notifications.select(F.lit(NOTIFICATION_CHANNEL).alias("channel"), F.col("id").alias("notification_id"),
                                row_json(notifications).alias("payload"))


def stream_mention_alerts(spark: SparkSession, root: str, out: str, checkpoint: str) -> DataFrame:
    """Write the alerts of new chat messages to ``notifications``, ``events`` and ``mails`` under ``out``.

    Every micro-batch has a folder of its own in each.  Events and mails are made from the stored
    notifications, and a batch that is repeated after a failure replaces its folders, so the three always
    agree.  Returned are all alerts so far.
    """
    notifications = os.path.join(out, "notifications")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta_writer(notifications)(mention_notifications(batch, read_table(session, root, "app_user")), batch_id)
        stored = session.read.parquet(os.path.join(notifications, f"batch_id={batch_id}"))
        delta_writer(os.path.join(out, "events"))(notification_feed(stored), batch_id)
        delta_writer(os.path.join(out, "mails"))(notification_emails(stored), batch_id)

    run_available(read_stream(spark, root, "message"), checkpoint, foreach_batch=publish)
    return spark.read.parquet(notifications).select(
        "message_id", "project_id", F.col("triggered_by_user").alias("recipient"), "content")


def run_mention_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "mention_alerts")
    return stream_mention_alerts(spark, root, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
