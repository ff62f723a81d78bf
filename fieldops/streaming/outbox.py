"""Event feeds and email outboxes.

New sign-in links and notifications become JSON events and then outgoing emails.  The jobs
stop at an outbox table; delivery itself is outside Spark.  Each transform is a plain
DataFrame function that works on a batch or a streaming DataFrame alike.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from fieldops.plans.feeds import build_notifications, latest_events, notification_rows
from fieldops.plans.ingest import ingest_login_links, login_link_uuid
from fieldops.operators.versioned import append_rows, write_version
from fieldops.session import prepare, scratch_path
from fieldops.sources.tables import Tables, schema_of
from fieldops.streaming.common import delta_writer, is_folder, read_stream, resolve_latest, run_available

LINK_CHANNEL = "new_magic_link_row"
DEFAULT_BASE_URL = "http://localhost:3000"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Subject and path of each link purpose that gets an email.
LINK_MAIL = {
    "signup": ("Create Your Account", "/set-recovery-phrase?token="),
    "login": ("Sign In To Your Account", "/auth/login?token="),
}
NOTIFICATION_SUBJECT = "New Notification: "


def row_json(df: DataFrame) -> Column:
    """The whole row as JSON, nulls written as null, timestamps as ISO-8601 UTC text."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false", "timestampFormat": ISO_UTC})


def insert_feed(magic_link: DataFrame) -> DataFrame:
    """One event (channel, link_uuid, payload) per inserted link row."""
    return magic_link.select(F.lit(LINK_CHANNEL).alias("channel"), F.col("uuid").alias("link_uuid"),
                             row_json(magic_link).alias("payload"))


def link_outbox(links: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Emails for sign-up and login links with a recipient and a token; others are dropped."""
    subject = F.lit(None).cast("string")
    path = F.lit(None).cast("string")
    for purpose, (subj, route) in LINK_MAIL.items():
        subject = F.when(F.col("purpose") == purpose, F.lit(subj)).otherwise(subject)
        path = F.when(F.col("purpose") == purpose, F.lit(route)).otherwise(path)
    kept = links.where(
        F.col("send_to").isNotNull() & (F.col("send_to") != "") & F.col("token").isNotNull()
        & (F.col("token") != "") & F.col("purpose").isin(list(LINK_MAIL))
    )
    return kept.select(
        F.col("uuid").alias("link_uuid"), F.col("send_to").alias("recipient"),
        subject.alias("subject"), F.concat(F.lit(base_url), path, F.col("token")).alias("link"),
    )


def pending_deliveries(magic_link: DataFrame, receipts: DataFrame | None = None,
                       base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Outbox rows of every link not yet sent, expired or consumed ones included.  A link
    counts as sent when ``is_sent`` is true or a receipt (``link_uuid``) names it."""
    unsent = magic_link.where(~F.col("is_sent"))
    if receipts is not None:
        unsent = unsent.join(receipts.select(F.col("link_uuid").alias("uuid")).distinct(), "uuid",
                             "left_anti")
    return link_outbox(unsent, base_url)


def mark_sent(magic_link: DataFrame, receipts: DataFrame) -> DataFrame:
    """The link table with ``is_sent`` set for links that have a receipt."""
    sent = receipts.select(F.col("link_uuid").alias("_sent")).distinct()
    joined = magic_link.join(sent, magic_link["uuid"] == sent["_sent"], "left")
    return joined.select(*[
        (F.col("is_sent") | F.col("_sent").isNotNull()).alias("is_sent") if c == "is_sent"
        else F.col(c) for c in magic_link.columns
    ])


def has_recipient(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def notification_emails(notifications: DataFrame, keep_all: bool = False) -> DataFrame:
    """Emails to the triggering user of each notification; notifications without one drop,
    unless ``keep_all`` asks for them, without a recipient."""
    kept = notifications if keep_all else notifications.where(has_recipient("triggered_by_user"))
    created = F.date_format("created_at", ISO_UTC)
    body = F.concat(
        F.lit("You have a new notification:\n"), F.lit("Content: "), F.coalesce("content", F.lit("")),
        F.lit("\nCreated at: "), created, F.lit("\n"), row_json(notifications),
    )
    return kept.select(
        F.col("id").alias("notification_id"), F.col("triggered_by_user").alias("recipient"),
        F.concat(F.lit(NOTIFICATION_SUBJECT), F.col("triggered_by_category")).alias("subject"),
        body.alias("body"),
    )


# ---------------------------------------------------------------- streaming runs

def stream_insert_feed(spark: SparkSession, root: str, outbox: str, checkpoint: str) -> DataFrame:
    """Publish the link table's rows as events into the ``outbox`` folder."""
    run_available(insert_feed(read_stream(spark, root, "magic_link")), checkpoint, outbox)
    return spark.read.parquet(outbox)


def stream_link_outbox(spark: SparkSession, root: str, outbox: str, checkpoint: str,
                       base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Turn the link table's rows into outgoing emails in the ``outbox`` folder."""
    run_available(link_outbox(read_stream(spark, root, "magic_link"), base_url), checkpoint, outbox)
    return spark.read.parquet(outbox)


def stream_notification_outbox(spark: SparkSession, root: str, outbox: str,
                               checkpoint: str) -> DataFrame:
    """Emails of the notifications built from the event stream.  The newest version of an
    event id wins, so the stream keeps the latest event per id as state (update mode) and
    each batch writes the changed emails as a delta.  An event that turns into an error has no
    recipient any more; its delta replaces the older mail and drops out at the end."""
    latest = latest_events(read_stream(spark, root, "events"))
    emails = notification_emails(notification_rows(latest), keep_all=True)
    run_available(emails, checkpoint, mode="update", foreach_batch=delta_writer(outbox))
    schema = notification_emails(build_notifications(
        spark.createDataFrame([], schema_of("events")))).schema
    return resolve_latest(spark, outbox, ["notification_id"], schema).where(has_recipient("recipient"))


def delivered_links(spark: SparkSession, root: str, sent: str, before: int | None = None) -> DataFrame:
    """The link table with the marks that the schedule left in the folder ``sent``, optionally only
    those made before the tick ``before``."""
    links = Tables(spark, root).magic_link  # with the links added since the last tick
    if not is_folder(spark, sent):
        return links
    marks = spark.read.schema("link_uuid string, batch_id long").parquet(sent)
    return mark_sent(links, marks if before is None else marks.where(F.col("batch_id") < before))


def schedule_pending_deliveries(spark: SparkSession, root: str, receipts_path: str,
                                outbox: str, checkpoint: str, sent: str, interval: str = "60 seconds",
                                base_url: str = DEFAULT_BASE_URL):
    """Mark links with a receipt as sent and re-queue the others, every ``interval``.

    A timer stream drives a batch job.  Each tick adds the links that have got a receipt since the last one
    to ``sent/batch_id=<n>``, which :func:`delivered_links` applies to the link table, and writes the mails
    still pending to ``outbox/batch_id=<n>``.  A tick that is repeated after a failure replaces its own folders only.
    Returns the running query; stop it to end the schedule.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    write_marks, write_mails = delta_writer(sent), delta_writer(outbox)

    def tick(_: DataFrame, batch_id: int) -> None:
        links = delivered_links(spark, root, sent, before=batch_id)
        try:
            receipts = spark.read.parquet(receipts_path).select("link_uuid").distinct()
        except AnalysisException:
            receipts = spark.range(0).select(F.lit("").alias("link_uuid"))
        unsent = links.where(~F.col("is_sent")).select(F.col("uuid").alias("link_uuid"))
        write_marks(unsent.join(receipts, "link_uuid", "left_semi"), batch_id)
        write_mails(pending_deliveries(delivered_links(spark, root, sent), base_url=base_url), batch_id)

    return run_available(ticks, checkpoint, foreach_batch=tick,
                         trigger={"processingTime": interval}, wait=False)


def login_link_delivery(api_request: DataFrame, app_user: DataFrame, out: str,
                        base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Accepted login calls become links (appended under ``out/magic_link``); the new links
    become sign-in emails keyed by the request that asked for them, written to
    ``out/outbox``, once however often the job runs.  The links stay unsent until a receipt arrives, so
    :func:`schedule_pending_deliveries` over ``out`` retries them."""
    result = ingest_login_links(api_request, app_user)
    result.write(out, "login_links")
    accepted = result.outcomes.where(F.col("reason").isNull()).select(
        "request_id", login_link_uuid(F.col("request_id")).alias("link_uuid"))
    mails = link_outbox(result.appends["magic_link"], base_url).join(accepted, "link_uuid")
    append_rows(mails, out, "outbox")
    return mails.select("request_id", "recipient", "subject", "link")


def run_insert_feed(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "insert_feed")
    return stream_insert_feed(spark, root, os.path.join(base, "outbox"),
                              os.path.join(base, "checkpoint"))


def run_link_outbox(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "link_outbox")
    return stream_link_outbox(spark, root, os.path.join(base, "outbox"),
                              os.path.join(base, "checkpoint"))


def run_notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "notification_outbox")
    return stream_notification_outbox(spark, root, os.path.join(base, "outbox"),
                                      os.path.join(base, "checkpoint"))


def run_pending_deliveries(spark: SparkSession, root: str, receipts: DataFrame | None = None) -> DataFrame:
    """Mails still to be sent; links named by ``receipts`` are marked sent in the next link table."""
    links = Tables(prepare(spark), root).magic_link
    if receipts is None:
        receipts = spark.createDataFrame([], "link_uuid string")
    out = scratch_path(spark, "pending_deliveries")
    write_version(mark_sent(links, receipts), out, "magic_link")
    return pending_deliveries(Tables(spark, out).magic_link)


def run_login_link_delivery(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return login_link_delivery(t.api_request, t.app_user, scratch_path(spark, "login_links"))
