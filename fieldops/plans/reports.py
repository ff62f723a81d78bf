"""Operational reports: receivables aging, assignee workload and route latency.

All three are grouped aggregates with partial (map-side) aggregation, so a client, assignee
or route holding a large share of the rows is reduced inside each task before the shuffle.
The reference instant defaults to the newest row of the report's own table, which keeps a
report over an export meaningful however old the export is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.lookups import status_slice
from fieldops.plans.rollups import COLLECTED_VALUES, MONEY, OPEN_VALUES
from fieldops.plans.sessions import distinct_requests
from fieldops.session import prepare, stage
from fieldops.sources.tables import Tables

# Aging buckets by days past due: (label, lowest day, highest day or None).
AGING_BUCKETS = [("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90),
                 ("90+", 91, None)]
LATENCY_ACCURACY = 10_000


def _newest(df: DataFrame, col: str) -> Column:
    return df.agg(F.max(col)).scalar()


def aging_bucket(days: Column) -> Column:
    out = None
    for label, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def invoice_aging(invoice: DataFrame, lookup_value: DataFrame, as_of: Column) -> DataFrame:
    """Open receivables per client and aging bucket: live invoices not Paid or Collected,
    bucketed by days past due at ``as_of``."""
    collected = status_slice(lookup_value, "col", category="invoice", values=COLLECTED_VALUES)
    live = invoice.where(~F.col("is_deleted")).select("client_id", "amount", "due_date", "status_id")
    open_rows = live.join(collected, live["status_id"] == collected["col_lookup_id"], "left_anti")
    days = F.datediff(F.to_date(as_of), F.col("due_date"))
    return open_rows.groupBy("client_id", aging_bucket(days).alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(MONEY).alias("amount"))


def assignee_workload(project: DataFrame, lookup_value: DataFrame, app_user: DataFrame,
                      as_of: Column) -> DataFrame:
    """Per assignee of live projects: projects, open projects (Open or In Progress) and
    open projects past their due date at ``as_of``, with the assignee's name."""
    open_status = status_slice(lookup_value, "opn", values=OPEN_VALUES)
    live = project.where(~F.col("is_deleted")).select("assignee_id", "status_id", "due_date")
    flagged = live.join(open_status, live["status_id"] == open_status["opn_lookup_id"], "left")
    is_open = F.col("opn_lookup_id").isNotNull()
    totals = flagged.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(is_open).alias("open_projects"),
        F.count_if(is_open & (F.col("due_date") < F.to_date(as_of))).alias("overdue_projects"),
    )
    names = app_user.select(F.col("id").alias("assignee_id"),
                            F.concat_ws(" ", "first_name", "last_name").alias("assignee_name"))
    return totals.join(names, "assignee_id", "left").select(
        "assignee_id", "assignee_name", "projects", "open_projects", "overdue_projects")


def route_latency_daily(api_request: DataFrame) -> DataFrame:
    """Per UTC day and logged path: calls (distinct requests), approximate median and 95th
    percentile latency, and the maximum latency in milliseconds."""
    calls = distinct_requests(api_request)
    q = F.percentile_approx("latency_ms", [0.5, 0.95], LATENCY_ACCURACY)
    return calls.groupBy(F.to_date("received_at").alias("day"), "path").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("q"), F.max("latency_ms").alias("max_ms"),
    ).select("day", "path", "calls", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
             "max_ms")


def reply_times(message: DataFrame, app_user: DataFrame) -> DataFrame:
    """Every wait of a client for an answer in project chat, with the staff reply that ended it.

    A wait starts at a client message with no client message right before it and ends at the next
    staff message of the project.  Chats are cut into days, because one project may hold a large
    share of all messages: windows run within a day, and a table of one row per project and day
    carries the side of the last message, the client messages so far and the next reply across.
    """
    senders = app_user.select(F.col("id").alias("sender_id"), "is_client", "client_id")
    within = Window.partitionBy("project_id", "day")
    forward, backward = (within.orderBy("created_at", "id"),
                         within.orderBy(F.desc("created_at"), F.desc("id")))
    turns = stage(
        message.where(~F.col("is_deleted")).join(senders, "sender_id")
        .select("project_id", F.to_date("created_at").alias("day"), "created_at", "id", "is_client", "client_id")
        .withColumn("asked", F.count_if("is_client").over(forward.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("follows_client", F.lag("is_client").over(forward))
        .withColumn("reply", F.last(F.when(~F.col("is_client"), F.struct("created_at", "id", "asked")), True)
                    .over(backward.rowsBetween(Window.unboundedPreceding, 0)))
    )
    days = Window.partitionBy("project_id").orderBy("day")
    later = Window.partitionBy("project_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        turns.groupBy("project_id", "day")
        .agg(F.count_if("is_client").alias("n"),
             F.max_by("is_client", F.struct("created_at", "id")).alias("ends_with_client"),
             F.min(F.when(~F.col("is_client"), F.struct("created_at", "id", "asked"))).alias("first_reply"))
        .withColumn("before", F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy("project_id")))
        .withColumn("client_before", F.coalesce(F.lag("ends_with_client").over(days), F.lit(False)))
        .withColumn("next_reply", F.last(F.when(F.col("first_reply").isNotNull(), F.struct(
            "first_reply.created_at", "first_reply.id",
            (F.col("first_reply.asked") + F.col("before")).alias("asked"))), True).over(later))
        .select("project_id", "day", "before", "total", "client_before", "next_reply")
    )
    start = F.col("asked") + F.col("before")
    same_day = F.when(F.col("reply").isNotNull(), F.struct(
        "reply.created_at", "reply.id", (F.col("reply.asked") + F.col("before")).alias("asked")))
    waits = (
        turns.where("is_client").join(carried, ["project_id", "day"])
        .where(~F.coalesce("follows_client", "client_before"))
        .withColumn("ended", F.coalesce(same_day, "next_reply"))
    )
    micros = F.unix_micros("ended.created_at") - F.unix_micros("created_at")
    return waits.select(
        F.col("id").alias("message_id"), "project_id", "client_id", F.col("created_at").alias("asked_at"),
        (F.coalesce("ended.asked", "total") - start + 1).alias("client_messages"),
        F.col("ended.id").alias("reply_id"), F.col("ended.created_at").alias("replied_at"),
        F.floor(micros / 1_000_000).alias("wait_seconds"))


def quote_outcomes(quote: DataFrame, project: DataFrame, lookup_value: DataFrame) -> DataFrame:
    """How many live quotes, and how much money, clients approve or reject by month, trade and state of
    the work order, with all subtotals (null marks a column summed over).

    Quotes are added up per combination first, so the subtotals multiply a short table only.
    """
    names = lookup_value.select("id", "source_table", "value")
    place = project.select(F.col("id").alias("project_id"), "trade_id", "state_id")
    for label, source in (("trade", "project_trade"), ("state", "state")):
        found = F.broadcast(names.where(F.col("source_table") == source)
                            .select(F.col("id").alias(f"{label}_id"), F.col("value").alias(label)))
        place = place.join(found, f"{label}_id", "left")
    status = F.broadcast(names.join(lookup_value.where((F.col("source_table") == "status") & (F.col("category") == "quote"))
                                    .select("id"), "id", "left_semi")
                         .select(F.col("id").alias("status_id"), F.col("value").alias("status")))
    live = (quote.where(~F.col("is_deleted")).select("project_id", "status_id", "amount", "created_at")
            .join(place.select("project_id", "trade", "state"), "project_id", "left").join(status, "status_id", "left"))
    keys = ["month", "trade", "state"]
    approved = F.col("status") == "Approved"
    sums = live.groupBy(F.trunc("created_at", "month").alias("month"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in keys[1:])).agg(
        F.count("*").alias("quotes"), F.sum("amount").alias("amount"), F.count_if(approved).alias("approved"),
        F.sum(F.when(approved, F.col("amount"))).alias("approved_amount"),
        F.count_if(F.col("status") == "Rejected").alias("rejected"))
    totals = sums.cube(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns[3:]))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("amount", "approved_amount")}
    return totals.select(*keys, *(money.get(c, F.col(c)) for c in sums.columns[3:]),
                         F.try_divide("approved", F.col("approved") + F.col("rejected")).alias("approval_rate"))


def run_invoice_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    at = _newest(t.invoice, "created_at") if as_of is None else F.lit(as_of).cast("timestamp")
    return invoice_aging(t.invoice, t.lookup_value, at)


def run_assignee_workload(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    at = _newest(t.project, "created_at") if as_of is None else F.lit(as_of).cast("timestamp")
    return assignee_workload(t.project, t.lookup_value, t.app_user, at)


def run_route_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    return route_latency_daily(Tables(prepare(spark), root).api_request)


def run_reply_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return reply_times(t.message, t.app_user)


def run_quote_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return quote_outcomes(t.quote, t.project, t.lookup_value)
