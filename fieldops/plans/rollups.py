"""Revenue and workload rollups per client and overall (the dashboard metrics).

Invoices and projects are aggregated per client *before* they meet the client table, so
each side shrinks to one row per client with a partial (map-side) aggregate first; a client
holding a large share of the work is absorbed by that partial aggregation.  The two
aggregates and the client list are then joined on ``client_id``.

The legacy view joined invoices and projects to the client at once, which multiplied every
sum by the project count and every count by the invoice count.  ``fanout=True`` reproduces
those numbers arithmetically, without materialising the blown-up join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.lookups import status_slice
from fieldops.session import prepare
from fieldops.sources.tables import Tables

MONEY = "decimal(38,2)"
COLLECTED_VALUES = ["Paid", "Collected"]
OPEN_VALUES = ["Open", "In Progress"]


def invoice_totals(invoice: DataFrame, lookup_value: DataFrame) -> DataFrame:
    """Per client over live invoices: ``total_invoiced``, ``total_collected``, ``n_invoices``."""
    collected = status_slice(lookup_value, "col", category="invoice", values=COLLECTED_VALUES)
    live = invoice.where(~F.col("is_deleted")).select("client_id", "amount", "status_id")
    flagged = live.join(collected, live["status_id"] == collected["col_lookup_id"], "left")
    return flagged.groupBy("client_id").agg(
        F.sum("amount").alias("total_invoiced"),
        F.sum(F.when(F.col("col_lookup_id").isNotNull(), F.col("amount"))).alias("total_collected"),
        F.count(F.lit(1)).alias("n_invoices"),
    )


def project_totals(project: DataFrame, lookup_value: DataFrame) -> DataFrame:
    """Per client over live projects: ``total_projects`` and ``open_projects``."""
    open_status = status_slice(lookup_value, "opn", values=OPEN_VALUES)
    live = project.where(~F.col("is_deleted")).select("client_id", "status_id")
    flagged = live.join(open_status, live["status_id"] == open_status["opn_lookup_id"], "left")
    return flagged.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.count(F.col("opn_lookup_id")).alias("open_projects"),
    )


def client_aggregates(client: DataFrame, invoice: DataFrame, project: DataFrame,
                      lookup_value: DataFrame, fanout: bool = False) -> DataFrame:
    """One row per live client: invoiced, collected, project and open-project totals."""
    clients = client.where(~F.col("is_deleted")).select(F.col("id").alias("client_id"))
    inv = invoice_totals(invoice, lookup_value)
    prj = project_totals(project, lookup_value)
    joined = clients.join(inv, "client_id", "left").join(prj, "client_id", "left")
    zero = F.lit(0)
    total_invoiced = F.coalesce(F.col("total_invoiced"), zero.cast(MONEY))
    total_collected = F.coalesce(F.col("total_collected"), zero.cast(MONEY))
    total_projects = F.coalesce(F.col("total_projects"), zero.cast("bigint"))
    open_projects = F.coalesce(F.col("open_projects"), zero.cast("bigint"))
    if fanout:
        n_inv = F.greatest(F.coalesce(F.col("n_invoices"), zero.cast("bigint")), F.lit(1))
        n_prj = F.greatest(total_projects, F.lit(1))
        total_invoiced = total_invoiced * n_prj
        total_collected = total_collected * n_prj
        total_projects = total_projects * n_inv
        open_projects = open_projects * n_inv
    return joined.select(
        "client_id",
        total_invoiced.cast(MONEY).alias("total_invoiced"),
        total_collected.cast(MONEY).alias("total_collected"),
        total_projects.cast("bigint").alias("total_projects"),
        open_projects.cast("bigint").alias("open_projects"),
    )


def overall_aggregates(client: DataFrame, invoice: DataFrame, project: DataFrame,
                       lookup_value: DataFrame, fanout: bool = False) -> DataFrame:
    """The four client measures summed over all live clients; always exactly one row."""
    per_client = client_aggregates(client, invoice, project, lookup_value, fanout)
    return per_client.agg(
        F.coalesce(F.sum("total_invoiced"), F.lit(0)).cast(MONEY).alias("total_invoiced"),
        F.coalesce(F.sum("total_collected"), F.lit(0)).cast(MONEY).alias("total_collected"),
        F.coalesce(F.sum("total_projects"), F.lit(0)).cast("bigint").alias("total_projects"),
        F.coalesce(F.sum("open_projects"), F.lit(0)).cast("bigint").alias("open_projects"),
    )


def collected_for(clients: DataFrame, client: DataFrame, invoice: DataFrame,
                  lookup_value: DataFrame) -> DataFrame:
    """``total_collected`` of the live clients among ``clients`` (a frame of ``client_id``).

    Used by paged lists, whose ``clients`` frame is one page: only the
    invoices of those clients are aggregated.  The caller sets the page size, so Spark picks the join.
    """
    ids = clients.select("client_id").distinct()
    live = client.where(~F.col("is_deleted")).select(F.col("id").alias("client_id"))
    live_ids = live.join(ids, "client_id", "left_semi")
    inv = invoice.join(ids, "client_id", "left_semi")
    totals = invoice_totals(inv, lookup_value)
    return live_ids.join(totals, "client_id", "left").select(
        "client_id",
        F.coalesce(F.col("total_collected"), F.lit(0).cast(MONEY)).cast(MONEY)
        .alias("total_collected"),
    )


def run_client_aggregates(spark: SparkSession, root: str, fanout: bool = False) -> DataFrame:
    t = Tables(prepare(spark), root)
    return client_aggregates(t.client, t.invoice, t.project, t.lookup_value, fanout)


def run_overall_aggregates(spark: SparkSession, root: str, fanout: bool = False) -> DataFrame:
    t = Tables(prepare(spark), root)
    return overall_aggregates(t.client, t.invoice, t.project, t.lookup_value, fanout)
