"""Enriched detail views: projects, clients, invoices, quotes and chat messages.

Lookup labels come from broadcast slices of the fixed lookup table.  Joins to clients, users
and documents are ordinary equi-joins that Spark plans from runtime sizes; the skewed keys in
this data (one national client, one dispatch desk assignee, one busy project) sit on the
large side of each join, which adaptive execution splits when a partition grows too big.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.lookups import lookup_slice, status_slice
from fieldops.session import prepare
from fieldops.sources.tables import Tables


def normalized_mentions(col: str = "mention_emails") -> F.Column:
    """Distinct, trimmed, lower-cased, non-empty mentioned emails, sorted; [] when none."""
    cleaned = F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")),
                          lambda e: F.lower(F.trim(e)))
    kept = F.filter(cleaned, lambda e: e.isNotNull() & (e != ""))
    return F.array_sort(F.array_distinct(kept))


def message_mentions(message: DataFrame, app_user: DataFrame) -> DataFrame:
    """Every message with its sender's email and names and its sorted mention list."""
    users = app_user.select(F.col("id").alias("_uid"), F.col("email").alias("sender_email"),
                            "first_name", "last_name")
    rows = message.select(
        F.col("id").alias("message_id"), "project_id", "created_at", "content", "sender_id",
        normalized_mentions().alias("mentions"),
    )
    joined = rows.join(users, rows["sender_id"] == users["_uid"], "left")
    return joined.select("message_id", "project_id", "created_at", "content", "sender_id",
                         "sender_email", "first_name", "last_name", "mentions")


def project_detail(project: DataFrame, lookup_value: DataFrame, client: DataFrame,
                   app_user: DataFrame) -> DataFrame:
    """Projects whose five lookups and assignee resolve, with labels, colours, the client's
    company (null when the client is unknown) and the assignee's full name."""
    pr = lookup_slice(lookup_value, "pr", "project_priority")
    ty = lookup_slice(lookup_value, "ty", "project_type")
    stt = lookup_slice(lookup_value, "sn", "state")
    tr = lookup_slice(lookup_value, "tr", "project_trade")
    st = status_slice(lookup_value, "st")
    users = app_user.select(F.col("id").alias("_uid"), "first_name", "last_name")
    clients = client.select(F.col("id").alias("_cid"),
                            F.col("company_name").alias("client_company_name"))
    rows = (
        project.select("id", "client_id", "business_name", "date_received", "due_date", "nte",
                       "priority_id", "type_id", "state_id", "trade_id", "status_id",
                       "assignee_id")
        .join(pr, F.col("priority_id") == F.col("pr_lookup_id"))
        .join(ty, F.col("type_id") == F.col("ty_lookup_id"))
        .join(stt, F.col("state_id") == F.col("sn_lookup_id"))
        .join(tr, F.col("trade_id") == F.col("tr_lookup_id"))
        .join(st, F.col("status_id") == F.col("st_lookup_id"))
        .join(users, F.col("assignee_id") == F.col("_uid"))
        .join(clients, F.col("client_id") == F.col("_cid"), "left")
    )
    return rows.select(
        "id", "client_id", "client_company_name", "business_name", "date_received", "due_date",
        "nte", F.col("pr_value").alias("priority_value"),
        F.col("pr_color").alias("priority_color"), F.col("ty_value").alias("type_value"),
        F.col("sn_value").alias("state_name"), F.col("tr_value").alias("trade_value"),
        F.col("st_value").alias("status_value"), F.col("st_color").alias("status_color"),
        "assignee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("assignee_name"),
    )


def client_detail(client: DataFrame, lookup_value: DataFrame) -> DataFrame:
    """Client cards whose state resolves and whose status is of the client category."""
    stt = lookup_slice(lookup_value, "sn", "state")
    st = status_slice(lookup_value, "st", category="client")
    rows = (
        client.join(stt, F.col("state_id") == F.col("sn_lookup_id"))
        .join(st, F.col("status_id") == F.col("st_lookup_id"))
    )
    return rows.select(
        "id", "company_name", "address_line_1", "city", "zip_code", "updates", "special_notes",
        "status_id", F.col("sn_value").alias("state_name"),
        F.col("st_value").alias("status_value"),
    )


def _with_file(df: DataFrame, document: DataFrame) -> DataFrame:
    files = document.select(F.col("id").alias("_doc_id"), "file_url", "document_type")
    return df.join(files, df["file_id"] == files["_doc_id"], "left").drop("_doc_id")


def invoice_detail(invoice: DataFrame, document: DataFrame) -> DataFrame:
    """Every invoice with its file's URL and type (null when the file is missing)."""
    rows = invoice.select("id", "number", "amount", "client_id", "status_id", "file_id",
                          "issuance_date", "due_date")
    return _with_file(rows, document)


def quote_detail(quote: DataFrame, document: DataFrame) -> DataFrame:
    """Every quote with its file's URL and type (null when the file is missing)."""
    rows = quote.select("id", "number", "amount", "project_id", "client_id", "status_id",
                        "file_id", "created_at")
    return _with_file(rows, document)


def run_message_mentions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return message_mentions(t.message, t.app_user)


def run_project_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return project_detail(t.project, t.lookup_value, t.client, t.app_user)


def run_client_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return client_detail(t.client, t.lookup_value)


def run_invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return invoice_detail(t.invoice, t.document)


def run_quote_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return quote_detail(t.quote, t.document)
