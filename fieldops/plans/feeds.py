"""Newest-first paged lists (feeds) of the CRM screens.

Every feed builds its candidate rows, then hands them to :func:`keyset_page`.  Lookups
(statuses, types) are broadcast; columns that only decorate the returned rows (file details,
collected revenue) are joined after the limit, so they touch ``size`` rows instead of the
whole candidate set.

Feeds scoped to one client or project take its id.  When no id is given, the run functions
page the parent with the most candidate rows, which keeps the scheduled reports meaningful
on any data; the pick is a scalar subquery evaluated inside the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.lookups import lookup_slice, status_slice
from fieldops.functions.patterns import contains_ci
from fieldops.operators.keyset import DEFAULT_PAGE_SIZE, first_pages_by_parent, keyset_page
from fieldops.plans.details import message_mentions
from fieldops.plans.rollups import collected_for
from fieldops.session import prepare
from fieldops.sources.tables import Tables

NOTIFICATION_ID_FORMAT = "%08x-0000-4000-8000-%012x"
NOTIFICATION_TAG = 11


def busiest(df: DataFrame, key: str) -> Column:
    """Scalar subquery: the ``key`` value with the most rows in ``df`` (ties: smallest)."""
    top = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by(F.col(key), F.struct(-F.col("n"), F.col(key))).alias(key))
    )
    return top.scalar()


def _param(value, default: Column) -> Column:
    return default if value is None else F.lit(value)


def _page_args(size=DEFAULT_PAGE_SIZE, cursor_ts=None, cursor_id=None, as_of=None) -> dict:
    return {"size": size, "cursor_ts": cursor_ts, "cursor_id": cursor_id, "as_of": as_of}


# ---------------------------------------------------------------- notifications

def latest_events(events: DataFrame) -> DataFrame:
    """One event per ``event_id``: the row with the latest ``ts``, then the largest
    ``props``.  Works on a stream too (as a keyed aggregation in update mode)."""
    latest = events.groupBy("event_id").agg(
        F.max(F.struct("ts", "props", "event_type", "user_id", "value")).alias("r")
    )
    return latest.select("event_id", "r.ts", "r.props", "r.event_type", "r.user_id", "r.value")


def notification_rows(events: DataFrame) -> DataFrame:
    """Notification columns of events that are already one per ``event_id``."""
    return events.select(
        F.format_string(NOTIFICATION_ID_FORMAT, F.lit(NOTIFICATION_TAG), F.col("event_id"))
        .alias("id"),
        F.col("event_type").alias("triggered_by_category"),
        F.when(F.col("event_type") == "error", F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("user"), F.col("user_id").cast("string"),
                            F.lit("@example.com")))
        .alias("triggered_by_user"),
        F.col("props").alias("content"),
        F.lit(False).alias("isprocessed"),
        F.col("ts").cast("timestamp").alias("created_at"),
    )


def build_notifications(events: DataFrame) -> DataFrame:
    """Notifications from the shared event stream, one per distinct ``event_id``."""
    return notification_rows(latest_events(events))


def notifications_page(events: DataFrame, **page) -> DataFrame:
    """Newest-first page of all notifications (not scoped to a user)."""
    return keyset_page(build_notifications(events), **page)


# ---------------------------------------------------------------- projects and clients

def projects_page(project: DataFrame, client: DataFrame, lookup_value: DataFrame,
                  **page) -> DataFrame:
    """Projects of a known client with a project-category status, newest first."""
    status = status_slice(lookup_value, "st", category="project")
    clients = client.select(F.col("id").alias("_cid"), "company_name")
    rows = (
        project.select("id", "client_id", "business_name", "due_date", "created_at", "status_id")
        .join(clients, F.col("client_id") == F.col("_cid"))
        .join(status, F.col("status_id") == F.col("st_lookup_id"))
        .select("id", "client_id", "business_name", "due_date", "created_at", "company_name",
                F.col("st_value").alias("status_value"))
    )
    return keyset_page(rows, **page)


def clients_page(client: DataFrame, lookup_value: DataFrame, invoice: DataFrame,
                 **page) -> DataFrame:
    """Clients with a client type and a client-category status, newest first, with their
    collected revenue (0.00 for deleted clients)."""
    ctype = lookup_slice(lookup_value, "ct", "client_type")
    status = status_slice(lookup_value, "st", category="client")
    rows = (
        client.select("id", "company_name", "created_at", "type_id", "status_id")
        .join(ctype, F.col("type_id") == F.col("ct_lookup_id"))
        .join(status, F.col("status_id") == F.col("st_lookup_id"))
        .select("id", "company_name", "created_at", F.col("ct_value").alias("type_value"),
                "status_id", F.col("st_value").alias("status_value"))
    )
    paged = keyset_page(rows, **page)
    revenue = collected_for(paged.select(F.col("id").alias("client_id")), client, invoice,
                            lookup_value)
    out = paged.join(revenue, paged["id"] == revenue["client_id"], "left")
    return out.select(
        "id", "company_name", "created_at", "type_value", "status_id", "status_value",
        F.coalesce(F.col("total_collected"), F.lit(0).cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias("total_revenue"),
        "total_count", "next_cursor_ts", "next_cursor_id",
    ).orderBy(F.col("created_at").desc(), F.col("id").desc())


# ---------------------------------------------------------------- one project

def messages_page(message: DataFrame, app_user: DataFrame, project: DataFrame,
                  project_id: Column | str, **page) -> DataFrame:
    """Messages of one existing project with sender and mentions, newest first."""
    pid = F.lit(project_id) if isinstance(project_id, str) else project_id
    known = project.where(F.col("id") == pid).select(F.col("id").alias("project_id"))
    scoped = message.where(F.col("project_id") == pid).join(known, "project_id", "left_semi")
    rows = message_mentions(scoped, app_user).select(
        "message_id", "created_at", "content", "sender_email", "first_name", "last_name",
        "mentions",
    )
    return keyset_page(rows, id_col="message_id", **page)


def project_quotes_page(quote: DataFrame, lookup_value: DataFrame, project_id: Column | str,
                        **page) -> DataFrame:
    """Quotes of one project with a quote-category status, newest first."""
    pid = F.lit(project_id) if isinstance(project_id, str) else project_id
    status = status_slice(lookup_value, "st", category="quote")
    rows = (
        quote.where(F.col("project_id") == pid)
        .join(status, F.col("status_id") == F.col("st_lookup_id"))
        .select(F.col("id").alias("quote_id"), "number",
                F.col("created_at").alias("date_created"), "amount",
                F.col("st_value").alias("status"))
    )
    return keyset_page(rows, ts_col="date_created", id_col="quote_id", **page)


def _document_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("id").alias("document_id"), F.col("file_name").alias("title"),
        F.col("file_extension").alias("type"), "document_type",
        F.col("created_at").alias("date_uploaded"),
    )


def project_documents_page(document: DataFrame, project_id: Column | str, **page) -> DataFrame:
    """Files of one project, any purpose, newest first."""
    pid = F.lit(project_id) if isinstance(project_id, str) else project_id
    rows = _document_rows(document.where(F.col("project_id") == pid))
    return keyset_page(rows, ts_col="date_uploaded", id_col="document_id", **page)


# ---------------------------------------------------------------- one client

def client_invoices_page(invoice: DataFrame, lookup_value: DataFrame, client_id: Column | str,
                         q: str | None = None, **page) -> DataFrame:
    """Invoices of one client with an invoice-category status, optionally filtered by the
    invoice number's text."""
    cid = F.lit(client_id) if isinstance(client_id, str) else client_id
    status = status_slice(lookup_value, "st", category="invoice")
    scoped = invoice.where(F.col("client_id") == cid)
    if q is not None:
        scoped = scoped.where(contains_ci(F.col("number").cast("string"), q))
    rows = scoped.join(status, F.col("status_id") == F.col("st_lookup_id")).select(
        F.col("id").alias("invoice_id"), "number", F.col("created_at").alias("date_created"),
        "issuance_date", "amount", F.col("st_value").alias("status_value"),
    )
    return keyset_page(rows, ts_col="date_created", id_col="invoice_id", **page)


def client_documents_page(document: DataFrame, client_id: Column | str, purpose: str,
                          q: str | None = None, **page) -> DataFrame:
    """Files of one client with one purpose, optionally filtered by file name."""
    cid = F.lit(client_id) if isinstance(client_id, str) else client_id
    scoped = document.where((F.col("client_id") == cid) & (F.col("purpose") == purpose))
    if q is not None:
        scoped = scoped.where(contains_ci(F.col("file_name"), q))
    return keyset_page(_document_rows(scoped), ts_col="date_uploaded", id_col="document_id",
                       **page)


def client_open_projects_page(project: DataFrame, lookup_value: DataFrame,
                              client_id: Column | str, q: str | None = None,
                              **page) -> DataFrame:
    """Projects of one client whose status is project/Open (not In Progress)."""
    cid = F.lit(client_id) if isinstance(client_id, str) else client_id
    status = status_slice(lookup_value, "st", category="project", values=["Open"])
    scoped = project.where(F.col("client_id") == cid)
    if q is not None:
        scoped = scoped.where(contains_ci(F.col("business_name"), q))
    rows = scoped.join(status, F.col("status_id") == F.col("st_lookup_id")).select(
        F.col("id").alias("project_id"), "business_name",
        F.col("created_at").alias("date_created"), "due_date",
        F.col("st_value").alias("status_value"),
    )
    return keyset_page(rows, ts_col="date_created", id_col="project_id", **page)


def billings_page(invoice: DataFrame, lookup_value: DataFrame, document: DataFrame,
                  **page) -> DataFrame:
    """Invoices in a billing-category status with their file details, newest first."""
    status = status_slice(lookup_value, "st", category="billing")
    rows = invoice.join(status, F.col("status_id") == F.col("st_lookup_id")).select(
        F.col("id").alias("invoice_id"), "number", "issuance_date", "due_date",
        F.col("created_at").alias("date_created"), "amount",
        F.col("st_value").alias("status_value"), "file_id",
    )
    paged = keyset_page(rows, ts_col="date_created", id_col="invoice_id", **page)
    files = document.select(F.col("id").alias("_doc_id"), "file_url", "file_name",
                            "file_extension", "document_type")
    files = files.join(paged.select(F.col("file_id").alias("_doc_id")).distinct(),
                       "_doc_id", "left_semi")
    out = paged.join(files, paged["file_id"] == files["_doc_id"], "left")
    return out.select(
        "invoice_id", "number", "issuance_date", "due_date", "date_created", "amount",
        "status_value", "file_url", "file_name", "file_extension", "document_type",
        "total_count", "next_cursor_ts", "next_cursor_id",
    ).orderBy(F.col("date_created").desc(), F.col("invoice_id").desc())


# ---------------------------------------------------------------- all messages

def messages_keyset_page(message: DataFrame, **page) -> DataFrame:
    """The generic keyset page shown on all messages."""
    return keyset_page(message.select("id", "created_at"), **page)


def message_first_pages(message: DataFrame, size: int = DEFAULT_PAGE_SIZE,
                        as_of=None) -> DataFrame:
    """First message page, count and cursor of every project at once."""
    rows = message.select("project_id", F.col("id").alias("message_id"), "created_at")
    return first_pages_by_parent(rows, "project_id", size=size, as_of=as_of,
                                 id_col="message_id")


# ---------------------------------------------------------------- run functions

def run_notifications_page(spark: SparkSession, root: str, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    return notifications_page(t.events, **_page_args(**page))


def run_projects_page(spark: SparkSession, root: str, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    return projects_page(t.project, t.client, t.lookup_value, **_page_args(**page))


def run_clients_page(spark: SparkSession, root: str, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    return clients_page(t.client, t.lookup_value, t.invoice, **_page_args(**page))


def run_messages_page(spark: SparkSession, root: str, project_id: str | None = None,
                      **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    pid = _param(project_id, busiest(t.message, "project_id"))
    return messages_page(t.message, t.app_user, t.project, pid, **_page_args(**page))


def run_project_quotes_page(spark: SparkSession, root: str, project_id: str | None = None,
                            **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    pid = _param(project_id, busiest(t.quote, "project_id"))
    return project_quotes_page(t.quote, t.lookup_value, pid, **_page_args(**page))


def run_project_documents_page(spark: SparkSession, root: str, project_id: str | None = None,
                               **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    pid = _param(project_id, busiest(t.document, "project_id"))
    return project_documents_page(t.document, pid, **_page_args(**page))


def run_client_invoices_page(spark: SparkSession, root: str, client_id: str | None = None,
                             q: str | None = None, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    cid = _param(client_id, busiest(t.invoice, "client_id"))
    return client_invoices_page(t.invoice, t.lookup_value, cid, q, **_page_args(**page))


def run_onboarding_documents_page(spark: SparkSession, root: str, client_id: str | None = None,
                                  q: str | None = None, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    docs = t.document.where(F.col("purpose") == "onboarding_paperwork")
    cid = _param(client_id, busiest(docs, "client_id"))
    return client_documents_page(t.document, cid, "onboarding_paperwork", q,
                                 **_page_args(**page))


def run_insurance_documents_page(spark: SparkSession, root: str, client_id: str | None = None,
                                 q: str | None = None, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    docs = t.document.where(F.col("purpose") == "insurance")
    cid = _param(client_id, busiest(docs, "client_id"))
    return client_documents_page(t.document, cid, "insurance", q, **_page_args(**page))


def run_client_open_projects_page(spark: SparkSession, root: str, client_id: str | None = None,
                                  q: str | None = None, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    cid = _param(client_id, busiest(t.project, "client_id"))
    return client_open_projects_page(t.project, t.lookup_value, cid, q, **_page_args(**page))


def run_billings_page(spark: SparkSession, root: str, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    return billings_page(t.invoice, t.lookup_value, t.document, **_page_args(**page))


def run_keyset_page(spark: SparkSession, root: str, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    return messages_keyset_page(t.message, **_page_args(**page))


def run_first_pages_by_parent(spark: SparkSession, root: str, size: int = DEFAULT_PAGE_SIZE,
                              as_of=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    return message_first_pages(t.message, size=size, as_of=as_of)
