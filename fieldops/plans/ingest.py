"""Validated bulk ingest.

Each job takes a table of requests with a unique ``request_seq`` (or the log's
``request_id``), checks every request against its rules in a fixed order and returns an
:class:`IngestResult`: the outcome of every request (``reason`` is null when accepted, else
the first failing rule), the rows to append per target table, and the rejects.  A request
is accepted or rejected whole.

Names are resolved against broadcast slices of the fixed lookup table; references to
clients, projects and users are equi-joins against the key columns only.  New ids are
hashed from (table, batch, request), so replaying a batch yields the same rows, and new
invoice and quote numbers are the current maximum plus ``request_seq`` (unique, rising,
gaps allowed) -- no global ranking is needed.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.ids import token_from, uuid_from
from fieldops.functions.lookups import lookup_slice, status_id_of
from fieldops.functions.roles import first_direct_role
from fieldops.operators.versioned import append_rows
from fieldops.plans.details import normalized_mentions
from fieldops.plans.search import project_search_text
from fieldops.plans.sessions import distinct_requests, hours
from fieldops.session import prepare, scratch_path, stage
from fieldops.sources.tables import Tables

LOGIN_PATH = "/auth/login"
DEFAULT_TTL_HOURS = 24


@dataclass
class IngestResult:
    """Outcome per request plus the rows each target table gains."""

    outcomes: DataFrame
    appends: dict[str, DataFrame] = field(default_factory=dict)
    key: str = "request_seq"

    @property
    def rejects(self) -> DataFrame:
        return self.outcomes.where(F.col("reason").isNotNull()).select(self.key, "reason")

    def write(self, root: str, name: str, batch: str = "0") -> None:
        """Append the new rows to their tables under ``root`` and the rejects to
        ``<name>_rejects``; a ``batch`` that is already there is left alone."""
        for table, rows in self.appends.items():
            append_rows(rows, root, table, batch)
        append_rows(self.rejects, root, f"{name}_rejects", batch)


def missing(c: Column | str, text: bool = True) -> Column:
    """Null, or for text also the empty string (blanks alone count as present)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == "") if text else col.isNull()


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    chain = None
    for cond, reason in rules:
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))
    return chain.otherwise(F.lit(None).cast("string"))


def _known(df: DataFrame, col: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[col]`` is one of ``ids`` (a one-column frame of keys)."""
    keys = ids.select(F.col(ids.columns[0]).alias(f"_{flag}_key")).distinct()
    joined = df.join(keys, df[col] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.col(f"_{flag}_key").isNotNull()).drop(f"_{flag}_key")


def _by_name(df: DataFrame, name_col: str, lookup_value: DataFrame, source_table: str,
             out_id: str) -> DataFrame:
    """Resolve a lookup name (exact) to its id in ``out_id`` (null when unknown)."""
    sl = lookup_slice(lookup_value, "nm", source_table).select(
        F.col("nm_value").alias(f"_{out_id}_name"), F.col("nm_lookup_id").alias(out_id))
    sl = sl.groupBy(f"_{out_id}_name").agg(F.min(out_id).alias(out_id))
    return df.join(F.broadcast(sl), df[name_col] == F.col(f"_{out_id}_name"), "left").drop(
        f"_{out_id}_name")


# ---------------------------------------------------------------- projects

def ingest_projects(requests: DataFrame, client: DataFrame, lookup_value: DataFrame,
                    app_user: DataFrame, as_of: Column, batch: str) -> IngestResult:
    """Create work orders.  Requests carry the project fields with ``priority``, ``trade``
    and ``state`` given by name."""
    r = _known(requests, "client_id", client.select("id"), "_client_ok")
    r = _by_name(r, "priority", lookup_value, "project_priority", "priority_id")
    r = _by_name(r, "trade", lookup_value, "project_trade", "trade_id")
    r = _by_name(r, "state", lookup_value, "state", "state_id")
    reason = first_failure(
        (missing("client_id") | missing("business_name") | missing("date_received", text=False),
         "missing_field"),
        (~F.col("_client_ok"), "unknown_client"),
        (F.col("priority_id").isNull(), "unknown_priority"),
        (F.col("trade_id").isNull(), "unknown_trade"),
        (F.col("state_id").isNull(), "unknown_state"),
    )
    open_status = status_id_of(lookup_value, "project", "Open").scalar()
    default_type = (
        lookup_value.where(F.col("source_table") == "project_type")
        .agg(F.min_by("id", F.struct("value", "id")))
        .scalar()
    )
    address = F.trim(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                        ["address_line1", "address_line2", "city", "state",
                                         "zip_code"]]))
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()

    def when_ok(value: Column) -> Column:
        return F.when(accepted, value)

    outcomes = r.select(
        "request_seq", "reason",
        when_ok(address).alias("address"), when_ok(open_status).alias("status_id"),
        when_ok(default_type).alias("type_id"), when_ok(F.col("priority_id")).alias("priority_id"),
        when_ok(F.col("trade_id")).alias("trade_id"), when_ok(F.col("state_id")).alias("state_id"),
    )
    new_rows = r.where(accepted).select(
        uuid_from(F.lit("project"), F.lit(batch), F.col("request_seq")).alias("id"),
        "client_id", "priority_id", default_type.alias("type_id"), address.alias("address"),
        "address_line1", "address_line2", "city", "state_id", "zip_code", "trade_id",
        open_status.alias("status_id"), "nte", "business_name", "due_date", "scheduled_date",
        "date_received", "scope_of_work", "special_notes",
        F.lit("").alias("visit_notes"), F.lit("").alias("planned_resolution"),
        F.lit("").alias("material_parts_needed"), "assignee_id",
        as_of.alias("created_at"), as_of.alias("updated_at"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    texts = project_search_text(new_rows, client, app_user, lookup_value)
    return IngestResult(outcomes, {"project": new_rows, "project_search_text": texts})


# ---------------------------------------------------------------- clients and rates

RATE_TYPES = ["handyman", "helper", "electrical", "plumbing", "hvac"]


def unpivot_client_rates(requests: DataFrame) -> DataFrame:
    """(client_id, rate_type, rate_amount) of every rate that is neither null nor zero."""
    long = requests.select("client_id", *[F.col(t).cast("int").alias(t) for t in RATE_TYPES]).unpivot(
        "client_id", RATE_TYPES, "rate_type", "rate_amount")
    return long.where(F.col("rate_amount").isNotNull() & (F.col("rate_amount") != 0))


def ingest_clients(requests: DataFrame, lookup_value: DataFrame, as_of: Column,
                   batch: str) -> IngestResult:
    """Create clients.  Requests carry the client fields with ``type`` and ``state`` by
    name and the five trade rates."""
    r = _by_name(requests, "type", lookup_value, "client_type", "type_id")
    r = _by_name(r, "state", lookup_value, "state", "state_id")
    reason = first_failure(
        (missing("company_name") | missing("poc_first_name") | missing("poc_last_name"),
         "missing_field"),
        (F.col("type_id").isNull(), "unknown_type"),
        (F.col("state_id").isNull(), "unknown_state"),
    )
    active = status_id_of(lookup_value, "client", "Active").scalar()
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()
    outcomes = r.select(
        "request_seq", "reason",
        F.when(accepted, F.col("type_id")).alias("type_id"),
        F.when(accepted, F.col("state_id")).alias("state_id"),
        F.when(accepted, active).alias("status_id"),
    )
    ok = r.where(accepted).withColumn(
        "client_id", uuid_from(F.lit("client"), F.lit(batch), F.col("request_seq")))
    new_rows = ok.select(
        F.col("client_id").alias("id"), "company_name", "poc_first_name", "poc_last_name",
        "type_id", active.alias("status_id"), "address_line_1", "address_line_2", "city",
        "state_id", "zip_code", "general_onboarding_email", "phone_number_main_line",
        "accounting_email", "accounting_phone_number", "pay_terms", "trip_rate",
        F.lit("").alias("updates"), F.lit("").alias("special_notes"),
        as_of.alias("created_at"), as_of.alias("updated_at"), F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    return IngestResult(outcomes, {"client": new_rows, "client_rate": unpivot_client_rates(ok)})


# ---------------------------------------------------------------- invoices and quotes

def _document_rows(ok: DataFrame, purpose: str, batch: str, as_of: Column,
                   project: Column) -> DataFrame:
    return ok.select(
        F.col("_doc_id").alias("id"), "file_name",
        F.concat(F.lit("files/"), F.col("_doc_id"), F.lit("/"), F.col("file_name")).alias("file_url"),
        "file_extension", F.col("file_size").cast("bigint").alias("file_size"),
        F.col("file_extension").alias("document_type"), project.alias("project_id"), "client_id",
        as_of.alias("created_at"), as_of.alias("updated_at"), F.lit(purpose).alias("purpose"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def ingest_invoices(requests: DataFrame, client: DataFrame, lookup_value: DataFrame,
                    invoice: DataFrame, as_of: Column, batch: str) -> IngestResult:
    """Each accepted request writes one invoice file record and one invoice billed as
    billing/Pending with a new number."""
    r = _known(requests, "client_id", client.select("id"), "_client_ok")
    reason = first_failure(
        (~F.col("_client_ok"), "unknown_client"),
        (missing("amount", text=False) | missing("issuance_date", text=False)
         | missing("due_date", text=False) | missing("file_name"), "missing_field"),
    )
    pending = status_id_of(lookup_value, "billing", "Pending").scalar()
    top = invoice.agg(F.coalesce(F.max("number"), F.lit(0)).cast("bigint")).scalar()
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()
    outcomes = r.select(
        "request_seq", "reason",
        F.when(accepted, F.lit("invoice")).alias("purpose"),
        F.when(accepted, F.col("file_extension")).alias("document_type"),
        F.when(accepted, F.col("file_size").cast("bigint")).alias("file_size"),
        F.when(accepted, pending).alias("status_id"),
    )
    ok = r.where(accepted).withColumn(
        "_doc_id", uuid_from(F.lit("document"), F.lit(batch), F.col("request_seq")))
    docs = _document_rows(ok, "invoice", batch, as_of, F.lit(None).cast("string"))
    rows = ok.select(
        uuid_from(F.lit("invoice"), F.lit(batch), F.col("request_seq")).alias("id"),
        (top + F.col("request_seq")).cast("bigint").alias("number"), "due_date", "issuance_date",
        as_of.alias("created_at"), as_of.alias("updated_at"), "amount", "client_id",
        pending.alias("status_id"), F.col("_doc_id").alias("file_id"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    return IngestResult(outcomes, {"document": docs, "invoice": rows})


def ingest_quotes(requests: DataFrame, project: DataFrame, client: DataFrame,
                  lookup_value: DataFrame, quote: DataFrame, as_of: Column,
                  batch: str) -> IngestResult:
    """Each accepted request writes one quote file record and one quote/Pending quote."""
    r = _known(requests, "project_id", project.select("id"), "_project_ok")
    r = _known(r, "client_id", client.select("id"), "_client_ok")
    reason = first_failure(
        (~F.col("_project_ok"), "unknown_project"),
        (~F.col("_client_ok"), "unknown_client"),
        (missing("amount", text=False) | missing("file_name"), "missing_field"),
    )
    pending = status_id_of(lookup_value, "quote", "Pending").scalar()
    top = quote.agg(F.coalesce(F.max("number"), F.lit(0)).cast("bigint")).scalar()
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()
    outcomes = r.select(
        "request_seq", "reason",
        F.when(accepted, F.lit("quote")).alias("purpose"),
        F.when(accepted, F.col("file_extension")).alias("document_type"),
        F.when(accepted, pending).alias("status_id"),
    )
    ok = r.where(accepted).withColumn(
        "_doc_id", uuid_from(F.lit("document"), F.lit(batch), F.col("request_seq")))
    docs = _document_rows(ok, "quote", batch, as_of, F.col("project_id"))
    rows = ok.select(
        uuid_from(F.lit("quote"), F.lit(batch), F.col("request_seq")).alias("id"),
        (top + F.col("request_seq")).cast("bigint").alias("number"),
        as_of.alias("created_at"), as_of.alias("updated_at"), "amount", "project_id", "client_id",
        pending.alias("status_id"), F.col("_doc_id").alias("file_id"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    return IngestResult(outcomes, {"document": docs, "quote": rows})


def ingest_insurance(requests: DataFrame, client: DataFrame, as_of: Column,
                     batch: str) -> IngestResult:
    """Append a policy row for every request naming a known client; never update."""
    r = _known(requests, "client_id", client.select("id"), "_client_ok")
    r = r.withColumn("reason", first_failure((~F.col("_client_ok"), "unknown_client")))
    outcomes = r.select("request_seq", "client_id", "reason", "provider", "policy_number",
                        "start_date", "end_date")
    rows = r.where(F.col("reason").isNull()).select(
        uuid_from(F.lit("insurance"), F.lit(batch), F.col("request_seq")).alias("id"),
        "client_id", "provider", "policy_number",
        F.col("coverage").cast("decimal(18,2)").alias("coverage_amount"), "start_date",
        "end_date", as_of.alias("created_at"), as_of.alias("updated_at"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    return IngestResult(outcomes, {"insurance": rows})


# ---------------------------------------------------------------- messages

def ingest_messages(messages: DataFrame, app_user: DataFrame, access_rule: DataFrame,
                    project: DataFrame) -> IngestResult:
    """Accept chat messages as sent (one request per message ``id``): stamp the sender's
    first direct role and the mention flag; one mention row per distinct mentioned email."""
    m = messages.select("id", "project_id", "content", "sender_id",
                        normalized_mentions().alias("_mentions"))
    m = _known(m, "project_id", project.select("id"), "_project_ok")
    emails = app_user.select(F.lower("email").alias("_email")).distinct()
    unknown = (
        m.select("id", F.explode("_mentions").alias("_email"))
        .join(emails, "_email", "left_anti")
        .select("id").distinct().withColumn("_unknown_mention", F.lit(True))
    )
    senders = app_user.select(F.col("id").alias("sender_id"), F.lower("email").alias("email_lc"))
    roles = first_direct_role(access_rule)
    sender_roles = senders.join(roles, "email_lc").select("sender_id", F.col("role").alias("_role"))
    r = m.join(unknown, "id", "left").join(sender_roles, "sender_id", "left")
    reason = first_failure(
        (~F.col("_project_ok"), "unknown_project"),
        (missing("content"), "missing_content"),
        (F.coalesce(F.col("_unknown_mention"), F.lit(False)), "unknown_mention"),
    )
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()
    outcomes = r.select(
        F.col("id").alias("message_id"), "reason",
        F.when(accepted, F.coalesce(F.col("_role"), F.lit(""))).alias("sender_role"),
        F.when(accepted, F.size("_mentions") > 0).alias("has_mentions"),
        F.when(accepted, F.size("_mentions").cast("int")).alias("mention_count"),
    )
    ok = r.where(accepted)
    mentions = ok.select(F.col("id").alias("message_id"),
                         F.explode("_mentions").alias("user_email"))
    stamped = messages.join(
        ok.select("id", F.coalesce(F.col("_role"), F.lit("")).alias("_role"),
                  (F.size("_mentions") > 0).alias("_has")), "id"
    ).withColumn("sender_role", F.col("_role")).withColumn("has_mentions", F.col("_has")).drop(
        "_role", "_has")
    return IngestResult(outcomes, {"message": stamped, "message_mention": mentions},
                        key="message_id")


# ---------------------------------------------------------------- sign-in links

def login_link_uuid(request_id: Column) -> Column:
    """The id of the link issued for a login call."""
    return uuid_from(F.lit("magic_link"), request_id)


def ingest_login_links(api_request: DataFrame, app_user: DataFrame,
                       ttl_hours: int = DEFAULT_TTL_HOURS, secret: str | None = None) -> IngestResult:
    """Login calls become new unconsumed, unsent sign-in links for known users who are not
    blacklisted.  Tokens are keyed with ``secret``, by default a new random one, so that
    nobody can work them out from a request id."""
    secret = secret or secrets.token_hex(32)
    calls = distinct_requests(api_request.where(F.col("path") == LOGIN_PATH)).select(
        "request_id", "received_at", F.col("body.email").alias("email"))
    users = app_user.groupBy(F.lower("email").alias("_email")).agg(
        F.bool_and("is_blacklisted").alias("_all_blacklisted"))
    r = calls.join(users, F.lower(calls["email"]) == users["_email"], "left")
    reason = first_failure(
        (missing("email"), "missing_email"),
        (F.col("_email").isNull(), "unknown_user"),
        (F.col("_all_blacklisted"), "blacklisted"),
    )
    r = stage(r.withColumn("reason", reason))
    accepted = F.col("reason").isNull()
    expires = F.col("received_at") + hours(ttl_hours)
    outcomes = r.select(
        "request_id", "reason",
        F.when(accepted, F.col("email")).alias("user_email"),
        F.when(accepted, F.lit("login")).alias("purpose"),
        F.when(accepted, expires).alias("expires_at"),
    )
    links = r.where(accepted).select(
        login_link_uuid(F.col("request_id")).alias("uuid"),
        F.col("email").alias("user_email"), token_from(secret, F.col("request_id")).alias("token"),
        expires.alias("expires_at"), F.lit(False).alias("consumed"), F.lit("login").alias("purpose"),
        F.lit(False).alias("is_sent"), F.col("email").alias("send_to"),
    )
    return IngestResult(outcomes, {"magic_link": links}, key="request_id")


# ---------------------------------------------------------------- run functions

def run_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    result = ingest_messages(t.message, t.app_user, t.access_rule, t.project)
    result.write(scratch_path(spark, "ingest_messages"), "message")
    return result.outcomes


def run_ingest_login_links(spark: SparkSession, root: str,
                           ttl_hours: int = DEFAULT_TTL_HOURS) -> DataFrame:
    t = Tables(prepare(spark), root)
    result = ingest_login_links(t.api_request, t.app_user, ttl_hours)
    result.write(scratch_path(spark, "ingest_login_links"), "login_links")
    return result.outcomes
