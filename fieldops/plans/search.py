"""Cross-entity text search.

Each searchable row gets a ``search_text``: projects a 21-slot text of their own fields and
related labels, other entities a few of their own fields.  The six kinds form one corpus of
(source_table, record_id, search_text, is_deleted), searched by case-insensitive substring
patterns (see :mod:`fieldops.functions.patterns`).

Slots are joined with single spaces and a missing slot is the empty string, so slot
positions never shift.  Money prints with two decimals and dates as ``YYYY-MM-DD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.lookups import lookup_slice, status_slice
from fieldops.functions.patterns import (
    MIN_TERM_LENGTH, matches, term_like_pattern, term_like_pattern_col,
)
from fieldops.operators.ngram import literal_runs_col, many_term_matches
from fieldops.session import prepare, scratch_path
from fieldops.sources.tables import Tables

SEARCH_PATH = "/global-search"
DEFAULT_LIMIT = 10

# Columns whose change makes a project's search text stale.
WATCHED_PROJECT_COLUMNS = [
    "business_name", "address", "address_line1", "address_line2", "city", "zip_code", "nte",
    "due_date", "date_received", "scope_of_work", "special_notes", "visit_notes",
    "planned_resolution", "material_parts_needed", "client_id", "assignee_id", "priority_id",
    "type_id", "status_id", "trade_id", "state_id",
]


def _slot(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def joined_slots(*slots: Column | str) -> Column:
    """Slots joined by single spaces; a null slot is empty and keeps its separator."""
    return F.concat_ws(" ", *[_slot(s) for s in slots])


def project_search_text(project: DataFrame, client: DataFrame, app_user: DataFrame,
                        lookup_value: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, search_text) of every project, deleted ones included, with its columns ``keep``."""
    contacts = client.where(~F.col("is_deleted")).select(
        F.col("id").alias("_cid"),
        F.concat(F.col("poc_first_name"), F.lit(" "), F.col("poc_last_name")).alias("_contact"),
    )
    assignees = app_user.where(~F.col("is_deleted")).select(
        F.col("id").alias("_uid"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("_assignee"),
    )
    pr = lookup_slice(lookup_value, "pr", "project_priority")
    ty = lookup_slice(lookup_value, "ty", "project_type")
    tr = lookup_slice(lookup_value, "tr", "project_trade")
    st = status_slice(lookup_value, "st", category="project")
    sn = lookup_slice(lookup_value, "sn", "state")
    rows = (
        project.join(contacts, F.col("client_id") == F.col("_cid"), "left")
        .join(assignees, F.col("assignee_id") == F.col("_uid"), "left")
        .join(pr, F.col("priority_id") == F.col("pr_lookup_id"), "left")
        .join(ty, F.col("type_id") == F.col("ty_lookup_id"), "left")
        .join(tr, F.col("trade_id") == F.col("tr_lookup_id"), "left")
        .join(st, F.col("status_id") == F.col("st_lookup_id"), "left")
        .join(sn, F.col("state_id") == F.col("sn_lookup_id"), "left")
    )
    text = joined_slots(
        "business_name", "address", "address_line1", "address_line2", "city", "zip_code",
        "nte", "due_date", "date_received", "scope_of_work", "special_notes", "visit_notes",
        "planned_resolution", "material_parts_needed", "_contact", "_assignee", "pr_value",
        "ty_value", "tr_value", "st_value", "sn_value",
    )
    return rows.select("id", text.alias("search_text"), *keep)


def entity_search_text(client: DataFrame, document: DataFrame, quote: DataFrame,
                       invoice: DataFrame, message: DataFrame,
                       with_deleted_flag: bool = False) -> DataFrame:
    """(source_table, record_id, search_text) of clients, documents, quotes, invoices and
    messages; with ``with_deleted_flag`` also each row's ``is_deleted``."""
    parts = [
        ("client", client, joined_slots("company_name", "poc_first_name", "poc_last_name",
                                        "address_line_1", "address_line_2", "city", "zip_code")),
        ("document", document, joined_slots("file_name", "file_extension")),
        ("quote", quote, _slot("amount")),
        ("invoice", invoice, joined_slots("amount", "issuance_date")),
        ("message", message, _slot("content")),
    ]
    out = None
    for tag, df, text in parts:
        cols = [F.lit(tag).alias("source_table"), F.col("id").alias("record_id"),
                text.alias("search_text")]
        if with_deleted_flag:
            cols.append(F.col("is_deleted"))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def search_corpus(project: DataFrame, client: DataFrame, app_user: DataFrame,
                  lookup_value: DataFrame, document: DataFrame, quote: DataFrame,
                  invoice: DataFrame, message: DataFrame) -> DataFrame:
    """All six entity kinds as (source_table, record_id, search_text, is_deleted)."""
    texts = project_search_text(project, client, app_user, lookup_value, keep=("is_deleted",))
    projects = texts.select(
        F.lit("project").alias("source_table"), F.col("id").alias("record_id"), "search_text",
        "is_deleted",
    )
    others = entity_search_text(client, document, quote, invoice, message,
                                with_deleted_flag=True)
    return projects.unionByName(others)


def global_search(corpus: DataFrame, term: str | Column, limit: int = DEFAULT_LIMIT,
                  live_only: bool = False) -> DataFrame:
    """The first ``limit`` corpus matches of one term by (source_table, record_id)."""
    if isinstance(term, str):
        if term == "":
            raise ValueError("search term must not be empty")
        pattern = term_like_pattern(term)
        if pattern is None:
            return corpus.where(F.lit(False)).select(
                "source_table", "record_id", "search_text", "is_deleted")
        pattern_col = F.lit(pattern)
    elif term is None:
        raise ValueError("search term must not be null")
    else:
        pattern_col = term_like_pattern_col(term)
    rows = corpus if not live_only else corpus.where(~F.col("is_deleted"))
    return (
        rows.where(matches(F.col("search_text"), pattern_col))
        .orderBy("source_table", "record_id")
        .limit(limit)
        .select("source_table", "record_id", "search_text", "is_deleted")
    )


def project_search(project: DataFrame, client: DataFrame, app_user: DataFrame,
                   lookup_value: DataFrame, term: str | Column,
                   limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Newest live projects whose search text matches ``term``."""
    if isinstance(term, str):
        pattern = term_like_pattern(term)
        pattern_col = F.lit(pattern) if pattern is not None else F.lit(None).cast("string")
    else:
        pattern_col = term_like_pattern_col(term)
    live = project.where(~F.col("is_deleted"))
    texts = project_search_text(live, client, app_user, lookup_value,
                                keep=("business_name", "created_at"))
    return (
        texts.where(matches(F.col("search_text"), pattern_col))
        .orderBy(F.col("created_at").desc(), F.col("id").desc())
        .limit(limit)
        .select("id", "business_name", "created_at", "search_text")
    )


def logged_terms(api_request: DataFrame) -> DataFrame:
    """Distinct search terms of the global-search calls, kept exactly as typed."""
    return (
        api_request.where((F.col("path") == SEARCH_PATH) & F.col("body.term").isNotNull())
        .select(F.col("body.term").alias("term"))
        .distinct()
    )


def most_searched_term(api_request: DataFrame) -> str | Column:
    """The most often logged search term of at least the minimum length; a null column, which
    matches nothing, if there is none.

    The term is fetched first, so that the search compiles its pattern once and not per row.
    """
    top = (
        api_request.where((F.col("path") == SEARCH_PATH) & F.col("body.term").isNotNull()
                          & (F.char_length("body.term") >= MIN_TERM_LENGTH))
        .groupBy(F.col("body.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "term").first()
    )
    return top["term"] if top else F.lit(None).cast("string")


def bulk_search(terms: DataFrame, corpus: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Live-only global search for every term of ``terms`` at once: (term, rank,
    source_table, record_id), identical to :func:`global_search` per term."""
    prepared = (
        terms.select("term").distinct()
        .withColumn("pattern", term_like_pattern_col(F.col("term")))
        .where(F.col("pattern").isNotNull())
        .withColumn("runs", literal_runs_col(F.col("term")))
    )
    live = corpus.where(~F.col("is_deleted")).select(
        "source_table", "record_id", F.col("search_text").alias("text"))
    return many_term_matches(prepared, live, limit, ["source_table", "record_id"])


def refresh_search_text(old: DataFrame, new: DataFrame, client: DataFrame, app_user: DataFrame,
                        lookup_value: DataFrame) -> DataFrame:
    """(id, search_text) of every project in ``new``: recomputed for new projects and for
    projects whose watched columns changed (null-safely), kept from ``old`` otherwise.

    ``old`` holds the previous project rows with their stored ``search_text``.
    """
    prev = old.select(F.col("id").alias("_oid"), F.col("search_text").alias("_old_text"),
                      *[F.col(c).alias(f"_o_{c}") for c in WATCHED_PROJECT_COLUMNS])
    paired = new.join(prev, new["id"] == prev["_oid"], "left")
    changed = F.col("_oid").isNull()
    for c in WATCHED_PROJECT_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    flagged = paired.withColumn("_stale", changed)
    stale = flagged.where("_stale").select(*new.columns)
    kept = flagged.where(~F.col("_stale")).select("id", F.col("_old_text").alias("search_text"))
    fresh = project_search_text(stale, client, app_user, lookup_value)
    return fresh.unionByName(kept)


# ---------------------------------------------------------------- run functions

def _corpus(t: Tables) -> DataFrame:
    return search_corpus(t.project, t.client, t.app_user, t.lookup_value, t.document, t.quote,
                         t.invoice, t.message)


def run_project_search_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return project_search_text(t.project, t.client, t.app_user, t.lookup_value)


def run_entity_search_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return entity_search_text(t.client, t.document, t.quote, t.invoice, t.message)


def write_search_corpus(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the corpus, write it as a Parquet table at ``out`` and return the table."""
    t = Tables(prepare(spark), root)
    _corpus(t).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_search_corpus(spark: SparkSession, root: str) -> DataFrame:
    return write_search_corpus(spark, root, scratch_path(spark, "search_corpus"))


def run_global_search(spark: SparkSession, root: str, term: str | None = None,
                      limit: int = DEFAULT_LIMIT, live_only: bool = False) -> DataFrame:
    t = Tables(prepare(spark), root)
    chosen = most_searched_term(t.api_request) if term is None else term
    return global_search(_corpus(t), chosen, limit, live_only)


def run_project_search(spark: SparkSession, root: str, term: str | None = None,
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    t = Tables(prepare(spark), root)
    chosen = most_searched_term(t.api_request) if term is None else term
    return project_search(t.project, t.client, t.app_user, t.lookup_value, chosen, limit)


def run_bulk_search(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    t = Tables(prepare(spark), root)
    corpus = write_search_corpus(spark, root, scratch_path(spark, "search_corpus"))
    return bulk_search(logged_terms(t.api_request), corpus, limit)
