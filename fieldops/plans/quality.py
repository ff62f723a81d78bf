"""Data-quality jobs: typed load, column rules, key clashes, orphans and the nightly report.

Every check is one pass per table: each row produces an array of its broken rules, which
is compacted and exploded, so a table is scanned once however many rules it has.  Orphan
checks union all references to the same parent table and anti-join them with that parent
once; lookup parents are broadcast (the lookup table is small and fixed).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.ids import uuid_from
from fieldops.operators.versioned import write_version
from fieldops.session import prepare, scratch_path
from fieldops.sources.tables import (
    CRM_TABLES, FILLED, Tables, column_names, read_table, schema_of, table_path,
)

# Tables checked by the row rules, and by the key and orphan checks.
RULE_TABLES = ["lookup_value", "client", "app_user", "project", "document", "invoice", "quote",
               "message", "magic_link"]
KEY_TABLES = RULE_TABLES + ["access_rule"]

# Length limits (characters) of string columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "client": {
        "company_name": 255, "poc_first_name": 255, "poc_last_name": 255,
        "address_line_1": 255, "address_line_2": 255, "city": 255, "zip_code": 255,
        "phone_number_main_line": 255, "accounting_phone_number": 255,
    },
    "app_user": {"first_name": 255, "last_name": 255},
    "project": {
        "address": 255, "address_line1": 255, "address_line2": 255, "city": 255,
        "business_name": 255, "zip_code": 20,
    },
    "document": {"file_name": 255, "document_type": 255, "file_extension": 50, "purpose": 100},
    "magic_link": {"purpose": 32},
}

HEX_COLOR = r"^#[0-9a-fA-F]{6}\z"
CANONICAL_UUID4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# Foreign keys: (child table, column, parent table, lookup list or None).
FOREIGN_KEYS = [
    ("client", "type_id", "lookup_value", "client_type"),
    ("client", "status_id", "lookup_value", "status"),
    ("client", "state_id", "lookup_value", "state"),
    ("project", "priority_id", "lookup_value", "project_priority"),
    ("project", "type_id", "lookup_value", "project_type"),
    ("project", "trade_id", "lookup_value", "project_trade"),
    ("project", "status_id", "lookup_value", "status"),
    ("project", "state_id", "lookup_value", "state"),
    ("invoice", "status_id", "lookup_value", "status"),
    ("quote", "status_id", "lookup_value", "status"),
    ("project", "client_id", "client", None),
    ("invoice", "client_id", "client", None),
    ("quote", "client_id", "client", None),
    ("document", "client_id", "client", None),
    ("app_user", "client_id", "client", None),
    ("project", "assignee_id", "app_user", None),
    ("message", "sender_id", "app_user", None),
    ("quote", "project_id", "project", None),
    ("document", "project_id", "project", None),
    ("message", "project_id", "project", None),
    ("invoice", "file_id", "document", None),
    ("quote", "file_id", "document", None),
    ("message", "file_attachment_id", "document", None),
]

# Default lookup values, added only to an empty list (or an empty status category).
SEED_LOOKUPS = [
    ("project_priority", None, "P1 - Emergency"),
    ("project_priority", None, "P2 - Same Day"),
    ("project_priority", None, "P3 - Standard"),
    ("project_type", None, "Repair"),
    ("project_type", None, "Installation"),
    ("project_trade", None, "Electrical"),
    ("project_trade", None, "Plumbing"),
    ("client_type", None, "Retail"),
    ("client_type", None, "Corporate"),
    ("pay_term", None, "Net 30"),
    ("pay_term", None, "Net 60"),
    ("status", "project", "Open"),
    ("status", "project", "Delayed"),
    ("status", "quote", "Pending"),
    ("status", "quote", "Approved"),
    ("status", "invoice", "Sent"),
    ("status", "invoice", "Paid"),
    ("status", "client", "Active"),
    ("status", "client", "Inactive"),
]


def first_column(name: str) -> str:
    return column_names(name)[0]


# ---------------------------------------------------------------- typed load

def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless the stored file has exactly the declared columns, order and types."""
    declared = schema_of(name)
    stored = spark.read.parquet(table_path(root, name)).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    have = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    if want != have:
        raise ValueError(f"table {name}: stored schema {have} does not match declared {want}")


def load_typed_tables(spark: SparkSession, root: str, out: str,
                      tables: list[str] | None = None) -> DataFrame:
    """Read each table under its declared schema, write a typed copy under ``out`` and
    return (table_name, row_count) of the written copies.  A schema mismatch fails the job
    before anything is written."""
    names = tables or CRM_TABLES
    for name in names:
        check_schema(spark, root, name)
    counts = None
    for name in names:
        target = os.path.join(out, name)
        read_table(spark, root, name).write.mode("errorifexists").parquet(target)
        written = spark.read.schema(schema_of(name)).parquet(target).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        counts = written if counts is None else counts.unionByName(written)
    return counts


# ---------------------------------------------------------------- row rules

def _rule(cond: Column, column: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def row_violations_of(df: DataFrame, name: str) -> DataFrame:
    """(table_name, record_key, column_name, rule) of one table."""
    checks = []
    for c in FILLED.get(name, []):
        checks.append(_rule(F.col(c).isNull(), c, "not_null"))
    for c, limit in LENGTH_LIMITS.get(name, {}).items():
        checks.append(_rule(F.char_length(F.col(c)) > limit, c, "length"))
    if name == "app_user":
        checks.append(_rule(F.col("hex_color").isNotNull() & ~F.col("hex_color").rlike(HEX_COLOR),
                            "hex_color", "hex_color"))
    for c in df.columns:
        if c in ("id", "uuid") or c.endswith("_id"):
            checks.append(_rule(F.col(c).isNotNull() & ~F.col(c).rlike(CANONICAL_UUID4), c, "uuid"))
    key = first_column(name)
    found = df.select(F.col(key).cast("string").alias("record_key"),
                      F.array_compact(F.array(*checks)).alias("_broken"))
    return found.select(
        F.lit(name).alias("table_name"), "record_key",
        F.inline("_broken"),
    ).select("table_name", "record_key", "column_name", "rule")


def row_violations(t: Tables) -> DataFrame:
    out = None
    for name in RULE_TABLES:
        part = row_violations_of(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


# ---------------------------------------------------------------- key clashes

def _clashes(df: DataFrame, table: str, rule: str, key: Column, parts: list[str] | None = None) -> DataFrame:
    """Values of ``key`` held by several rows; with ``parts``, rows clash if all those columns are
    equal (nulls included) and ``key`` only prints them."""
    rows = df.withColumn("key_value", key)
    if parts is None:
        rows = rows.where(F.col("key_value").isNotNull())
    return (
        rows.groupBy("key_value", *(parts or [])).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_value",
                F.col("n").cast("bigint").alias("n"))
    )


LOOKUP_KEY = ["source_table", "category", "value"]


def printed_key(parts: list[str]) -> Column:
    """The columns ``parts`` joined by ``|`` so that different keys never print alike: ``\\`` and
    ``|`` inside a part are escaped by a backslash and a null part is ``\\N``."""
    return F.concat_ws("|", *[
        F.coalesce(F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")),
                   F.lit("\\N")) for c in parts])


def _held_keys(name: str) -> dict[str, Column]:
    """Rules besides the primary key whose clashes name rows of table ``name``, with their keys."""
    return {"invoice": {"invoice_number": F.col("number").cast("string")},
            "quote": {"quote_number": F.col("number").cast("string")},
            "app_user": {"user_email": F.lower("email")},
            "lookup_value": {"priority_color": F.when(
                F.col("source_table") == "project_priority", F.col("color"))}}.get(name, {})


def duplicate_keys(t: Tables) -> DataFrame:
    """(table_name, rule, key_value, n) of every key value held by two or more rows."""
    parts = [_clashes(getattr(t, name), name, "primary", F.col(first_column(name)).cast("string"))
             for name in KEY_TABLES]
    parts.append(_clashes(t.invoice, "invoice", "invoice_number", F.col("number").cast("string")))
    parts.append(_clashes(t.quote, "quote", "quote_number", F.col("number").cast("string")))
    parts.append(_clashes(t.app_user, "app_user", "user_email", F.lower("email")))
    parts.append(_clashes(t.lookup_value, "lookup_value", "lookup_value", printed_key(LOOKUP_KEY),
                          LOOKUP_KEY))
    priorities = t.lookup_value.where(F.col("source_table") == "project_priority")
    parts.append(_clashes(priorities, "lookup_value", "priority_color", F.col("color")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- orphans

def orphan_keys(t: Tables) -> DataFrame:
    """(table_name, record_key, column_name, value) of non-null foreign keys with no parent."""
    refs: dict[str, DataFrame] = {}
    for child, col, parent, lookup in FOREIGN_KEYS:
        df = getattr(t, child)
        part = df.where(F.col(col).isNotNull()).select(
            F.lit(child).alias("table_name"),
            F.col(first_column(child)).cast("string").alias("record_key"),
            F.lit(col).alias("column_name"), F.col(col).alias("value"),
            F.lit(lookup).cast("string").alias("lookup"),
        )
        refs[parent] = part if parent not in refs else refs[parent].unionByName(part)
    out = None
    for parent, part in refs.items():
        if parent == "lookup_value":
            ids = F.broadcast(t.lookup_value.select(F.col("source_table").alias("lookup"),
                                                    F.col("id").alias("value")).distinct())
            missing = part.join(ids, ["lookup", "value"], "left_anti")
        else:
            ids = getattr(t, parent).select(F.col("id").alias("value")).distinct()
            missing = part.join(ids, "value", "left_anti")
        missing = missing.select("table_name", "record_key", "column_name", "value")
        out = missing if out is None else out.unionByName(missing)
    return out.distinct()


# ---------------------------------------------------------------- report

def integrity_findings(t: Tables) -> DataFrame:
    """(check, table_name, detail, record_key) of all three checks."""
    rows = row_violations(t).select(F.lit("row").alias("check"), "table_name",
                                    F.col("rule").alias("detail"), "record_key")
    dups = duplicate_keys(t).select(F.lit("duplicate").alias("check"), "table_name",
                                    F.col("rule").alias("detail"),
                                    F.col("key_value").alias("record_key"))
    orphans = orphan_keys(t).select(F.lit("orphan").alias("check"), "table_name",
                                    F.col("column_name").alias("detail"), "record_key")
    return rows.unionByName(dups).unionByName(orphans).distinct()


def integrity_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Nightly job: write the findings report to ``out/report`` and split every source table
    into quarantined rows (a row or orphan finding, or any clashing key) and clean
    rows, written in one pass per table to ``out/tables/<table>/quarantined=true|false``;
    return the report."""
    t = Tables(prepare(spark), root)
    report_path = os.path.join(out, "report")
    integrity_findings(t).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    failing = report.where(
        F.col("check").isin("row", "orphan")
        | ((F.col("check") == "duplicate") & (F.col("detail") == "primary"))
    )
    for name in KEY_TABLES:
        bad = failing.where(F.col("table_name") == name).select(
            F.col("record_key").alias("_bad_key")).distinct()
        df = getattr(t, name)
        bad = bad.withColumn("_bad", F.lit(True))
        flagged = df.join(bad, df[first_column(name)].cast("string").eqNullSafe(bad["_bad_key"]), "left")
        flagged = flagged.withColumn("quarantined", F.col("_bad").isNotNull()).drop("_bad_key", "_bad")
        for rule, key in _held_keys(name).items():
            held = report.where((F.col("table_name") == name) & (F.col("check") == "duplicate")
                                & (F.col("detail") == rule)).select(F.col("record_key").alias("_held"))
            flagged = flagged.withColumn("_key", key).join(held, F.col("_key") == F.col("_held"), "left")
            flagged = flagged.withColumn("quarantined", F.col("quarantined") | F.col("_held").isNotNull()) \
                .drop("_key", "_held")
        if name == "lookup_value":  # a fixed list of about a hundred rows
            same = F.count(F.lit(1)).over(Window.partitionBy(*LOOKUP_KEY))
            flagged = flagged.withColumn("quarantined", F.col("quarantined") | (same > 1))
        flagged \
            .write.mode("errorifexists").partitionBy("quarantined") \
            .parquet(os.path.join(out, "tables", name))
    return report


# ---------------------------------------------------------------- seeds

def seed_lookups(lookup_value: DataFrame) -> DataFrame:
    """The lookup list after adding the default values to empty lists and categories."""
    spark = lookup_value.sparkSession
    seeds = spark.createDataFrame(SEED_LOOKUPS, "source_table string, category string, value string")
    filled_lists = lookup_value.select("source_table").distinct()
    filled_status = lookup_value.where(F.col("source_table") == "status").select(
        "category").distinct()
    plain = seeds.where(F.col("source_table") != "status").join(
        filled_lists, "source_table", "left_anti")
    status = seeds.where(F.col("source_table") == "status").join(
        filled_status, "category", "left_anti")
    added = plain.unionByName(status).select(
        uuid_from(F.lit("lookup_value"), "source_table", "category", "value").alias("id"),
        "source_table", "category", "value", F.lit(None).cast("string").alias("color"),
    )
    return lookup_value.select("id", "source_table", "category", "value", "color").unionByName(added)


# ---------------------------------------------------------------- run functions

def run_load_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_typed_tables(prepare(spark), root, scratch_path(spark, "typed_tables"))


def run_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return row_violations(Tables(prepare(spark), root))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(Tables(prepare(spark), root))


def run_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return orphan_keys(Tables(prepare(spark), root))


def run_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(spark, root, scratch_path(spark, "integrity"))


def run_seed_lookups(spark: SparkSession, root: str) -> DataFrame:
    lookup_value = Tables(prepare(spark), root).lookup_value
    seeded = seed_lookups(lookup_value)
    times = lookup_value.select("id", "created_at", "updated_at")
    write_version(seeded.join(times, "id", "left").select(*lookup_value.columns),
                  scratch_path(spark, "seed_lookups"), "lookup_value")
    return seeded
