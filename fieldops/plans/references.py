"""Jobs over the references between all record tables: changing keys and removing records for good.

Which columns refer to which table is declared once, in :data:`fieldops.plans.quality.FOREIGN_KEYS`.
People are also referred to by email: in chat mentions, stored credentials and the two relation families
among the access rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators.versioned import append_rows, write_version
from fieldops.plans.details import normalized_mentions
from fieldops.plans.quality import FOREIGN_KEYS
from fieldops.session import prepare, scratch_path, written
from fieldops.sources.tables import Tables

MANAGER_FAMILY = "account_manager_client"
TECHNICIAN_FAMILY = "client_admin_technician"
CREDENTIAL_TABLES = ("client_password", "user_recovery_params", "user_key")
KEYED_TABLES = ("lookup_value", "client", "app_user", "project", "document")
#: Record tables with soft deletion; each stands behind all tables that refer to it.
RECORD_TABLES = ("message", "invoice", "quote", "document", "project", "app_user", "client")
#: References that follow a changed id besides the foreign keys.
OWNED_KEYS = [("client_password", "client_id", "client", None)]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _edges(access_rule: DataFrame, family: str) -> DataFrame:
    return access_rule.where((F.col("ptype") == "g") & (F.col("v1") == family))


def emails_referred_to(t: Tables) -> DataFrame:
    """Every email, in lower case, that a mention, a credential or a relation edge names."""
    technicians = _edges(t.access_rule, TECHNICIAN_FAMILY)
    parts = [t.message.select(F.explode(normalized_mentions()).alias("email")),
             _edges(t.access_rule, MANAGER_FAMILY).select(F.lower("v0").alias("email")),
             technicians.select(F.lower("v0").alias("email")), technicians.select(F.lower("v2").alias("email"))]
    parts += [getattr(t, name).select(F.lower("user_email").alias("email")) for name in CREDENTIAL_TABLES]
    return _union(parts).distinct()


# ---------------------------------------------------------------- changed keys

def _refused(changes: DataFrame, t: Tables) -> DataFrame:
    """(table_name, record_id, column_name) of changes that would break a reference or a key.

    Relation edges have no rule for a client's new id, and nothing follows a new email.  A value that
    another row holds, or that two changes ask for, would no longer be unique.
    """
    key = ["table_name", "record_id", "column_name"]
    ids, emails = (changes.where(F.col("column_name") == c) for c in ("id", "email"))
    managed = _edges(t.access_rule, MANAGER_FAMILY).select(F.col("v2").alias("record_id"))
    managed = ids.where(F.col("table_name") == "client").join(managed, "record_id", "left_semi").select(*key)
    old = t.app_user.select(F.col("id").alias("record_id"), F.lower("email").alias("email"))
    used = (emails.join(old, "record_id").join(emails_referred_to(t), "email", "left_semi").select(*key))
    held = [getattr(t, name).select(F.lit(name).alias("table_name"), F.lit("id").alias("column_name"),
                                    F.col("id").alias("value")) for name in KEYED_TABLES]
    held.append(t.app_user.select(F.lit("app_user").alias("table_name"), F.lit("email").alias("column_name"),
                                  F.lower("email").alias("value")))
    value = F.when(F.col("column_name") == "email", F.lower("new_value")).otherwise(F.col("new_value"))
    asked = changes.withColumn("value", value)
    taken = asked.join(_union(held), ["table_name", "column_name", "value"], "left_semi")
    twice = asked.groupBy("table_name", "column_name", "value").count().where("count > 1")
    twice = asked.join(twice, ["table_name", "column_name", "value"], "left_semi")
    return _union([managed, used, taken.select(*key), twice.select(*key)]).distinct()


def _replaced(df: DataFrame, column: str, new: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` that ``new`` (old, new_value) lists replaced."""
    return (df.join(new.withColumnRenamed("old", "_old"), F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("new_value", column)).select(*df.columns))


def apply_key_changes(t: Tables, changes: DataFrame, out: str) -> DataFrame:
    """Change ids and user emails under the declared referential actions.

    ``changes`` has table_name (one of :data:`KEYED_TABLES`), record_id, column_name (id or email) and
    new_value.  All are judged on the tables as they were.  An accepted id is written to the row and to
    every reference to it; a change that would break a reference is refused.  Written under ``out`` are all
    tables that change or refer to changed rows and ``key_change_rejects``.  Returned is one row per
    change with its outcome and the number of references rewritten.
    """
    key = ["table_name", "record_id", "column_name"]
    asked = changes.select(*key, "new_value").distinct()
    refused = _refused(asked, t).withColumn("refused", F.lit(True))
    judged = written(asked.join(refused, key, "left").withColumn("refused", F.col("refused").isNotNull()), "key-changes")
    accepted = judged.where(~F.col("refused"))
    kinds = t.lookup_value.select(F.col("id").alias("old"), F.col("source_table").alias("lookup"))

    def new_values(table: str, column: str = "id", lookup: str | None = None) -> DataFrame:
        rows = accepted.where((F.col("table_name") == table) & (F.col("column_name") == column))
        rows = rows.select(F.col("record_id").alias("old"), "new_value")
        if lookup is not None:
            rows = rows.join(kinds.where(F.col("lookup") == lookup).select("old"), "old", "left_semi")
        return F.broadcast(rows) if table == "lookup_value" else rows  # a fixed list of about a hundred rows

    references = FOREIGN_KEYS + OWNED_KEYS
    for name in dict.fromkeys([*KEYED_TABLES, *(child for child, *_ in references)]):
        rows = getattr(t, name)
        if name == "app_user":
            emails = new_values(name, "email").withColumnsRenamed({"old": "_id", "new_value": "_email"})
            rows = (rows.join(emails, F.col("id") == F.col("_id"), "left")
                    .withColumn("email", F.coalesce("_email", "email")).select(*rows.columns))
        for child, column, parent, lookup in references:
            if child == name:
                rows = _replaced(rows, column, new_values(parent, lookup=lookup))
        if name in KEYED_TABLES:
            rows = _replaced(rows, "id", new_values(name))
        write_version(rows, out, name)

    uses = _union([getattr(t, child).select(
        F.lit(parent).alias("table_name"), F.col(column).alias("record_id"), F.lit(lookup).cast("string").alias("lookup"))
        for child, column, parent, lookup in references]).groupBy("table_name", "record_id", "lookup").count()
    kind = F.broadcast(kinds.select(F.col("old").alias("record_id"), F.col("lookup").alias("kind")))
    uses = (uses.join(kind, "record_id", "left").where("lookup is null or lookup = kind")
            .groupBy("table_name", "record_id").agg(F.sum("count").alias("moved")))
    moves = ~F.col("refused") & (F.col("column_name") == "id")
    outcomes = judged.join(uses, ["table_name", "record_id"], "left").select(
        *key, F.when(F.col("refused"), "rejected").otherwise("changed").alias("outcome"),
        F.when(moves, F.coalesce("moved", F.lit(0))).otherwise(0).cast("bigint").alias("moved"))
    append_rows(judged.where("refused").select(*key, "new_value"), out, "key_change_rejects")
    return outcomes


# ---------------------------------------------------------------- removal for good

def _blockers(t: Tables, table: str, candidates: DataFrame, purged: dict[str, DataFrame]) -> DataFrame:
    """(record_id, blocked_by) of candidates that remaining rows refer to."""
    found = []
    for child, column, parent, _ in FOREIGN_KEYS:
        if parent == table:
            uses = getattr(t, child).select("id", F.col(column).alias("record_id")).join(
                candidates, "record_id", "left_semi")
            found.append(uses.join(purged[child], "id", "left_anti")
                         .select("record_id", F.lit(child).alias("child")).distinct())
    if not found:
        return candidates.select("record_id", F.array().cast("array<string>").alias("blocked_by")).limit(0)
    return _union(found).groupBy("record_id").agg(F.array_sort(F.collect_set("child")).alias("blocked_by"))


def _without_mentions(message: DataFrame, gone: DataFrame) -> DataFrame:
    """``message`` without mentions of the emails in ``gone``."""
    listed = message.select(F.col("id").alias("_id"), F.explode(normalized_mentions()).alias("email"))
    dropped = listed.join(gone, "email", "left_semi").groupBy("_id").agg(F.collect_set("email").alias("_gone"))
    joined = message.join(dropped, F.col("id") == F.col("_id"), "left")
    kept = F.filter("mention_emails", lambda e: ~F.coalesce(F.array_contains("_gone", F.lower(F.trim(e))), F.lit(False)))
    touched = F.col("_gone").isNotNull()
    return (joined.withColumn("mention_emails", F.when(touched, kept).otherwise(F.col("mention_emails")))
            .withColumn("has_mentions", F.when(touched, F.size(normalized_mentions()) > 0).otherwise(F.col("has_mentions")))
            .select(*message.columns))


def purge_deleted_records(t: Tables, out: str) -> DataFrame:
    """Remove soft-deleted records that no remaining record refers to.

    Tables are decided in an order in which every table comes after those that refer to it, so one
    pass settles whole chains.  With a client go its stored passwords and manager relations; with a user
    whose email no remaining user has go that email's mentions, credentials and relations.  All changed tables
    are written under ``out``.  Returned is one row per soft-deleted record: whether it was purged, or else
    the tables that still refer to it.
    """
    purged, decided = {}, []
    for name in RECORD_TABLES:
        candidates = getattr(t, name).where("is_deleted").select(F.col("id").alias("record_id")).distinct()
        rows = written(candidates.join(_blockers(t, name, candidates, purged), "record_id", "left").select(
            F.lit(name).alias("table_name"), "record_id", F.col("blocked_by").isNull().alias("purged"),
            F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by")), "purged-records")
        decided.append(rows)
        purged[name] = rows.where("purged").select(F.col("record_id").alias("id"))

    tables = {name: getattr(t, name).join(purged[name], "id", "left_anti").select(*getattr(t, name).columns)
              for name in RECORD_TABLES}
    emails = t.app_user.join(purged["app_user"], "id", "left_semi").select(F.lower("email").alias("email")).distinct()
    gone = written(emails.join(tables["app_user"].select(F.lower("email").alias("email")), "email", "left_anti"), "purged-emails")
    tables["message"] = _without_mentions(tables["message"], gone)
    for name in CREDENTIAL_TABLES:
        tables[name] = _unless_listed(getattr(t, name), F.lower("user_email"), gone)
    tables["client_password"] = _unless_listed(tables["client_password"], F.col("client_id"), purged["client"])
    edge = F.col("ptype") == "g"
    manages, assists = (edge & (F.col("v1") == family) for family in (MANAGER_FAMILY, TECHNICIAN_FAMILY))
    rules = _unless_listed(t.access_rule, F.when(manages, F.col("v2")), purged["client"])
    rules = _unless_listed(rules, F.when(manages | assists, F.lower("v0")), gone)
    tables["access_rule"] = _unless_listed(rules, F.when(assists, F.lower("v2")), gone)
    for name, rows in tables.items():
        write_version(rows, out, name)
    return _union(decided)


def _unless_listed(df: DataFrame, value: Column, listed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``value`` is not in the one column of ``listed``; null is in no list."""
    return df.join(listed.toDF("_listed"), value == F.col("_listed"), "left_anti")


def run_purge_deleted_records(spark: SparkSession, root: str) -> DataFrame:
    return purge_deleted_records(Tables(prepare(spark), root), scratch_path(spark, "purge_deleted_records"))
