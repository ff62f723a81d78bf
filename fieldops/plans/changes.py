"""Table changes as DataFrame transformations.

Parquet tables are not updated in place: every change operator takes the current table and a
batch of requests and returns the next version of the table (and, where requests can fail,
their outcomes).  The caller writes the new version to a new path
(:func:`fieldops.operators.versioned.write_version`).

Competing requests in one batch are resolved by ``request_seq``: the last applying patch wins;
for bridge changes the first change touching a pair wins and later ones are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.ids import uuid_from
from fieldops.plans.access import sync_role_edges
from fieldops.plans.sessions import distinct_requests
from fieldops.operators.versioned import write_version
from fieldops.session import prepare, scratch_path, stage
from fieldops.sources.tables import Tables

DELETE_USER_PATH = "/delete-user"


@dataclass
class ChangeResult:
    """The next version of a table and the outcome of every request of the batch."""

    table: DataFrame
    outcomes: DataFrame

    @property
    def rejects(self) -> DataFrame:
        return self.outcomes.where(F.col("reason").isNotNull()).select("request_seq", "reason")


def _supplied(value: Column) -> Column:
    """A patch value applies when it is neither null nor the empty string."""
    return value.isNotNull() & (value.cast("string") != "")


# ---------------------------------------------------------------- relation bridges

def apply_relation_changes(bridge: DataFrame, changes: DataFrame, left: str = "client_admin",
                           right: str = "technician") -> ChangeResult:
    """Apply insert, delete and re-key changes to a bridge of (left, right) pairs.

    ``changes`` has request_seq, op (insert, delete or rekey), left, right and, for re-keys,
    ``new_left``/``new_right`` (null keeps that side).  Insert adds an absent pair; delete
    removes a present one; re-keying a missing pair changes nothing; re-keying onto an
    existing pair is rejected; a change touching a pair already touched by an earlier change
    of the batch is rejected.  Emails compare lower-cased.
    """
    pairs = bridge.select(F.lower(left).alias("l"), F.lower(right).alias("r")).distinct()
    req = changes.select(
        "request_seq", "op", F.lower(left).alias("l"), F.lower(right).alias("r"),
        F.lower(F.coalesce(F.col(f"new_{left}"), F.col(left))).alias("nl"),
        F.lower(F.coalesce(F.col(f"new_{right}"), F.col(right))).alias("nr"),
    )
    touched = req.select("request_seq", F.struct("l", "r").alias("pair")).unionByName(
        req.where(F.col("op") == "rekey").select("request_seq", F.struct(
            F.col("nl").alias("l"), F.col("nr").alias("r")).alias("pair"))
    )
    first_touch = touched.groupBy("pair").agg(F.min("request_seq").alias("_first"))
    late = (
        touched.join(first_touch, "pair").where(F.col("request_seq") > F.col("_first"))
        .select("request_seq").distinct().withColumn("_late", F.lit(True))
    )
    present = pairs.withColumn("_present", F.lit(True))
    target = pairs.select(F.col("l").alias("nl"), F.col("r").alias("nr"),
                          F.lit(True).alias("_target_present"))
    flagged = (
        req.join(late, "request_seq", "left")
        .join(present, ["l", "r"], "left")
        .join(target, ["nl", "nr"], "left")
    )
    is_present = F.coalesce(F.col("_present"), F.lit(False))
    reason = (
        F.when(F.col("_late"), F.lit("conflict"))
        .when(~F.col("op").isin("insert", "delete", "rekey"), F.lit("unknown_op"))
        .when((F.col("op") == "rekey") & is_present
              & F.coalesce(F.col("_target_present"), F.lit(False)), F.lit("target_exists"))
    )
    effect = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when((F.col("op") == "insert") & ~is_present, F.lit("added"))
        .when((F.col("op") == "delete") & is_present, F.lit("removed"))
        .when((F.col("op") == "rekey") & is_present, F.lit("rekeyed"))
        .otherwise(F.lit("unchanged"))
    )
    outcomes = stage(flagged.select("request_seq", "op", "l", "r", "nl", "nr",
                                    reason.alias("reason"), effect.alias("effect")))
    gone = outcomes.where(F.col("effect").isin("removed", "rekeyed")).select("l", "r")
    added = outcomes.where(F.col("effect") == "added").select("l", "r").unionByName(
        outcomes.where(F.col("effect") == "rekeyed").select(F.col("nl").alias("l"),
                                                           F.col("nr").alias("r")))
    after = pairs.join(gone, ["l", "r"], "left_anti").unionByName(added).distinct()
    table = after.select(F.col("l").alias(left), F.col("r").alias(right))
    return ChangeResult(table, outcomes.select("request_seq", "effect", "reason"))


def resync_admin_technician_edges(access_rule: DataFrame, bridge: DataFrame) -> DataFrame:
    """The rule set with the admin-technician edge family rebuilt from ``bridge``."""
    others = access_rule.where((F.col("ptype") != "g") | (F.col("v1") != "client_admin_technician")
                               | F.col("v1").isNull())
    edges = bridge.select(F.col("client_admin").alias("v0"),
                          F.lit("client_admin_technician").alias("v1"),
                          F.col("technician").alias("v2"))
    shaped = edges.select(F.lit(None).cast("bigint").alias("id"), F.lit("g").alias("ptype"),
                          "v0", "v1", "v2", F.lit(None).cast("string").alias("v3"),
                          F.lit(None).cast("string").alias("v4"),
                          F.lit(None).cast("string").alias("v5"))
    return sync_role_edges(others.unionByName(shaped))


# ---------------------------------------------------------------- patches

def patch_non_empty(target: DataFrame, patches: DataFrame, key: str,
                    columns: list[str]) -> DataFrame:
    """Partial update where only non-empty supplied values apply; for one key and column the
    last applying patch (highest ``request_seq``) wins.  Other columns, ``updated_at``
    included, are unchanged."""
    aggs = [F.max(F.when(_supplied(F.col(c)), F.struct(F.col("request_seq"), F.col(c).alias("v"))))
            .alias(f"_p_{c}") for c in columns]
    latest = patches.groupBy(F.col(key).alias("_pk")).agg(*aggs)
    joined = target.join(latest, target[key] == latest["_pk"], "left")
    return joined.select(*[
        F.coalesce(F.col(f"_p_{c}.v"), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ])


def patch_supplied(target: DataFrame, patches: DataFrame, key: str, columns: list[str],
                   as_of: Column, locked: dict[str, Column] | None = None) -> DataFrame:
    """Partial update where every supplied field applies, even null.

    ``patches`` has the key, ``request_seq``, ``supplied`` (array of column names) and the
    values.  The last patch supplying a column wins.  A patched row gets ``updated_at =
    as_of``.  ``locked`` maps a column to a condition on the target row under which that
    column never changes (a status keeps its category).
    """
    aggs = [F.max(F.when(F.array_contains("supplied", c),
                         F.struct(F.col("request_seq"), F.col(c).alias("v")))).alias(f"_p_{c}")
            for c in columns]
    latest = patches.groupBy(F.col(key).alias("_pk")).agg(*aggs)
    joined = target.join(latest, target[key] == latest["_pk"], "left")
    locked = locked or {}
    out = []
    for c in target.columns:
        if c in columns:
            applies = F.col(f"_p_{c}").isNotNull()
            if c in locked:
                applies = applies & ~locked[c]
            out.append(F.when(applies, F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_pk").isNotNull(), as_of).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def patch_lookups(lookup_value: DataFrame, patches: DataFrame, as_of: Column) -> DataFrame:
    """Lookup edits: value, color and category may be supplied; statuses keep their
    category."""
    return patch_supplied(lookup_value, patches, "id", ["value", "color", "category"], as_of,
                          locked={"category": F.col("source_table") == "status"})


# ---------------------------------------------------------------- deletions

def soft_delete_users(app_user: DataFrame, api_request: DataFrame) -> DataFrame:
    """Users named by successful delete-user calls become deleted at the earliest such call;
    users already deleted keep their flag and time; nothing else changes."""
    calls = distinct_requests(
        api_request.where((F.col("path") == DELETE_USER_PATH) & (F.col("status_code") == 200)
                          & F.col("body.email").isNotNull())
    )
    first = calls.groupBy(F.lower("body.email").alias("_email")).agg(
        F.min("received_at").alias("_deleted_at")
    )
    joined = app_user.join(first, F.lower(app_user["email"]) == first["_email"], "left")
    newly = F.col("_deleted_at").isNotNull() & ~F.col("is_deleted")
    return joined.select(*[
        F.when(newly, F.lit(True)).otherwise(F.col("is_deleted")).alias("is_deleted")
        if c == "is_deleted" else
        F.when(newly, F.col("_deleted_at")).otherwise(F.col("deleted_at")).alias("deleted_at")
        if c == "deleted_at" else F.col(c)
        for c in app_user.columns
    ])


def propagate_client_deletions(deletions: DataFrame, client: DataFrame,
                               restricting: list[tuple[str, DataFrame]],
                               cascading: dict[str, DataFrame] | None = None):
    """Apply client deletions under the declared referential actions.

    A deletion is blocked while any restricting child row (soft-deleted ones included)
    names the client; ``blocked_by`` is the first such table in ``restricting`` order.
    Otherwise the client row is removed and its rows in the ``cascading`` tables go with it.
    Returns (outcomes, next client table, next cascading tables).
    """
    asked = deletions.select("client_id").distinct()
    blockers = None
    for rank, (name, child) in enumerate(restricting):
        hit = child.select("client_id").distinct().join(asked, "client_id", "left_semi").select(
            "client_id", F.lit(rank).alias("_rank"), F.lit(name).alias("_table"))
        blockers = hit if blockers is None else blockers.unionByName(hit)
    first = blockers.groupBy("client_id").agg(F.min_by("_table", "_rank").alias("blocked_by"))
    outcomes = stage(asked.join(first, "client_id", "left").select(
        "client_id",
        F.when(F.col("blocked_by").isNull(), F.lit("deleted")).otherwise(F.lit("blocked"))
        .alias("outcome"),
        "blocked_by",
    ))
    removed = outcomes.where(F.col("outcome") == "deleted").select(F.col("client_id").alias("id"))
    next_client = client.join(removed, "id", "left_anti")
    next_children = {
        name: child.join(removed.withColumnRenamed("id", "client_id"), "client_id", "left_anti")
        for name, child in (cascading or {}).items()
    }
    return outcomes, next_client, next_children


# ---------------------------------------------------------------- upserts and appends

def upsert_rows(target: DataFrame, rows: DataFrame, keys: list[str],
                guard: tuple[str, str] | None = None) -> DataFrame:
    """Insert or overwrite rows by ``keys``: the last request (``request_seq``) per key wins
    and an overwritten row keeps its ``created_at``.  With ``guard = (stored, supplied)`` an
    overwrite applies only where the stored column equals the supplied one; inserts of new
    keys always apply."""
    value_cols = [c for c in target.columns if c not in keys]
    last = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "request_seq").alias("_new")
    )
    old = target.select(*keys, F.struct(*value_cols).alias("_old"))
    joined = old.join(last, keys, "full_outer")
    applies = F.col("_new").isNotNull()
    if guard is not None:
        stored, supplied = guard
        applies = applies & (F.col("_old").isNull()
                             | F.col(f"_old.{stored}").eqNullSafe(F.col(f"_new.{supplied}")))
    out = []
    for c in value_cols:
        if c == "created_at":
            out.append(F.coalesce(F.col("_old.created_at"), F.col("_new.created_at")).alias(c))
        else:
            out.append(F.when(applies, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c))
    return joined.select(*keys, *out).select(*target.columns)


def append_with_identity(target: DataFrame, requests: DataFrame, as_of: Column,
                         table: str, batch: str, number_col: str | None = None) -> DataFrame:
    """New rows for ``requests`` (which carry a unique ``request_seq``): an id hashed from
    (table, batch, request_seq), timestamps ``as_of`` and, with ``number_col``, a number above
    the table's current maximum that rises with ``request_seq``."""
    rows = requests.withColumn("id", uuid_from(F.lit(table), F.lit(batch), F.col("request_seq")))
    if number_col is not None:
        top = target.agg(F.coalesce(F.max(number_col), F.lit(0)).cast("bigint")).scalar()
        rows = rows.withColumn(number_col, (top + F.col("request_seq")).cast("bigint"))
    return rows.withColumn("created_at", as_of).withColumn("updated_at", as_of)


# ---------------------------------------------------------------- run functions

def run_soft_delete_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    out = scratch_path(spark, "soft_delete_users")
    write_version(soft_delete_users(t.app_user, t.api_request), out, "app_user")
    return Tables(spark, out).app_user.select("id", "is_deleted", "deleted_at")
