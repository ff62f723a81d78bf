"""Jobs over everything that belongs to a client: merging accounts entered twice, handing over records."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators.versioned import write_version
from fieldops.session import prepare, scratch_path, stage
from fieldops.sources.tables import Tables

# Tables with a client_id, and the name under which the merge counts their rows.
OWNED_TABLES = {"project": "projects", "invoice": "invoices", "quote": "quotes", "document": "documents",
                "app_user": "users", "client_password": "passwords"}
MANAGER_FAMILY = "account_manager_client"
HANDOVER_BUCKETS = 16


def company_key(name: Column) -> Column:
    """A company name without regard to case and white space around or between its words."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t\n\r]+", " ")))


def duplicate_clients(client: DataFrame) -> DataFrame:
    """(client_id, survivor_id) of live accounts whose company has an older account."""
    live = client.where(~F.col("is_deleted")).select("id", "created_at", company_key(F.col("company_name")).alias("key"))
    survivors = (live.where("key <> ''").groupBy("key")
                 .agg(F.min(F.struct("created_at", "id")).getField("id").alias("survivor_id")))
    return live.join(survivors, "key").where("id <> survivor_id").select(F.col("id").alias("client_id"), "survivor_id")


def _moved(df: DataFrame, column: str, merged: DataFrame, applies: Column | None = None) -> DataFrame:
    """``df`` with merged ids in ``column`` replaced by the survivor's, where ``applies`` holds."""
    new = merged.select(F.col("client_id").alias("_old"), F.col("survivor_id").alias("_new"))
    match = df[column] == new["_old"] if applies is None else (df[column] == new["_old"]) & applies
    return df.join(new, match, "left").withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def merge_duplicate_clients(t: Tables, out: str) -> DataFrame:
    """Merge accounts of one company into its oldest one and write the changed tables under ``out``.

    Written are ``client`` without the merged accounts, the tables that refer to clients with the
    survivors' ids, and ``client_merge`` with the old and new ids.  Returned is one row per client:
    its survivor and how many rows of each table moved away from it.
    """
    merged = stage(duplicate_clients(t.client))
    manages = (F.col("ptype") == "g") & (F.col("v1") == MANAGER_FAMILY)
    write_version(merged, out, "client_merge")
    write_version(t.client.join(merged.select(F.col("client_id").alias("id")), "id", "left_anti")
                  .select(*t.client.columns), out, "client")
    for name in OWNED_TABLES:
        write_version(_moved(getattr(t, name), "client_id", merged), out, name)
    write_version(_moved(t.access_rule, "v2", merged, manages), out, "access_rule")

    owners = {label: getattr(t, name).select("client_id") for name, label in OWNED_TABLES.items()}
    owners["manager_edges"] = t.access_rule.where(manages).select(F.col("v2").alias("client_id"))
    rows = t.client.select(F.col("id").alias("client_id")).join(merged, "client_id", "left")
    for label, ids in owners.items():
        moved = ids.join(merged, "client_id", "left_semi").groupBy("client_id").agg(F.count("*").alias(label))
        rows = rows.join(moved, "client_id", "left")
    return rows.select("client_id", F.coalesce("survivor_id", "client_id").alias("survivor_id"),
                       *[F.coalesce(label, F.lit(0)).cast("bigint").alias(label) for label in owners])


def client_records(t: Tables) -> dict[str, DataFrame]:
    """The records of each table that belong to a client row, whole, with the client as ``owner_id``.

    Files without a client belong to their project's; messages too.  Forms, once per submission,
    belong to every client that has a user with the form's email.
    """
    clients = t.client.select(F.col("id").alias("owner_id")).distinct()
    by_project = t.project.select(F.col("id").alias("_project"), F.col("client_id").alias("_client"))
    owned = {"client": t.client.withColumn("owner_id", F.col("id"))}
    for name in ("project", "invoice", "quote", "app_user"):
        owned[name] = getattr(t, name).withColumn("owner_id", F.col("client_id"))
    loose = t.document.where("client_id is null")
    owned["document"] = t.document.where("client_id is not null").withColumn("owner_id", F.col("client_id")).unionByName(
        loose.join(by_project, loose["project_id"] == F.col("_project"))
        .select(*loose.columns, F.col("_client").alias("owner_id")))
    owned["message"] = (t.message.join(by_project, t.message["project_id"] == F.col("_project"))
                        .select(*t.message.columns, F.col("_client").alias("owner_id")))
    emails = t.app_user.select(F.lower("email").alias("_email"), F.col("client_id").alias("owner_id")).distinct()
    forms = t.onboarding_form.dropDuplicates(["submission_id"])
    owned["onboarding_form"] = forms.join(emails, F.lower(forms["email"]) == F.col("_email")).drop("_email")
    return {name: rows.join(clients, "owner_id", "left_semi") for name, rows in owned.items()}


def client_handover(t: Tables, out: str, buckets: int = HANDOVER_BUCKETS) -> DataFrame:
    """Write every client's records to ``out/<table>`` and return the manifest.

    A table is laid out in ``buckets`` folders (``bucket=<n>``) with its rows in order of ``owner_id``, so
    the number of files doesn't grow with the number of clients, and reading one client skips all other
    rows.  Spark splits a bucket that a very large client fills over several tasks and files.  The manifest
    (client_id, table_name, records, first_at, last_at) is taken from the written records and stored in
    ``out/manifest``.
    """
    parts = []
    for name, rows in client_records(t).items():
        path = os.path.join(out, name)
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64("owner_id"), F.lit(buckets)).cast("int"))
        (rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "owner_id")
         .write.partitionBy("bucket").parquet(path))
        at = F.col("submitted_at" if name == "onboarding_form" else "created_at")
        parts.append(t.spark.read.schema(rows.schema).parquet(path)
                     .groupBy(F.col("owner_id").alias("client_id"), F.lit(name).alias("table_name")).agg(
                         F.count("*").alias("records"), F.min(at).alias("first_at"), F.max(at).alias("last_at")))
    manifest = reduce(DataFrame.unionByName, parts)
    path = os.path.join(out, "manifest")
    manifest.write.parquet(path)
    return t.spark.read.schema(manifest.schema).parquet(path)


def run_merge_duplicate_clients(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_clients(Tables(prepare(spark), root), scratch_path(spark, "merge_duplicate_clients"))


def run_client_handover(spark: SparkSession, root: str) -> DataFrame:
    return client_handover(Tables(prepare(spark), root), scratch_path(spark, "client_handover"))
