"""Invitations, account set-up, recovery phrases, signing keys and stored client passwords.

Nothing is decrypted here: salts, nonces, digests and ciphertexts are carried as stored.  Emails are
matched without regard to case.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.ids import token_from, uuid_from
from fieldops.functions.roles import GLOBAL_DOMAINS, holders_of
from fieldops.operators.identity import hashed_sequence
from fieldops.operators.keyset import keyset_page
from fieldops.operators.versioned import append_rows, write_version
from fieldops.plans.changes import upsert_rows
from fieldops.plans.feeds import busiest
from fieldops.plans.ingest import DEFAULT_TTL_HOURS, IngestResult, first_failure, missing
from fieldops.plans.sessions import consume_links, distinct_requests, hours
from fieldops.session import prepare, scratch_path, stage
from fieldops.sources.tables import Tables

INVITE_PATH = "/auth/invite"
SETUP_PATH = "/auth/set-recovery-phrase"
KEY_PATH = "/auth/update-client-key"
SIGNING = "sig"


def users_by_address(app_user: DataFrame) -> DataFrame:
    """(email_lc, user_id): one user per email, the one with the smallest id."""
    return app_user.groupBy(F.lower("email").alias("email_lc")).agg(F.min("id").alias("user_id"))


# ---------------------------------------------------------------- stored secrets

def one_line_base64(data: Column) -> Column:
    """Base64 text without the line breaks that Spark puts after every 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def recovery_params(user_recovery_params: DataFrame, app_user: DataFrame) -> DataFrame:
    """Per email with a recovery phrase and a user: the user id and, in base64, salt and KDF parameters."""
    latest = user_recovery_params.groupBy(F.lower("user_email").alias("email_lc")).agg(
        F.max_by(F.struct("salt", "kdf_params"), F.struct("updated_at", "user_email")).alias("p"))
    return latest.join(users_by_address(app_user), "email_lc").select(
        F.col("email_lc").alias("email"), "user_id", one_line_base64(F.col("p.salt")).alias("salt"),
        one_line_base64(F.encode("p.kdf_params", "UTF-8")).alias("kdf_params"))


def client_credentials_page(client_password: DataFrame, app_user: DataFrame, client_id: Column | str,
                            **page) -> DataFrame:
    """Newest-first page of the passwords stored for one client, as encrypted, with their users."""
    cid = F.lit(client_id) if isinstance(client_id, str) else client_id
    scoped = client_password.where(F.col("client_id") == cid)
    rows = scoped.join(users_by_address(app_user), F.lower("user_email") == F.col("email_lc")).select(
        "user_id", "user_email", "encrypted_password", "iv", "salt", "kdf_params", "created_at")
    return keyset_page(rows, id_col="user_id", **page)


# ---------------------------------------------------------------- invitations

def ingest_invite_links(account_request: DataFrame, ttl_hours: int = DEFAULT_TTL_HOURS,
                        secret: str | None = None) -> IngestResult:
    """Complete invitations become new unconsumed, unsent sign-up links.

    Account type, names and the inviting admin are kept in ``invitation`` under the link's id for the
    later set-up.  Tokens are keyed with ``secret``, by default a new random one.
    """
    secret = secret or secrets.token_hex(32)
    calls = distinct_requests(account_request.where(F.col("path") == INVITE_PATH))
    reason = first_failure(*[(missing(c), f"missing_{c}")
                             for c in ("email", "account_type", "first_name", "last_name")])
    expires = F.col("received_at") + hours(ttl_hours)
    r = stage(calls.withColumn("reason", reason).withColumn("expires_at", expires)
              .withColumn("uuid", uuid_from(F.lit("invitation"), F.col("request_id"))))
    accepted = F.col("reason").isNull()
    outcomes = r.select("request_id", "reason", F.when(accepted, F.col("email")).alias("user_email"),
                        F.when(accepted, F.lit("signup")).alias("purpose"),
                        F.when(accepted, F.col("expires_at")).alias("expires_at"))
    new = r.where(accepted)
    links = new.select("uuid", F.col("email").alias("user_email"), token_from(secret, F.col("request_id")).alias("token"),
                       "expires_at", F.lit(False).alias("consumed"), F.lit("signup").alias("purpose"),
                       F.lit(False).alias("is_sent"), F.col("email").alias("send_to"))
    details = new.select(F.col("uuid").alias("link_uuid"), "account_type", "first_name", "last_name", "assign_to")
    return IngestResult(outcomes, {"magic_link": links, "invitation": details}, key="request_id")


# ---------------------------------------------------------------- account set-up

def role_of(account_type: Column) -> Column:
    """The role named by an account type: ``Client  Technician`` is ``client_technician``."""
    return F.regexp_replace(F.lower(F.trim(account_type)), r"\s+", "_")


def account_setups(account_request: DataFrame, magic_link: DataFrame, app_user: DataFrame) -> DataFrame:
    """Every set-up call with ``reason`` (null if accepted), ``email_lc``, ``role`` and ``is_new``.

    The link must exist, be unused and not have expired; the first valid call uses it up.  A call for
    an email without a user must name the account type.
    """
    calls = distinct_requests(account_request.where(F.col("path") == SETUP_PATH))
    links = magic_link.select(F.col("uuid").alias("link_uuid"), "consumed", "expires_at")
    known = users_by_address(app_user)
    r = (calls.withColumn("email_lc", F.lower("email")).withColumn("role", role_of(F.col("account_type")))
         .join(links, "link_uuid", "left").join(known, "email_lc", "left")
         .withColumn("is_new", F.col("user_id").isNull()))
    r = r.withColumn("reason", first_failure(
        (F.col("consumed").isNull(), "unknown_link"), (F.col("consumed"), "used_link"),
        (F.col("expires_at") < F.col("received_at"), "expired_link"), (missing("email"), "missing_email"),
        (F.col("is_new") & missing("role"), "missing_account_type"), (F.col("digest").isNull(), "missing_digest")))
    # Only valid calls compete for a link, so calls without one never gather in a group.
    first = r.where("reason is null").groupBy("link_uuid").agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
    late = F.col("reason").isNull() & (F.struct("received_at", "request_id") != F.col("_first"))
    return r.join(first, "link_uuid", "left").withColumn(
        "reason", F.when(late, F.lit("used_link")).otherwise(F.col("reason"))).drop("_first", "consumed", "expires_at")


def new_users(first_setups: DataFrame) -> DataFrame:
    """User rows of accepted first set-ups (one per email), with a colour derived from the email."""
    at = F.col("received_at")
    return first_setups.select(
        uuid_from(F.lit("app_user"), F.col("email_lc")).alias("id"), "email",
        F.coalesce("first_name", F.lit("")).alias("first_name"), F.coalesce("last_name", F.lit("")).alias("last_name"),
        F.concat(F.lit("#"), F.left(F.md5("email_lc"), F.lit(6))).alias("hex_color"),
        F.lit(None).cast("string").alias("client_id"), at.alias("created_at"), at.alias("updated_at"),
        F.lit(True).alias("has_set_recovery_phrase"), (F.col("role") != "client_admin").alias("onboarding_done"),
        F.lit(True).alias("is_active"), F.col("role").startswith("client").alias("is_client"),
        F.lit(False).alias("is_blacklisted"), F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp").alias("deleted_at"))


def signup_edges(first_setups: DataFrame, access_rule: DataFrame) -> DataFrame:
    """Rule rows of new users: their role, and for technicians the edge from the inviting admin."""
    nothing = F.lit(None).cast("string")
    roles = first_setups.select(F.col("email").alias("v0"), F.col("role").alias("v1"), F.lit(GLOBAL_DOMAINS[0]).alias("v2"))
    reports = first_setups.where((F.col("role") == "client_technician") & ~missing("assign_to")).select(
        F.col("assign_to").alias("v0"), F.lit("client_admin_technician").alias("v1"), F.col("email").alias("v2"))
    top = access_rule.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return hashed_sequence(roles.unionByName(reports), ["v0", "v1", "v2"], start=top + 1, out_col="id").select(
        "id", F.lit("g").alias("ptype"), "v0", "v1", "v2", *[nothing.alias(c) for c in ("v3", "v4", "v5")])


def ingest_signups(t: Tables, out: str) -> DataFrame:
    """Set up the accounts of redeemed links and write the changed tables under ``out``.

    Unknown emails become users with a role edge.  New and known users become active with a recovery
    phrase; only direct client admins still have to do their onboarding.  Returns one row per call:
    request_id, reason, user_email, created, role.
    """
    calls = stage(account_setups(t.account_request, t.magic_link, t.app_user))
    accepted = calls.where("reason is null")
    order = Window.partitionBy("email_lc").orderBy("received_at", "request_id")
    first = stage(accepted.where("is_new").withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n"))

    admins = holders_of(t.access_rule, "client_admin").withColumn("_admin", F.lit(True))
    done = (accepted.where("not is_new").select("email_lc").distinct().join(admins, "email_lc", "left")
            .select(F.col("email_lc").alias("_done"), F.col("_admin").isNull().alias("_onboarded")))
    users = t.app_user.join(done, F.lower("email") == F.col("_done"), "left")
    set_up = F.col("_done").isNotNull()
    users = (users.withColumn("is_active", F.col("is_active") | set_up)
             .withColumn("has_set_recovery_phrase", F.col("has_set_recovery_phrase") | set_up)
             .withColumn("onboarding_done", F.coalesce("_onboarded", "onboarding_done"))
             .select(*t.app_user.columns))
    write_version(users.unionByName(new_users(first)), out, "app_user")
    write_version(t.access_rule.unionByName(signup_edges(first, t.access_rule)), out, "access_rule")
    redeemed = accepted.select("link_uuid", F.lit("redeemed").alias("outcome"))
    write_version(consume_links(t.magic_link, redeemed), out, "magic_link")

    created = calls.join(first.select("request_id", F.lit(True).alias("created")), "request_id", "left")
    result = created.select("request_id", "reason", F.when(F.col("reason").isNull(), F.col("email")).alias("user_email"),
                            F.coalesce("created", F.lit(False)).alias("created"),
                            F.when(F.col("created"), F.col("role")).alias("role"))
    append_rows(result.where("reason is not null").select("request_id", "reason"), out, "signup_rejects")
    return result


# ---------------------------------------------------------------- keys and recovery records

def key_changes(account_request: DataFrame, setups: DataFrame, user_recovery_params: DataFrame) -> DataFrame:
    """Calls that set a new public key: accepted set-ups, and key updates whose digest is the one in
    force for their email at that moment (that of the last set-up before, else the stored one)."""
    updates = distinct_requests(account_request.where(
        (F.col("path") == KEY_PATH) & ~missing("email") & F.col("digest").isNotNull()))
    shared = [F.lower("email").alias("email_lc"), "email", "received_at", "request_id", "digest", "public_key"]
    stored = user_recovery_params.groupBy(F.lower("user_email").alias("email_lc")).agg(
        F.max_by("digest", F.struct("updated_at", "user_email")).alias("_stored"))
    before = Window.partitionBy("email_lc").orderBy("received_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    calls = (setups.select(*shared, F.lit(True).alias("sets_up"))
             .unionByName(updates.select(*shared, F.lit(False).alias("sets_up"))))
    in_force = F.coalesce(F.last(F.when(F.col("sets_up"), F.col("digest")), True).over(before), F.col("_stored"))
    return (calls.join(stored, "email_lc", "left").withColumn("_valid", F.col("sets_up") | (F.col("digest") == in_force))
            .where("_valid").drop("_valid", "_stored"))


def _upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert by email without regard to case; a record keeps the spelling of its last change."""
    keys = ["email_lc", *(["purpose"] if "purpose" in target.columns else [])]
    rows = changes.withColumn("request_seq", F.struct("received_at", "request_id")).withColumn(
        "created_at", F.col("received_at")).withColumn("updated_at", F.col("received_at")).withColumn(
        "user_email", F.col("email"))
    keyed = target.withColumn("email_lc", F.lower("user_email"))
    return upsert_rows(keyed, rows.select(*keyed.columns, "request_seq"), keys).select(*target.columns)


def upsert_account_records(t: Tables, out: str) -> DataFrame:
    """Apply account calls to the recovery records and signing keys and write both tables under ``out``.

    The last call per email wins and creation times stay.  Returns the records of both tables:
    table_name, user_email, value (digest or public key, base64) and created_at.
    """
    setups = stage(account_setups(t.account_request, t.magic_link, t.app_user).where("reason is null"))
    write_version(_upsert(t.user_recovery_params, setups), out, "user_recovery_params")
    keys = key_changes(t.account_request, setups, t.user_recovery_params).withColumn("purpose", F.lit(SIGNING))
    write_version(_upsert(t.user_key, keys), out, "user_key")
    new = Tables(t.spark, out)
    return (new.user_recovery_params.select(F.lit("user_recovery_params").alias("table_name"), "user_email",
                                            one_line_base64(F.col("digest")).alias("value"), "created_at")
            .unionByName(new.user_key.select(F.lit("user_key").alias("table_name"), "user_email",
                                             one_line_base64(F.col("public_key")).alias("value"), "created_at")))


# ---------------------------------------------------------------- run functions

def run_recovery_params(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return recovery_params(t.user_recovery_params, t.app_user)


def run_client_credentials_page(spark: SparkSession, root: str, client_id: str | None = None, **page) -> DataFrame:
    t = Tables(prepare(spark), root)
    cid = busiest(t.client_password, "client_id") if client_id is None else client_id
    return client_credentials_page(t.client_password, t.app_user, cid, **page)


def run_ingest_invite_links(spark: SparkSession, root: str, ttl_hours: int = DEFAULT_TTL_HOURS) -> DataFrame:
    t = Tables(prepare(spark), root)
    result = ingest_invite_links(t.account_request, ttl_hours)
    result.write(scratch_path(spark, "ingest_invite_links"), "invite_links")
    return result.outcomes


def run_ingest_signups(spark: SparkSession, root: str) -> DataFrame:
    return ingest_signups(Tables(prepare(spark), root), scratch_path(spark, "ingest_signups"))


def run_upsert_account_records(spark: SparkSession, root: str) -> DataFrame:
    return upsert_account_records(Tables(prepare(spark), root), scratch_path(spark, "upsert_account_records"))
