"""Sessions and sign-in links replayed from the API request log.

Session events come from the log, one per distinct ``request_id`` (a request shipped twice is
one event), ordered by ``(received_at, request_id)``:

* issue -- a successful validate-login/signup-token call carrying the issued ``session_jti``;
* refresh -- a successful refresh-session call;
* revoke -- a revoke call.

A session's expiry is 24 hours after its latest issue or refresh that is not preceded by its
first revoke; revocation is final.  :func:`session_validity` answers "was this session live
when this request arrived?" for every request at once, as an as-of join that is partitioned
by (session, UTC day) so a long-lived, busy session never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.operators.versioned import append_rows, write_version
from fieldops.session import prepare, scratch_path, stage
from fieldops.sources.tables import Tables

SESSION_HOURS = 24
VALIDATE_PATHS = ["/auth/validate-login-token", "/auth/validate-signup-token"]
REFRESH_PATH = "/auth/refresh-session"
REVOKE_PATH = "/auth/revoke"
BLACKLIST_PATH = "/admin/blacklist"
UNBLACKLIST_PATH = "/admin/unblacklist"


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def distinct_requests(api_request: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are identical copies."""
    return api_request.dropDuplicates(["request_id"])


def session_events(api_request: DataFrame, dedupe: bool = True) -> DataFrame:
    """(request_id, received_at, session_jti, kind, token) of issue, refresh and revoke.

    ``dedupe=False`` skips dropping repeated deliveries, for callers that fold the events
    idempotently (a streaming max per key) or deduplicate themselves."""
    ok = F.col("status_code") == 200
    has_jti = F.col("session_jti").isNotNull()
    kind = (
        F.when(F.col("path").isin(VALIDATE_PATHS) & ok & has_jti, F.lit("issue"))
        .when((F.col("path") == REFRESH_PATH) & ok & has_jti, F.lit("refresh"))
        .when((F.col("path") == REVOKE_PATH) & has_jti, F.lit("revoke"))
    )
    rows = api_request.select("request_id", "received_at", "session_jti",
                              kind.alias("kind"), F.col("body.token").alias("token"))
    rows = rows.where(F.col("kind").isNotNull())
    return distinct_requests(rows) if dedupe else rows


def _key(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}received_at").alias("t"),
                    F.col(f"{prefix}request_id").alias("r"))


def session_bounds(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per session: ``fi`` (first issue key and token) and ``fr`` (first later revoke key);
    and the valid renewals (issues and refreshes after the first issue, before ``fr``)."""
    issues = events.where(F.col("kind") == "issue")
    first_issue = issues.groupBy("session_jti").agg(
        F.min(F.struct(F.col("received_at").alias("t"), F.col("request_id").alias("r"),
                       F.col("token"))).alias("fi")
    )
    revokes = events.where(F.col("kind") == "revoke").join(first_issue, "session_jti")
    first_revoke = (
        revokes.where(_key() > F.struct(F.col("fi.t").alias("t"), F.col("fi.r").alias("r")))
        .groupBy("session_jti")
        .agg(F.min(_key()).alias("fr"))
    )
    bounds = first_issue.join(first_revoke, "session_jti", "left")
    fi_key = F.struct(F.col("fi.t").alias("t"), F.col("fi.r").alias("r"))
    renewals = (
        events.where(F.col("kind").isin("issue", "refresh"))
        .join(bounds, "session_jti")
        .where((_key() >= fi_key) & (F.col("fr").isNull() | (_key() < F.col("fr"))))
        .select("session_jti", "received_at", "request_id")
    )
    return bounds, renewals


def link_emails(magic_link: DataFrame) -> DataFrame:
    """(token, user_email) of sign-in links; empty tokens never match."""
    return (
        magic_link.where(F.col("token").isNotNull() & (F.col("token") != ""))
        .groupBy("token").agg(F.min("user_email").alias("user_email"))
    )


def session_state(api_request: DataFrame, magic_link: DataFrame) -> DataFrame:
    """One row per issued session: issued_at, user_email, expires_at, revoked_at."""
    return session_state_of(session_events(api_request), magic_link)


def session_state_of(events: DataFrame, magic_link: DataFrame) -> DataFrame:
    """:func:`session_state` from already extracted, deduplicated session events."""
    bounds, renewals = session_bounds(events)
    latest = renewals.groupBy("session_jti").agg(F.max("received_at").alias("last_renewal"))
    emails = link_emails(magic_link)
    out = (
        bounds.join(latest, "session_jti", "left")
        .join(emails, F.col("fi.token") == emails["token"], "left")
    )
    return out.select(
        "session_jti",
        F.col("fi.t").alias("issued_at"),
        "user_email",
        (F.col("last_renewal") + hours(SESSION_HOURS)).alias("expires_at"),
        F.col("fr.t").alias("revoked_at"),
    )


def active_sessions(api_request: DataFrame, magic_link: DataFrame, as_of: Column) -> DataFrame:
    """Sessions live at ``as_of``: issued, not revoked and expiring strictly after it."""
    upto = api_request.where(F.col("received_at") <= as_of)
    state = session_state(upto, magic_link)
    return state.where(F.col("revoked_at").isNull() & (F.col("expires_at") > as_of)).select(
        "session_jti", "user_email", "expires_at"
    )


def session_validity(requests: DataFrame, api_request: DataFrame,
                     keep: list[str]) -> DataFrame:
    """Every row of ``requests`` as request_id, received_at, session_jti, the columns ``keep`` and
    ``session_ok`` (false without a session).

    A request's session is live if, counting only events received at or before the request,
    the session was issued, is not revoked, and its latest renewal is less than 24 hours old.
    Only the latest renewal at or before the request matters, and only if it falls on the
    request's UTC day or the day before; so the as-of lookup is a window partitioned by
    (session, day) plus a per-(session, day) maximum carried over from the previous day.

    A request without a session counts as a session of its own, so those requests spread over
    all tasks.  The session events, a small part of the log, are stored once.
    """
    carried = ["request_id", "session_jti", *keep]
    bounds, renewals = session_bounds(stage(session_events(api_request)))
    bounds = bounds.withColumnRenamed("session_jti", "_issued")
    day = F.to_date("received_at")
    session = F.coalesce("session_jti", F.concat(F.lit("request "), F.col("request_id")))
    types = {f.name: f.dataType for f in requests.schema.fields}
    marks = renewals.select(F.col("session_jti").alias("_session"), "received_at",
                            F.lit(0).alias("_is_req"), F.col("received_at").alias("_renewal"),
                            *[F.lit(None).cast(types[c]).alias(c) for c in carried])
    asks = requests.select(session.alias("_session"), "received_at", F.lit(1).alias("_is_req"),
                           F.lit(None).cast("timestamp").alias("_renewal"), *carried)
    both = marks.unionByName(asks).withColumn("_day", day)
    w = (Window.partitionBy("_session", "_day").orderBy("received_at", "_is_req")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (
        both.withColumn("_latest", F.max("_renewal").over(w))
        .where(F.col("_is_req") == 1)
        .select("_session", "received_at", "_day", "_latest", *carried)
    )
    per_day = renewals.groupBy(F.col("session_jti").alias("_prev_jti"),
                               day.alias("_prev_day")).agg(
        F.max("received_at").alias("_prev_latest")
    )
    joined = (
        same_day.join(per_day, (F.col("_session") == F.col("_prev_jti"))
                      & (F.col("_prev_day") == F.date_sub(F.col("_day"), 1)), "left")
        .join(bounds, F.col("_session") == F.col("_issued"), "left")
    )
    latest = F.coalesce(F.col("_latest"), F.col("_prev_latest"))
    ok = (
        F.col("session_jti").isNotNull()
        & F.col("fi").isNotNull() & (F.col("fi.t") <= F.col("received_at"))
        & (F.col("fr").isNull() | (F.col("fr.t") > F.col("received_at")))
        & latest.isNotNull() & ((latest + hours(SESSION_HOURS)) > F.col("received_at"))
    )
    return joined.select("received_at", *carried, ok.alias("session_ok"))


def redeem_links(api_request: DataFrame, magic_link: DataFrame) -> DataFrame:
    """Outcome of every link-redeeming attempt: the first valid attempt per link redeems it
    and opens a 24-hour session; later attempts are refused."""
    attempts = distinct_requests(
        api_request.where(F.col("path").isin(VALIDATE_PATHS) & F.col("body.token").isNotNull())
        .select("request_id", "received_at", F.col("body.token").alias("token"))
    )
    links = (
        magic_link.where(F.col("token").isNotNull() & (F.col("token") != ""))
        .groupBy("token")
        .agg(F.min_by(F.struct("uuid", "consumed", "expires_at"), F.col("uuid")).alias("l"))
        .select("token", F.col("l.uuid").alias("link_uuid"), F.col("l.consumed").alias("consumed"),
                F.col("l.expires_at").alias("expires_at"))
    )
    matched = attempts.join(links, "token", "left")
    valid = (~F.col("consumed")) & (F.col("expires_at") >= F.col("received_at"))
    firsts = (
        matched.where(F.col("link_uuid").isNotNull() & valid)
        .groupBy("link_uuid").agg(F.min(_key()).alias("_redeem"))
    )
    out = matched.join(firsts, "link_uuid", "left")
    outcome = (
        F.when(F.col("link_uuid").isNull(), F.lit("unknown"))
        .when(F.col("consumed"), F.lit("consumed"))
        .when(F.col("_redeem").isNotNull() & (_key() > F.col("_redeem")), F.lit("already_used"))
        .when(F.col("expires_at") < F.col("received_at"), F.lit("expired"))
        .otherwise(F.lit("redeemed"))
    )
    return out.select(
        "request_id", "link_uuid", outcome.alias("outcome"),
        F.when(outcome == "redeemed", F.col("received_at") + hours(SESSION_HOURS))
        .alias("session_expires_at"),
    )


def consume_links(magic_link: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The link table with ``consumed`` set for links that an attempt has redeemed."""
    used = outcomes.where(F.col("outcome") == "redeemed").select(
        F.col("link_uuid").alias("_used")).distinct()
    joined = magic_link.join(used, magic_link["uuid"] == used["_used"], "left")
    return joined.withColumn("consumed", F.col("consumed") | F.col("_used").isNotNull()).select(
        *magic_link.columns)


def membership_changes(api_request: DataFrame, app_user: DataFrame | None = None,
                       dedupe: bool = True) -> DataFrame:
    """(set_name, key, op, t, r) changes: session issue/revoke and blacklist add/remove,
    with the blacklist seeded from users already blacklisted (ordered before all changes)
    when ``app_user`` is given."""
    events = session_events(api_request, dedupe)
    sessions = events.where(F.col("kind").isin("issue", "revoke")).select(
        F.lit("sessions").alias("set_name"), F.col("session_jti").alias("key"),
        F.when(F.col("kind") == "issue", F.lit("add")).otherwise(F.lit("remove")).alias("op"),
        F.col("received_at").alias("t"), F.col("request_id").alias("r"),
    )
    email = F.lower(F.col("body.email"))
    listed = api_request.where(F.col("path").isin(BLACKLIST_PATH, UNBLACKLIST_PATH)
                               & (F.col("status_code") == 200)
                               & F.col("body.email").isNotNull() & (F.col("body.email") != ""))
    if dedupe:
        listed = distinct_requests(listed)
    listed = listed.select(
        F.lit("blacklist").alias("set_name"), email.alias("key"),
        F.when(F.col("path") == BLACKLIST_PATH, F.lit("add")).otherwise(F.lit("remove")).alias("op"),
        F.col("received_at").alias("t"), F.col("request_id").alias("r"),
    )
    changes = sessions.unionByName(listed)
    if app_user is None:
        return changes
    return changes.unionByName(blacklist_seeds(app_user))


def blacklist_seeds(app_user: DataFrame) -> DataFrame:
    """Users already blacklisted, as blacklist adds ordered before every change."""
    return app_user.where(F.col("is_blacklisted")).select(
        F.lit("blacklist").alias("set_name"), F.lower("email").alias("key"), F.lit("add").alias("op"),
        F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("bigint").alias("r"),
    )


def membership_state(changes: DataFrame) -> DataFrame:
    """Members of each set: keys whose last change (by time, then request id; seeds first)
    is an add.  Removed keys stay as tombstones in the fold and never reappear unless added."""
    last = changes.groupBy("set_name", "key").agg(
        F.max_by("op", F.struct(F.coalesce("t", F.lit("0001-01-01").cast("timestamp")),
                                F.coalesce("r", F.lit(-(2 ** 63)).cast("bigint")))).alias("op")
    )
    return last.where(F.col("op") == "add").select("set_name", "key")


def latest_received(api_request: DataFrame) -> Column:
    """Scalar subquery: the latest ``received_at`` in the log."""
    return api_request.agg(F.max("received_at")).scalar()


def run_session_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return session_state(t.api_request, t.magic_link)


def run_active_sessions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(prepare(spark), root)
    at = latest_received(t.api_request) if as_of is None else F.lit(as_of).cast("timestamp")
    return active_sessions(t.api_request, t.magic_link, at)


def run_redeem_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    outcomes = stage(redeem_links(t.api_request, t.magic_link))
    out = scratch_path(spark, "redeem_links")
    write_version(consume_links(t.magic_link, outcomes), out, "magic_link")
    append_rows(outcomes.where(F.col("outcome") == "redeemed").select(
        "request_id", "link_uuid", F.col("session_expires_at").alias("expires_at")), out, "session")
    return outcomes


def run_membership_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return membership_state(membership_changes(t.api_request, t.app_user))
