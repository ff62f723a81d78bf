"""Hand-made cases for rules that the generated tables rarely or never exercise."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops.operators.keyset import keyset_page
from fieldops.plans import changes, details, directory, ingest, quality
from fieldops.plans import rollups, search, sessions
from fieldops.sources.tables import Tables

from tables import table, ts

ST_PAID, ST_SENT, ST_OPEN, ST_DELAYED = "s-paid", "s-sent", "s-open", "s-delayed"
LOOKUPS = [
    {"id": ST_PAID, "source_table": "status", "category": "invoice", "value": "Paid"},
    {"id": ST_SENT, "source_table": "status", "category": "invoice", "value": "Sent"},
    {"id": ST_OPEN, "source_table": "status", "category": "project", "value": "Open"},
    {"id": ST_DELAYED, "source_table": "status", "category": "project", "value": "Delayed"},
    {"id": "t-repair", "source_table": "project_type", "value": "Repair"},
    {"id": "t-install", "source_table": "project_type", "value": "Installation"},
    {"id": "tr-elec", "source_table": "project_trade", "value": "Electrical"},
    {"id": "tr-plumb", "source_table": "project_trade", "value": "Plumbing"},
]


def lookups(spark):
    return table(spark, "lookup_value", LOOKUPS)


# ---------------------------------------------------------------- rollups

def test_client_totals_and_legacy_fanout(spark):
    client = table(spark, "client", [{"id": "c1", "is_deleted": False}])
    invoice = table(spark, "invoice", [
        {"id": "i1", "client_id": "c1", "amount": Decimal("100.00"), "status_id": ST_PAID,
         "is_deleted": False},
        {"id": "i2", "client_id": "c1", "amount": Decimal("50.00"), "status_id": ST_SENT,
         "is_deleted": False},
    ])
    project = table(spark, "project", [
        {"id": f"p{i}", "client_id": "c1", "status_id": s, "is_deleted": False}
        for i, s in enumerate([ST_OPEN, ST_OPEN, ST_DELAYED])
    ])
    lv = lookups(spark)
    true = rollups.client_aggregates(client, invoice, project, lv).collect()[0]
    assert (true.total_invoiced, true.total_collected, true.total_projects, true.open_projects) == (
        Decimal("150.00"), Decimal("100.00"), 3, 2)
    legacy = rollups.client_aggregates(client, invoice, project, lv, fanout=True).collect()[0]
    assert (legacy.total_invoiced, legacy.total_collected, legacy.total_projects,
            legacy.open_projects) == (Decimal("450.00"), Decimal("300.00"), 6, 4)


def test_idle_client_and_no_clients(spark):
    lv = lookups(spark)
    idle = table(spark, "client", [{"id": "c1", "is_deleted": False}])
    none_inv = table(spark, "invoice", [])
    none_prj = table(spark, "project", [])
    row = rollups.client_aggregates(idle, none_inv, none_prj, lv).collect()[0]
    assert (row.total_invoiced, row.total_collected, row.total_projects, row.open_projects) == (
        Decimal("0.00"), Decimal("0.00"), 0, 0)
    overall = rollups.overall_aggregates(table(spark, "client", []), none_inv, none_prj,
                                         lv).collect()
    assert len(overall) == 1
    assert overall[0].total_projects == 0 and overall[0].total_invoiced == Decimal("0.00")


# ---------------------------------------------------------------- paging

def test_keyset_pages_walk_every_row_once(spark):
    same = ts("2024-05-01T10:00:00")
    rows = table(spark, "message", [{"id": f"00000000-0000-4000-8000-00000000000{i}",
                                     "created_at": same} for i in range(5)]).select("id", "created_at")
    seen, totals, cursor = [], [], (None, None)
    for _ in range(4):
        page = keyset_page(rows, size=2, cursor_ts=cursor[0], cursor_id=cursor[1],
                           as_of="2025-01-01T00:00:00Z").collect()
        totals.append(page[0].total_count if page else 0)
        seen.extend(r.id for r in page)
        if page:
            cursor = (page[-1].next_cursor_ts, page[-1].next_cursor_id)
    assert totals == [5, 3, 1, 0]
    assert seen == sorted(seen, reverse=True) and len(set(seen)) == 5


def test_malformed_cursor_is_an_error(spark):
    rows = table(spark, "message", []).select("id", "created_at")
    with pytest.raises(ValueError):
        keyset_page(rows, cursor_ts="not a time")


# ---------------------------------------------------------------- calendar and texts

def test_calendar_month_uses_scheduled_date_first(spark):
    project = table(spark, "project", [
        {"id": "a", "due_date": dt.date(2024, 3, 5), "scheduled_date": dt.date(2024, 4, 1)},
        {"id": "b", "due_date": dt.date(2023, 3, 9)},
        {"id": "c", "due_date": dt.date(2024, 3, 2)},
    ])
    assert [r.id for r in directory.calendar_events(project, 3).collect()] == ["b", "c"]
    with pytest.raises(ValueError):
        directory.calendar_events(project, 13)


def test_missing_address_line_keeps_its_separator(spark):
    client = table(spark, "client", [{"id": "c1", "company_name": "Acme", "poc_first_name": "Ann",
                                      "poc_last_name": "Lee", "address_line_1": "1 Main",
                                      "city": "Springfield", "zip_code": "12345"}])
    empty = {n: table(spark, n, []) for n in ["document", "quote", "invoice", "message"]}
    text = search.entity_search_text(client, empty["document"], empty["quote"], empty["invoice"],
                                     empty["message"]).collect()[0].search_text
    assert text == "Acme Ann Lee 1 Main  Springfield 12345"


SEARCH_TERMS = ["ab", "abc", "a_c", "%%%", "A%C", "\\a\\bc", "ab\\", "a\\%c", "____", "_"]


def test_term_patterns_single_and_bulk_agree(spark):
    corpus = spark.createDataFrame(
        [("client", "r1", "xx ABC yy", False), ("client", "r2", "a%c", False),
         ("message", "r3", "abd", False), ("project", "r4", "abc", True)],
        "source_table string, record_id string, search_text string, is_deleted boolean")
    expected = {
        "ab": [], "abc": ["r1"], "a_c": ["r1", "r2"], "%%%": ["r1", "r2", "r3"],
        "A%C": ["r1", "r2"], "\\a\\bc": ["r1"], "ab\\": [], "a\\%c": ["r2"],
        "____": ["r1"], "_": [],
    }
    for term, ids in expected.items():
        got = [r.record_id for r in search.global_search(corpus, term, live_only=True).collect()]
        assert got == ids, term
    terms = spark.createDataFrame([(t,) for t in SEARCH_TERMS], "term string")
    bulk = search.bulk_search(terms, corpus).collect()
    by_term = {}
    for r in sorted(bulk, key=lambda r: (r.term, r.rank)):
        by_term.setdefault(r.term, []).append(r.record_id)
    assert {t: ids for t, ids in expected.items() if ids} == by_term


def test_refresh_only_when_watched_columns_change(spark):
    base = {"id": "p1", "business_name": "Shop", "address_line1": "1 Main", "city": "X",
            "nte": Decimal("10.00")}
    old = table(spark, "project", [base, {**base, "id": "p2"}]).withColumn(
        "search_text", F.lit("stale"))
    new = table(spark, "project", [
        {**base, "scheduled_date": dt.date(2024, 1, 2)},
        {**base, "id": "p2", "address_line2": "Suite 5"},
        {**base, "id": "p3"},
    ])
    empty = [table(spark, "client", []), table(spark, "app_user", []), lookups(spark)]
    out = {r.id: r.search_text for r in search.refresh_search_text(old, new, *empty).collect()}
    assert out["p1"] == "stale"
    assert out["p2"] != "stale" and "Suite 5" in out["p2"]
    assert out["p3"] != "stale"


# ---------------------------------------------------------------- mentions

def test_mentions_fold_case_and_blanks(spark):
    # Emails below are made up for the test.
    message = table(spark, "message", [
        {"id": "m1", "project_id": "p1", "content": "hi", "sender_id": "u1"},
        {"id": "m2", "project_id": "p1", "content": "hi", "sender_id": "u1",
         "mention_emails": ["A@x.example", " a@x.example ", "", None]},
    ])
    users = table(spark, "app_user", [{"id": "u1", "email": "a@x.example"}])
    got = {r.message_id: r.mentions for r in details.message_mentions(message, users).collect()}
    assert got == {"m1": [], "m2": ["a@x.example"]}
    project = table(spark, "project", [{"id": "p1"}])
    rules = table(spark, "access_rule", [])
    res = {r.message_id: r for r in ingest.ingest_messages(message, users, rules,
                                                           project).outcomes.collect()}
    assert res["m2"].mention_count == 1 and res["m2"].has_mentions
    assert res["m1"].has_mentions is False and res["m1"].sender_role == ""


# ---------------------------------------------------------------- quality

def test_colour_and_email_rules(spark, tmp_path):
    # Users below are made up for the test.
    users = [{"id": "00000000-0000-4000-8000-000000000001", "email": "A@example.com",
              "hex_color": "#12ab3F"},
             {"id": "00000000-0000-4000-8000-000000000002", "email": "a@example.com",
              "hex_color": "#12345"},
             {"id": "00000000-0000-4000-8000-000000000003", "email": "b@example.com"}]
    app_user = table(spark, "app_user", users)
    found = quality.row_violations_of(app_user, "app_user").where(F.col("rule") == "hex_color")
    assert [r.record_key for r in found.collect()] == ["00000000-0000-4000-8000-000000000002"]
    clash = quality._clashes(app_user, "app_user", "user_email", F.lower("email")).collect()
    assert [(r.key_value, r.n) for r in clash] == [("a@example.com", 2)]


def test_load_fails_on_schema_mismatch(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "id int, source_table string")
    bad.write.parquet(f"{scratch_dir}/in/lookup_value.parquet")
    with pytest.raises(ValueError):
        quality.load_typed_tables(spark, f"{scratch_dir}/in", f"{scratch_dir}/out",
                                  tables=["lookup_value"])


def test_seeding_is_idempotent(spark):
    lv = table(spark, "lookup_value", [
        {"id": "x", "source_table": "status", "category": "project", "value": "Open"}])
    once = quality.seed_lookups(lv)
    twice = quality.seed_lookups(once)
    key = ["source_table", "category", "value"]
    assert sorted(once.select(*key).collect()) == sorted(twice.select(*key).collect())
    assert once.where("source_table = 'status' AND category = 'project'").count() == 1
    assert once.where("source_table = 'project_type'").count() == 2


# ---------------------------------------------------------------- ingest

def test_rates_skip_null_and_zero(spark):
    req = spark.createDataFrame([("c1", 80, 0, None, 95, None)],
                                "client_id string, handyman int, helper int, electrical int, "
                                "plumbing int, hvac int")
    got = sorted((r.rate_type, r.rate_amount) for r in ingest.unpivot_client_rates(req).collect())
    assert got == [("handyman", 80), ("plumbing", 95)]


def test_user_patches_ignore_empty_values(spark):
    users = table(spark, "app_user", [{"id": "u1", "first_name": "Ann", "last_name": "Lee",
                                       "hex_color": "#000000", "updated_at": ts("2024-01-01T00:00:00")}])
    patches = spark.createDataFrame(
        [("u1", 1, "", "LEE", None), ("u1", 2, "Bo", None, None), ("u1", 3, "Cy", "", "")],
        "id string, request_seq bigint, first_name string, last_name string, hex_color string")
    row = changes.patch_non_empty(users, patches, "id", ["first_name", "last_name",
                                                          "hex_color"]).collect()[0]
    assert (row.first_name, row.last_name, row.hex_color) == ("Cy", "LEE", "#000000")
    assert row.updated_at == dt.datetime(2024, 1, 1)


def test_lookup_patch_applies_supplied_null(spark):
    lv = table(spark, "lookup_value", [{"id": "s1", "source_table": "status", "category": "quote",
                                        "value": "Pending", "color": "#ffffff"}])
    patches = spark.createDataFrame([("s1", 1, ["color", "category"], None, None, "project")],
                                    "id string, request_seq bigint, supplied array<string>, "
                                    "value string, color string, category string")
    row = changes.patch_lookups(lv, patches, F.lit(ts("2025-01-01T00:00:00"))).collect()[0]
    assert row.color is None and row.category == "quote" and row.value == "Pending"


def test_bridge_changes_conflicts_and_rekeys(spark):
    # Emails below are made up for the test.
    bridge = spark.createDataFrame([("a@x", "t1@x"), ("a@x", "t2@x")],
                                   "client_admin string, technician string")
    batch = spark.createDataFrame([
        (1, "rekey", "a@x", "t1@x", None, "t2@x"),
        (2, "delete", "a@x", "t2@x", None, None),
        (3, "insert", "b@x", "t3@x", None, None),
        (4, "delete", "b@x", "t3@x", None, None),
        (5, "rekey", "z@x", "t9@x", None, "t8@x"),
    ], "request_seq bigint, op string, client_admin string, technician string, "
       "new_client_admin string, new_technician string")
    result = changes.apply_relation_changes(bridge, batch)
    reasons = {r.request_seq: r.reason for r in result.outcomes.collect()}
    assert reasons == {1: "target_exists", 2: "conflict", 3: None, 4: "conflict", 5: None}
    assert sorted(tuple(r) for r in result.table.collect()) == [
        ("a@x", "t1@x"), ("a@x", "t2@x"), ("b@x", "t3@x")]


# ---------------------------------------------------------------- access

ADMIN_CASES = [("/get-clients", "GET"), ("/send-message", "POST"), ("/no/such/route", "PATCH"),
               ("/get-clients/", "options"), ("/", "GET")]


def _requests(spark, subject, cases):
    return table(spark, "api_request", [
        {"request_id": i, "received_at": ts("2024-01-01T00:00:00"), "method": m, "path": p,
         "subject_email": subject, "status_code": 200} for i, (p, m) in enumerate(cases)])


def test_links_valid_at_expiry_and_redeemed_once(spark):
    # The link, its token and the session id are made up for the test.
    expires = ts("2024-01-02T00:00:00")
    links = table(spark, "magic_link", [{"uuid": "l1", "user_email": "u@x", "token": "tok",
                                         "expires_at": expires, "consumed": False,
                                         "purpose": "login", "is_sent": True, "send_to": "u@x"}])
    log = table(spark, "api_request", [
        {"request_id": 1, "received_at": expires, "path": "/auth/validate-login-token",
         "method": "POST", "status_code": 200, "session_jti": "s1", "body": {"token": "tok"}},
        {"request_id": 2, "received_at": expires, "path": "/auth/validate-login-token",
         "method": "POST", "status_code": 200, "body": {"token": "tok"}},
        {"request_id": 3, "received_at": expires, "path": "/auth/validate-login-token",
         "method": "POST", "status_code": 200, "body": {"token": "nope"}},
    ])
    got = {r.request_id: r.outcome for r in sessions.redeem_links(log, links).collect()}
    assert got == {1: "redeemed", 2: "already_used", 3: "unknown"}
    live = sessions.active_sessions(log, links, F.lit(expires + dt.timedelta(hours=24)))
    assert live.count() == 0


def test_membership_last_change_wins_and_revocation_is_final(spark):
    # Emails and the session id are made up for the test.
    t0 = ts("2024-01-01T00:00:00")
    at = [t0 + dt.timedelta(minutes=m) for m in range(6)]
    log = table(spark, "api_request", [
        {"request_id": 3, "received_at": at[2], "path": "/admin/blacklist", "status_code": 200,
         "body": {"email": "X@y"}},
        {"request_id": 1, "received_at": at[0], "path": "/admin/blacklist", "status_code": 200,
         "body": {"email": "x@y"}},
        {"request_id": 2, "received_at": at[1], "path": "/admin/unblacklist", "status_code": 200,
         "body": {"email": "x@y"}},
        {"request_id": 10, "received_at": at[3], "path": "/auth/validate-login-token",
         "status_code": 200, "session_jti": "s1"},
        {"request_id": 12, "received_at": at[5], "path": "/auth/refresh-session",
         "status_code": 200, "session_jti": "s1"},
        {"request_id": 11, "received_at": at[4], "path": "/auth/revoke", "status_code": 200,
         "session_jti": "s1"},
    ])
    users = table(spark, "app_user", [])
    members = sessions.membership_state(sessions.membership_changes(log, users)).collect()
    assert [(r.set_name, r.key) for r in members] == [("blacklist", "x@y")]
    state = sessions.session_state(log, table(spark, "magic_link", [])).collect()[0]
    assert state.revoked_at == dt.datetime(2024, 1, 1, 0, 4)
    assert state.expires_at == dt.datetime(2024, 1, 2, 0, 3)


def test_upsert_keeps_creation_time_and_honours_the_guard(spark):
    # Keys and digests below are made up for the test.
    target = spark.createDataFrame(
        [("a@x", "k1", "d1", ts("2024-01-01T00:00:00"))],
        "user_email string, public_key string, digest string, created_at timestamp")
    rows = spark.createDataFrame(
        [("a@x", 1, "k2", "d1", ts("2024-02-01T00:00:00")),
         ("a@x", 2, "k3", "d1", ts("2024-03-01T00:00:00")),
         ("b@x", 1, "k9", "d9", ts("2024-03-01T00:00:00"))],
        "user_email string, request_seq bigint, public_key string, digest string, "
        "created_at timestamp")
    out = {r.user_email: r for r in changes.upsert_rows(target, rows, ["user_email"]).collect()}
    assert out["a@x"].public_key == "k3" and out["a@x"].created_at == dt.datetime(2024, 1, 1)
    assert out["b@x"].public_key == "k9"
    guarded = rows.withColumn("supplied_digest", F.when(F.col("user_email") == "a@x", "wrong"))
    kept = {r.user_email: r for r in changes.upsert_rows(
        target, guarded.drop("digest").withColumn("digest", F.col("supplied_digest")),
        ["user_email"], guard=("digest", "supplied_digest")).collect()}
    assert kept["a@x"].public_key == "k1"


def test_literal_run_fold_equals_plain_python(spark):
    from fieldops.operators.ngram import literal_runs, literal_runs_col

    terms = ["abc", "a%b_c", "\\%x\\", "%%", "Ab\\\\cD", "x\\_y%", "", "ümlaut_ß", "a\\bc", "__a"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.runs for r in df.select("term", literal_runs_col(F.col("term"))
                                             .alias("runs")).collect()}
    assert got == {t: literal_runs(t) for t in terms}


def test_bulk_search_writes_terms_but_no_texts(spark, monkeypatch):
    from fieldops.operators import ngram

    rows = []

    def written(df, job):
        rows.append(df.count())
        return df

    monkeypatch.setattr(ngram, "written", written)
    monkeypatch.setattr(ngram, "BROADCAST_TERMS", 2, raising=False)
    words = ["Leak", "lea%", "k_r", "pipe", "é\\%", "zzz", "___"]
    terms = spark.createDataFrame([(w,) for w in words], "term string")
    texts = ["leaking roof", "a pipe, a LEAK", "kar 5é%", None, "pipe", "é5"]
    corpus = spark.createDataFrame([("message", f"{i:03}", texts[i % 6], i % 7 == 0) for i in range(90)],
                                   "source_table string, record_id string, search_text string, is_deleted boolean")
    got = sorted((r.term, r["rank"], r.record_id) for r in search.bulk_search(terms, corpus, 4).collect())
    want = [(w, i + 1, r.record_id) for w in words
            for i, r in enumerate(search.global_search(corpus, w, 4, live_only=True).collect())]
    assert got == sorted(want) and len({w for w, *_ in got}) == 6
    assert sum(rows) <= len(words)
