"""Account set-up, signing keys and merged clients on small tables; all accounts are made up for the test."""

from fieldops.operators.versioned import write_version
from fieldops.plans import accounts, ownership
from fieldops.sources.tables import Tables
from helpers import data
from tables import table, ts

FLAGS = {"is_active": False, "has_set_recovery_phrase": False, "onboarding_done": False, "is_deleted": False,
         "is_client": True, "is_blacklisted": False}


def call(n, link, email, day=1, path=accounts.SETUP_PATH, **more):
    return {"request_id": n, "received_at": ts(f"2024-01-0{day}T00:00:00"), "path": path, "link_uuid": link,
            "email": email, "digest": b"d", "public_key": b"key%d" % n, **more}


def account_tables(spark, root, calls):
    links = [{"uuid": u, "consumed": u == "used", "expires_at": ts("2024-01-05T00:00:00")} for u in ("a", "b", "c", "used")]
    stored = {"user_email": "Known@x", "created_at": ts("2023-01-01T00:00:00"), "updated_at": ts("2023-01-01T00:00:00")}
    for name, rows in {
        "account_request": calls, "magic_link": links,
        "app_user": [{"id": "u1", "email": "known@X", **FLAGS}],
        "access_rule": [{"id": 5, "ptype": "g", "v0": "known@x", "v1": "client_admin", "v2": "*"}],
        "user_recovery_params": [{**stored, "digest": b"old"}],
        "user_key": [{"user_email": "Known@x", "purpose": "sig", "public_key": b"old", "created_at": stored["created_at"]}],
    }.items():
        write_version(table(spark, name, rows), root, name)
    return Tables(spark, root)


def test_signups_create_users_and_use_up_links(spark, scratch_dir):
    new = {"account_type": "Client  Technician", "assign_to": "known@x"}
    t = account_tables(spark, f"{scratch_dir}/in", [
        call(1, "a", "new@x", **new), call(1, "a", "new@x", **new), call(2, "a", "late@x", 2, **new),
        call(3, "b", "KNOWN@x"), call(4, "used", "known@x"), call(5, None, "known@x"), call(6, "c", "known@x", 6),
        call(7, "c", "other@x")])
    got = {r.request_id: (r.reason, r.created, r.role) for r in accounts.ingest_signups(t, f"{scratch_dir}/out").collect()}
    assert got == {1: (None, True, "client_technician"), 2: ("used_link", False, None), 3: (None, False, None),
                   4: ("used_link", False, None), 5: ("unknown_link", False, None), 6: ("expired_link", False, None),
                   7: ("missing_account_type", False, None)}
    after = Tables(spark, f"{scratch_dir}/out")
    users = {r.email: (r.is_active, r.has_set_recovery_phrase, r.onboarding_done) for r in after.app_user.collect()}
    assert users == {"new@x": (True, True, True), "known@X": (True, True, False)}
    edges = {(r.v0, r.v1, r.v2) for r in after.access_rule.where("id > 5").collect()}
    assert edges == {("new@x", "client_technician", "*"), ("known@x", "client_admin_technician", "new@x")}
    assert {r.uuid for r in after.magic_link.where("consumed").collect()} == {"a", "b", "used"}


def test_key_updates_need_the_digest_in_force(spark, scratch_dir):
    update = {"path": accounts.KEY_PATH}
    t = account_tables(spark, f"{scratch_dir}/in", [
        call(1, None, "known@x", 1, **{**update, "digest": b"old"}), call(2, "a", "known@x", 2),
        call(3, None, "known@x", 3, **update), call(4, None, "known@x", 4, **{**update, "digest": b"old"}),
        call(5, None, "nobody@x", 4, **update)])
    accounts.upsert_account_records(t, f"{scratch_dir}/out")
    after = Tables(spark, f"{scratch_dir}/out")
    [key] = after.user_key.collect()
    [record] = after.user_recovery_params.collect()
    assert bytes(key.public_key) == b"key3" and bytes(record.digest) == b"d"
    assert key.created_at == record.created_at and key.created_at.year == 2023 and record.updated_at.year == 2024


def test_merged_ids_are_gone_and_a_second_run_merges_nothing(spark, scratch_dir):
    source = Tables(spark, data("sf0.01"))
    ownership.merge_duplicate_clients(source, scratch_dir)
    after = Tables(spark, scratch_dir)
    merged = spark.read.parquet(f"{scratch_dir}/client_merge.parquet")
    assert merged.count() > 0
    for name in ownership.OWNED_TABLES:
        rows = getattr(after, name)
        assert rows.count() == getattr(source, name).count()
        assert rows.join(merged, "client_id", "left_semi").isEmpty()
    assert after.client.count() == source.client.count() - merged.count()
    assert ownership.duplicate_clients(after.client).isEmpty()


def test_handed_over_records_are_whole(spark, scratch_dir):
    t = Tables(spark, data("sf0.001"))
    manifest = ownership.client_handover(t, scratch_dir)
    wanted = {r.client_id: r.records for r in manifest.where("table_name = 'document'").collect()}
    written = spark.read.parquet(f"{scratch_dir}/document")
    assert {r.owner_id: r["count"] for r in written.groupBy("owner_id").count().collect()} == wanted
    assert written.select(*t.document.columns).exceptAll(t.document).isEmpty()
