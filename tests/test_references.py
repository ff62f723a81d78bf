"""Changed keys and removed records leave every reference intact."""

from pyspark.sql import functions as F

from fieldops.plans import quality, references
from fieldops.sources.tables import Tables
from helpers import data
from tables import table

OTHER_TABLES = ("lookup_value", "access_rule", *references.CREDENTIAL_TABLES)


def small_tables(spark, folder: str, rows: dict[str, list[dict]]) -> Tables:
    """All tables that the jobs read, with the given rows (made up for the tests)."""
    for name in (*references.RECORD_TABLES, *OTHER_TABLES):
        given = rows.get(name, [])
        table(spark, name, given, {"is_deleted": False}).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def test_references_follow_new_ids(spark, scratch_dir):
    t = small_tables(spark, f"{scratch_dir}/in", {
        "lookup_value": [{"id": "L1", "source_table": "state"}, {"id": "L2", "source_table": "status"}],
        "client": [{"id": "C1", "state_id": "L1", "status_id": "L1"}, {"id": "C2"}, {"id": "C3"}, {"id": "C4"}],
        "app_user": [{"id": "U1", "email": "A@x", "client_id": "C1"}, {"id": "U2", "email": "b@x"}, {"id": "U3", "email": "c@x"}],
        "project": [{"id": "P1", "client_id": "C1", "assignee_id": "U1"}],
        "message": [{"id": "M1", "sender_id": "U1", "project_id": "P1", "mention_emails": [" B@X "]}],
        "client_password": [{"user_email": "z@x", "client_id": "C1"}],
        "access_rule": [{"id": 1, "ptype": "g", "v0": "z@x", "v1": "account_manager_client", "v2": "C2"}]})
    asked = [("client", "C1", "id", "N1"), ("client", "C2", "id", "N2"), ("client", "C3", "id", "C4"),
             ("app_user", "U1", "id", "N3"), ("app_user", "U1", "email", "n@x"), ("app_user", "U2", "email", "m@x"),
             ("app_user", "U3", "email", "N@x"), ("lookup_value", "L1", "id", "N4"), ("project", "gone", "id", "N5")]
    changes = spark.createDataFrame(asked, "table_name string, record_id string, column_name string, new_value string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in references.apply_key_changes(t, changes, f"{scratch_dir}/out").collect()}
    assert got == {
        ("client", "C1", "id"): ("changed", 3), ("client", "C2", "id"): ("rejected", 0), ("client", "C3", "id"): ("rejected", 0),
        ("app_user", "U1", "id"): ("changed", 2), ("app_user", "U1", "email"): ("rejected", 0),
        ("app_user", "U2", "email"): ("rejected", 0), ("app_user", "U3", "email"): ("rejected", 0),
        ("lookup_value", "L1", "id"): ("changed", 1), ("project", "gone", "id"): ("changed", 0)}
    new = Tables(spark, f"{scratch_dir}/out")
    assert new.project.select("client_id", "assignee_id").collect() == [("N1", "N3")]
    # The status points at a state, so it referred to nothing before and still does.
    assert new.client.where("id = 'N1'").select("state_id", "status_id").collect() == [("N4", "L1")]
    assert new.client_password.first().client_id == "N1" and new.message.first().sender_id == "N3"
    assert quality.orphan_keys(new).count() == quality.orphan_keys(t).count()


def test_purged_chains_and_credentials(spark, scratch_dir):
    gone = {"is_deleted": True}
    t = small_tables(spark, f"{scratch_dir}/in", {
        "client": [{"id": "C1", **gone}, {"id": "C2", **gone}, {"id": "C3"}],
        "app_user": [{"id": "U1", "email": "a@x", "client_id": "C1", **gone}, {"id": "U2", "email": "B@x", **gone},
                     {"id": "U3", "email": "b@X"}],
        "project": [{"id": "P1", "client_id": "C1", "assignee_id": "U1", **gone}, {"id": "P2", "client_id": "C2", **gone}],
        "message": [{"id": "M1", "project_id": "P1", **gone}, {"id": "M2", "project_id": "P2", "has_mentions": True,
                                                               "mention_emails": [" A@x", None, "b@x"]},
                    {"id": "M3", "has_mentions": True, "mention_emails": ["a@x"]}],
        "user_key": [{"user_email": "A@x"}, {"user_email": "b@x"}],
        "client_password": [{"user_email": "b@x", "client_id": "C1"}, {"user_email": "b@x", "client_id": "C2"},
                            {"user_email": None, "client_id": None}],
        "access_rule": [{"id": 1, "ptype": "g", "v0": "b@x", "v1": "account_manager_client", "v2": "C1"},
                        {"id": 2, "ptype": "g", "v0": "b@x", "v1": "client_admin_technician", "v2": "A@x"},
                        {"id": 3, "ptype": "g", "v0": "a@x", "v1": "client_admin", "v2": "*"},
                        {"id": 4, "ptype": "p", "v0": "a@x", "v1": "account_manager_client", "v2": "C1"}]})
    got = {r.record_id: (r.purged, r.blocked_by) for r in references.purge_deleted_records(t, f"{scratch_dir}/out").collect()}
    assert got == {"C1": (True, []), "U1": (True, []), "U2": (True, []), "P1": (True, []), "M1": (True, []),
                   "P2": (False, ["message"]), "C2": (False, ["project"])}
    new = Tables(spark, f"{scratch_dir}/out")
    assert {r.id: (r.mention_emails, r.has_mentions) for r in new.message.collect()} == {
        "M2": ([None, "b@x"], True), "M3": ([], False)}
    assert [r.user_email for r in new.user_key.collect()] == ["b@x"]
    assert {r.client_id for r in new.client_password.collect()} == {"C2", None}
    assert {r.id for r in new.access_rule.collect()} == {3, 4}


def test_a_second_purge_removes_nothing(spark, scratch_dir):
    source = data("sf0.001")
    first = references.purge_deleted_records(Tables(spark, source), f"{scratch_dir}/one")
    Tables(spark, source).lookup_value.write.parquet(f"{scratch_dir}/one/lookup_value.parquet")
    after = Tables(spark, f"{scratch_dir}/one")
    assert first.where("purged").count() > 0
    assert references.purge_deleted_records(after, f"{scratch_dir}/two").where("purged").isEmpty()
    assert quality.orphan_keys(after).exceptAll(quality.orphan_keys(Tables(spark, source))).isEmpty()
    for name in references.RECORD_TABLES:
        lost = getattr(Tables(spark, source), name).count() - getattr(after, name).count()
        assert lost == first.where(F.col("purged") & (F.col("table_name") == name)).count()
