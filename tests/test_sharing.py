"""Copies for sharing keep rows and joins but nothing that identifies people."""

import pytest
from pyspark.sql import functions as F

from fieldops.plans import sharing
from fieldops.sources.tables import CRM_TABLES, Tables
from helpers import assert_same, data, reference_sql
from tables import table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copy_keeps_rows_and_uses(spark, scratch_dir, scale):
    source = Tables(spark, data(scale))
    users = sharing.shareable_copy(source, scratch_dir)
    assert_same(users, reference_sql("email_uses"), data(scale), ["id", "links", "calls", "roles", "mentions"])
    copy = Tables(spark, scratch_dir)
    for name in CRM_TABLES:
        before, after = getattr(source, name), getattr(copy, name)
        assert spark.read.parquet(f"{scratch_dir}/{name}.parquet").dtypes == before.dtypes
        assert before.count() == after.count()
        kept = [f.name for f in before.schema.fields if f.name not in sharing.PERSONAL_COLUMNS.get(name, {})
                and f.dataType.typeName() not in ("struct", "array") and (name, f.name) != ("project", "address")]
        assert before.select(*kept).exceptAll(after.select(*kept)).isEmpty()
    redeemed = [t.magic_link.join(t.api_request.select(F.col("body.token").alias("token")), "token").count()
                for t in (source, copy)]
    assert redeemed[0] == redeemed[1] > 0
    assert copy.magic_link.where("token != ''").join(source.magic_link, "token", "left_semi").isEmpty()


def test_stand_ins_in_texts(spark):
    # All people and numbers are made up for the test.
    rows = [{"id": "1", "content": "@Zoë call Bo@x.example. or (555) 010-4477, job 12-3456", "mention_emails": [" bo@X.example ", "", None]},
            {"id": "2", "content": None}, {"id": "3", "content": ""}]
    messages = table(spark, "message", rows)
    got = {r.id: r for r in sharing.disguised(messages, "message", sharing.StandIns("key")).collect()}
    email = got["1"].mention_emails[0].strip()
    assert got["1"].mention_emails == [f" {email} ", "", None] and email.endswith("@people.invalid")
    start, rest = got["1"].content.split(" call ")
    assert start.startswith("@") and start != "@Zoë"
    assert rest.startswith(f"{email}. or +999") and rest.endswith(", job 12-3456")
    assert (got["2"].content, got["3"].content) == (None, "")
    other = sharing.disguised(messages, "message", sharing.StandIns("other key")).first()
    assert other.mention_emails[0].strip() != email


def test_streets_and_secrets(spark):
    project = table(spark, "project", [
        {"id": "1", "address": "1 Elm St Unit 5 Salem Ohio 12345", "address_line1": "1 Elm St", "address_line2": "Unit 5"},
        {"id": "2", "address": "somewhere", "address_line1": ""}, {"id": "3"}])
    one, two, three = sharing.disguised(project, "project", sharing.StandIns("key")).orderBy("id").collect()
    assert one.address == f"{one.address_line1} {one.address_line2} Salem Ohio 12345" and "Elm" not in one.address
    assert two.address.endswith(" Street") and two.address_line1 == "" and three.address is None
    keys = table(spark, "user_key", [{"user_email": e, "public_key": k} for e, k in (
        ("a@x", b"12345"), ("b@x", b"12345"), ("c@x", b"1" * 70), ("d@x", b""), ("e@x", None))])
    new = [r.public_key for r in sharing.disguised(keys, "user_key", sharing.StandIns("key")).orderBy(F.monotonically_increasing_id()).collect()]
    assert new[0] == new[1] != b"12345"
    assert [None if k is None else len(k) for k in new] == [5, 5, 70, 0, None]


def test_left_emails_are_reported(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sharing, "disguised", lambda df, table, stand_ins: df)
    with pytest.raises(RuntimeError, match="original emails"):
        sharing.shareable_copy(Tables(spark, data("sf0.001")), scratch_dir)


def test_a_stand_in_is_hashed_once(spark):
    people = table(spark, "app_user", [{"id": "1", "first_name": "Ann"}])  # made up for the test
    name = people.select(sharing.StandIns("key").name(F.col("first_name")).alias("name"))
    plan = name._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 2
