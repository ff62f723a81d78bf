"""A copy of all tables for tests and analysis in which nobody can be recognised.

Emails, people's names, phone numbers, street addresses and secrets are replaced by invented ones that derive
from the original and a secret key.  Equal originals get equal stand-ins in every table, so all joins
still work, and without the key no stand-in can be computed from an original.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.functions.ids import token_from
from fieldops.operators.versioned import write_version
from fieldops.plans.details import normalized_mentions
from fieldops.session import prepare, scratch_path
from fieldops.sources.tables import CRM_TABLES, Tables

# What columns hold; fields of structs and of lists of structs follow a dot.
PERSONAL_COLUMNS: dict[str, dict[str, str]] = {
    "client": {
        "poc_first_name": "name", "poc_last_name": "name", "address_line_1": "address", "address_line_2": "address",
        "general_onboarding_email": "email", "accounting_email": "email", "phone_number_main_line": "phone",
        "accounting_phone_number": "phone", "updates": "text", "special_notes": "text",
    },
    "app_user": {"email": "email", "first_name": "name", "last_name": "name"},
    "access_rule": {"v0": "account", "v1": "account", "v2": "account"},
    "project": {
        "address_line1": "address", "address_line2": "address", "scope_of_work": "text", "special_notes": "text",
        "visit_notes": "text", "planned_resolution": "text", "material_parts_needed": "text",
    },
    "message": {"content": "text", "mention_emails": "email"},
    "onboarding_form": {
        "email": "email", "general.satelliteOfficeAddress": "address", "contact.dispatchSupervisor": "name",
        "contact.fieldSupervisor": "name", "contact.managementSupervisor": "name", "contact.regularContact": "name",
        "contact.emergencyContact": "name", "trade_references.contact": "name", "trade_references.email": "email",
        "trade_references.phone": "phone",
    },
    "magic_link": {"user_email": "email", "send_to": "email", "token": "secret"},
    "api_request": {"subject_email": "email", "body.email": "email", "body.token": "secret", "body.term": "text"},
    "user_recovery_params": {"user_email": "email", "digest": "bytes"},
    "user_key": {"user_email": "email", "public_key": "bytes"},
    "client_password": {"user_email": "email", "encrypted_password": "bytes"},
    "account_request": {
        "email": "email", "assign_to": "email", "first_name": "name", "last_name": "name", "digest": "bytes",
        "public_key": "bytes",
    },
}
EMAIL = r"[\p{L}\p{N}_%+][\p{L}\p{M}\p{N}._%+'-]*@[\p{L}\p{N}][\p{L}\p{M}\p{N}-]*(?:\.[\p{L}\p{M}\p{N}-]+)*"
MENTION = r"(?<![\p{L}\p{M}\p{N}._%+'-])@\p{L}[\p{L}\p{M}]*(?:['’-][\p{L}\p{M}]+)*"
PHONE = r"(?<![\p{N}-])(?:\+\p{N}{1,3}[ .-]?)?(?:\(\p{N}{3}\) ?|\p{N}{3}[ .-])\p{N}{3}[ .-]\p{N}{4}(?![\p{N}-])"
#: What every phone number ends with; most texts have neither this nor an @.
PHONE_END = r"\p{N}{3}[ .-]\p{N}{4}"
NAME_PART = r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*"
#: A domain and a country code that nobody can have.
EMAIL_DOMAIN = "@people.invalid"
PHONE_PREFIX = "+999"


def _rewritten(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new(match)`` in place of every match of ``pattern``."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    return F.array_join(F.zip_with(F.split(text, pattern, -1), matches,
                                   lambda before, match: F.concat(before, F.coalesce(match, F.lit("")))), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _spoken(digits: Column) -> Column:
    """Eight hexadecimal digits as a name of four syllables."""
    sounds = ("bdfghjklmnprstvz", "aeiouaeiouaeioua")
    return _once(digits, lambda known: F.initcap(F.concat(*[
        F.translate(F.substring(known, i + 1, 1), "0123456789abcdef", sounds[i % 2]) for i in range(8)])))


class StandIns:
    """Invented values for each kind of column; ``secret`` must stay outside the copy."""

    def __init__(self, secret: str):
        self._secret = secret

    def _digits(self, kind: str, value: Column) -> Column:
        return token_from(self._secret, F.lit(kind), F.lower(value))

    def email(self, value: Column) -> Column:
        """The same for emails that differ in case only; blanks around it and blank values stay."""
        new = F.concat(F.lit("p"), F.substring(self._digits("email", F.trim(value)), 1, 32), F.lit(EMAIL_DOMAIN))
        return F.replace(value, F.trim(value), new)

    def account(self, value: Column) -> Column:
        """For columns that hold emails among other things."""
        return F.when(value.contains("@"), self.email(value)).otherwise(value)

    def name(self, value: Column) -> Column:
        return _rewritten(value, NAME_PART, lambda part: _spoken(self._digits("name", part)))

    def phone(self, value: Column) -> Column:
        number = F.conv(F.substring(self._digits("phone", value), 1, 9), 16, 10)
        return F.when(F.trim(value) == "", value).otherwise(F.concat(F.lit(PHONE_PREFIX), F.lpad(number, 11, "0")))

    def address(self, value: Column) -> Column:
        street = _once(self._digits("address", value), lambda digits: F.concat(
            F.conv(F.substring(digits, 1, 4), 16, 10), F.lit(" "), _spoken(F.substring(digits, 5, 8)), F.lit(" Street")))
        return F.when(F.trim(value) == "", value).otherwise(street)

    def secret(self, value: Column) -> Column:
        return F.when(value == "", value).otherwise(token_from(self._secret, F.lit("secret"), value))

    def bytes(self, value: Column) -> Column:
        """As many bytes as before."""
        digits = token_from(self._secret, F.lit("bytes"), F.hex(value))
        size = F.octet_length(value)
        return F.substring(F.unhex(F.repeat(digits, F.ceil(size / 32).cast("int"))), F.lit(1), size)

    def text(self, value: Column) -> Column:
        """Free text: emails, names after @ and phone numbers in it."""
        new = _rewritten(value, f"{EMAIL}|{MENTION}|{PHONE}", lambda found: (
            F.when(found.startswith("@"), F.concat(F.lit("@"), self.name(F.substring(found, 2, 1 << 30))))
            .when(found.contains("@"), self.email(found)).otherwise(self.phone(found))))
        return F.when(value.contains("@") | value.rlike(PHONE_END), new).otherwise(value)


def disguised(df: DataFrame, table: str, stand_ins: StandIns) -> DataFrame:
    """``df`` with stand-ins in all personal columns of ``table`` and for emails in any other text."""
    kinds = PERSONAL_COLUMNS.get(table, {})

    def new(value: Column, data_type: T.DataType, path: str) -> Column:
        if isinstance(data_type, T.StructType):
            fields = [new(value[f.name], f.dataType, f"{path}.{f.name}").alias(f.name) for f in data_type.fields]
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(data_type, T.ArrayType):
            return F.transform(value, lambda e: new(e, data_type.elementType, path))
        if path in kinds:
            return F.when(value.isNotNull(), getattr(stand_ins, kinds[path])(value))
        if isinstance(data_type, T.StringType):
            return F.when(value.contains("@"), _rewritten(value, EMAIL, stand_ins.email)).otherwise(value)
        return value

    columns = {f.name: new(F.col(f.name), f.dataType, f.name) for f in df.schema.fields}
    if table == "project":  # its address repeats the street before city, state and zip code
        whole, parts = F.col("address"), [F.col(c) for c in ("address_line1", "address_line2")]
        known = (F.trim(parts[0]) != "") & whole.contains(parts[0])
        street = reduce(lambda text, part: F.when(F.trim(part) != "", F.replace(text, part, stand_ins.address(part)))
                        .otherwise(text), parts, whole)
        columns["address"] = F.when(known, street).when(whole.isNotNull(), stand_ins.address(whole))
    return df.select(*(column.alias(name) for name, column in columns.items()))


def emails_anywhere(t: Tables) -> DataFrame:
    """All distinct emails, in lower case, in any text of any table."""
    def found(df: DataFrame) -> DataFrame:
        readable = F.struct(*(f.name for f in df.schema.fields if "string" in f.dataType.simpleString()))
        texts = df.select(F.lower(readable.cast("string")).alias("text")).where(F.contains("text", F.lit("@")))
        return texts.select(F.explode(F.regexp_extract_all("text", F.lit(EMAIL), F.lit(0))).alias("email"))

    return reduce(DataFrame.unionByName, (found(getattr(t, name)) for name in CRM_TABLES)).distinct()


def email_uses(t: Tables) -> DataFrame:
    """Every user row with how many links, calls, role grants and messages carry its email, ignoring case."""
    uses = {
        "links": t.magic_link.select(F.lower("user_email").alias("key")),
        "calls": t.api_request.select(F.lower("subject_email").alias("key")),
        "roles": t.access_rule.where(F.col("ptype") == "g").select(F.lower("v0").alias("key")),
        "mentions": t.message.select(F.explode(normalized_mentions()).alias("key")),
    }
    counts = reduce(DataFrame.unionByName, (rows.withColumn("use", F.lit(use)) for use, rows in uses.items()))
    counts = counts.groupBy("key").agg(*(F.count_if(F.col("use") == use).alias(use) for use in uses))
    return t.app_user.join(counts, F.lower("email") == F.col("key"), "left").select(
        "id", "email", "first_name", "last_name", *(F.coalesce(use, F.lit(0)).alias(use) for use in uses))


def shareable_copy(t: Tables, out: str, secret: str | None = None) -> DataFrame:
    """Write all tables under ``out`` without anything that identifies people; return the users of the copy
    with how often their emails are used.

    Copies made with the same ``secret`` have the same stand-ins; by default every copy has a new one, which is
    forgotten.  Raises ``RuntimeError`` if an original email is left in the copy, which must not be shared then.
    """
    stand_ins = StandIns(secret or secrets.token_hex(32))
    for name in CRM_TABLES:
        write_version(disguised(getattr(t, name), name, stand_ins), out, name)
    copy = Tables(t.spark, out)
    left = emails_anywhere(copy).join(emails_anywhere(t), "email", "left_semi")
    if not left.isEmpty():
        raise RuntimeError(f"original emails are left in the copy under {out}")
    return email_uses(copy)


def run_shareable_copy(spark: SparkSession, root: str) -> DataFrame:
    return shareable_copy(Tables(prepare(spark), root), scratch_path(spark, "shareable_copy"))
