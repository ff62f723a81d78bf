"""Declared schemas of the CRM tables and typed reads.

Every table has one declared Spark schema.  Jobs read with that schema, so a table's columns,
order and types never depend on what a file happens to contain.  ``FILLED`` lists the columns
each table promises are never null; the data-quality jobs report breaks of that promise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark DDL of each table, columns in their declared order.
TABLE_DDL: dict[str, str] = {
    "lookup_value": (
        "id string, source_table string, category string, value string, color string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "client": (
        "id string, company_name string, poc_first_name string, poc_last_name string, "
        "type_id string, status_id string, address_line_1 string, address_line_2 string, "
        "city string, state_id string, zip_code string, general_onboarding_email string, "
        "phone_number_main_line string, accounting_email string, accounting_phone_number string, "
        "pay_terms string, trip_rate int, updates string, special_notes string, "
        "created_at timestamp, updated_at timestamp, is_deleted boolean, deleted_at timestamp"
    ),
    "app_user": (
        "id string, email string, first_name string, last_name string, hex_color string, "
        "client_id string, created_at timestamp, updated_at timestamp, "
        "has_set_recovery_phrase boolean, onboarding_done boolean, is_active boolean, "
        "is_client boolean, is_blacklisted boolean, is_deleted boolean, deleted_at timestamp"
    ),
    "access_rule": (
        "id bigint, ptype string, v0 string, v1 string, v2 string, v3 string, v4 string, v5 string"
    ),
    "project": (
        "id string, client_id string, priority_id string, type_id string, address string, "
        "address_line1 string, address_line2 string, city string, state_id string, "
        "zip_code string, trade_id string, status_id string, nte decimal(18,2), "
        "business_name string, due_date date, scheduled_date date, date_received date, "
        "scope_of_work string, special_notes string, visit_notes string, "
        "planned_resolution string, material_parts_needed string, assignee_id string, "
        "created_at timestamp, updated_at timestamp, is_deleted boolean, deleted_at timestamp"
    ),
    "document": (
        "id string, file_name string, file_url string, file_extension string, file_size bigint, "
        "document_type string, project_id string, client_id string, created_at timestamp, "
        "updated_at timestamp, purpose string, is_deleted boolean, deleted_at timestamp"
    ),
    "invoice": (
        "id string, number bigint, due_date date, issuance_date date, created_at timestamp, "
        "updated_at timestamp, amount decimal(18,2), client_id string, status_id string, "
        "file_id string, is_deleted boolean, deleted_at timestamp"
    ),
    "quote": (
        "id string, number bigint, created_at timestamp, updated_at timestamp, "
        "amount decimal(18,2), project_id string, client_id string, status_id string, "
        "file_id string, is_deleted boolean, deleted_at timestamp"
    ),
    "message": (
        "id string, created_at timestamp, updated_at timestamp, content string, "
        "sender_id string, sender_role string, project_id string, file_attachment_id string, "
        "is_deleted boolean, deleted_at timestamp, has_mentions boolean, "
        "mention_emails array<string>"
    ),
    "onboarding_form": (
        "submission_id string, submitted_at timestamp, email string, "
        "general struct<satelliteOfficeAddress:string, organizationType:string, "
        "establishmentYear:int, annualRevenue:decimal(18,2), paymentMethods:string, "
        "naicsCode:string, dunsNumber:string>, "
        "service struct<coverageArea:string, adminStaffCount:int, fieldStaffCount:int, "
        "licenses:string, workingHours:string, coversAfterHours:boolean, "
        "coversWeekendCalls:boolean>, "
        "contact struct<dispatchSupervisor:string, fieldSupervisor:string, "
        "managementSupervisor:string, regularContact:string, emergencyContact:string>, "
        "load struct<averageMonthlyTickets:int, poSourceSplit:string, monthlyPOCapacity:int>, "
        "trade_coverage array<struct<trade:string, coverageLevel:string>>, "
        "pricing array<struct<label:string, regular:string, after:string, isCustom:boolean>>, "
        "trade_references array<struct<company:string, contact:string, email:string, "
        "phone:string>>"
    ),
    "magic_link": (
        "uuid string, user_email string, token string, expires_at timestamp, consumed boolean, "
        "purpose string, is_sent boolean, send_to string"
    ),
    "api_request": (
        "request_id bigint, received_at timestamp, method string, path string, "
        "subject_email string, session_jti string, status_code int, "
        "body struct<token:string, email:string, term:string, client_id:string, "
        "project_id:string, target_path:string>, user_agent string, latency_ms int"
    ),
    "user_recovery_params": (
        "user_email string, iv binary, salt binary, kdf_params string, digest binary, "
        "created_at timestamp, updated_at timestamp"
    ),
    "user_key": "user_email string, purpose string, public_key binary, created_at timestamp",
    "client_password": (
        "user_email string, client_id string, encrypted_password binary, iv binary, salt binary, "
        "kdf_params string, created_at timestamp, updated_at timestamp"
    ),
    "account_request": (
        "request_id bigint, received_at timestamp, path string, link_uuid string, email string, "
        "first_name string, last_name string, account_type string, assign_to string, "
        "digest binary, iv binary, salt binary, kdf_params string, public_key binary"
    ),
    # The shared product-analytics event stream; notifications are built from it.
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}

# Columns each table promises never to hold null.
FILLED: dict[str, list[str]] = {
    "lookup_value": ["created_at", "id", "source_table", "updated_at", "value"],
    "client": [
        "accounting_email", "accounting_phone_number", "address_line_1", "city",
        "company_name", "created_at", "general_onboarding_email", "id", "is_deleted",
        "pay_terms", "phone_number_main_line", "poc_first_name", "poc_last_name",
        "special_notes", "state_id", "status_id", "trip_rate", "type_id", "updated_at",
        "updates", "zip_code",
    ],
    "app_user": [
        "created_at", "email", "first_name", "has_set_recovery_phrase", "id", "is_active",
        "is_blacklisted", "is_client", "is_deleted", "last_name", "onboarding_done",
        "updated_at",
    ],
    "access_rule": ["id", "ptype"],
    "project": [
        "address", "address_line1", "assignee_id", "business_name", "city", "client_id",
        "created_at", "date_received", "due_date", "id", "is_deleted", "material_parts_needed",
        "nte", "planned_resolution", "priority_id", "scope_of_work", "special_notes",
        "state_id", "status_id", "trade_id", "type_id", "updated_at", "visit_notes",
        "zip_code",
    ],
    "document": [
        "created_at", "document_type", "file_extension", "file_name", "file_size",
        "file_url", "id", "is_deleted", "purpose", "updated_at",
    ],
    "invoice": [
        "amount", "client_id", "created_at", "due_date", "file_id", "id", "is_deleted",
        "issuance_date", "number", "status_id", "updated_at",
    ],
    "quote": [
        "amount", "client_id", "created_at", "file_id", "id", "is_deleted", "number",
        "project_id", "status_id", "updated_at",
    ],
    "message": [
        "content", "created_at", "has_mentions", "id", "is_deleted", "project_id",
        "sender_id", "sender_role", "updated_at",
    ],
    "onboarding_form": ["submission_id", "submitted_at"],
    "magic_link": [
        "consumed", "expires_at", "is_sent", "purpose", "send_to", "token", "user_email",
        "uuid",
    ],
    "api_request": [
        "latency_ms", "method", "path", "received_at", "request_id", "status_code",
    ],
}

# The CRM tables, in the order the typed load writes them.
CRM_TABLES = [
    "lookup_value", "client", "app_user", "access_rule", "project", "document", "invoice",
    "quote", "message", "onboarding_form", "magic_link", "api_request",
    "user_recovery_params", "user_key", "client_password", "account_request",
]


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return T.StructType.fromDDL(TABLE_DDL[name])


def column_names(name: str) -> list[str]:
    """Top-level column names of table ``name``, in declared order (no session needed)."""
    names, depth, start, ddl = [], 0, 0, TABLE_DDL[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema; batch folders add no column."""
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


class Tables:
    """Lazy, cached access to the tables of one folder: ``Tables(spark, root).project``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
