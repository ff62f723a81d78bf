"""Directory lists: lookups, statuses, users, relations, profiles, assessments and calendar.

Users are referenced by email (case-insensitive) from role edges and relation bridges, so
joins between users and rules use ``lower(email)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.roles import bridge_pairs, first_direct_role, holders_of
from fieldops.session import prepare
from fieldops.sources.tables import Tables

PROFILE_PATHS = ["/auth/me", "/get-profile-details"]
ASSESSMENT_PATH = "/project-assessments"


def lookup_lists(lookup_value: DataFrame) -> DataFrame:
    """Every non-status lookup row, by list, then label (binary order), then id."""
    return (
        lookup_value.where(F.col("source_table") != "status")
        .select("source_table", "id", "value", "color")
        .orderBy("source_table", "value", "id")
    )


def status_lists(lookup_value: DataFrame) -> DataFrame:
    """Every status row, by category, then value (binary order), then id."""
    return (
        lookup_value.where(F.col("source_table") == "status")
        .select("category", "id", "value", "color")
        .orderBy("category", "value", "id")
    )


def live_users(app_user: DataFrame) -> DataFrame:
    """Users that are not soft-deleted, by first name then id."""
    return (
        app_user.where(~F.col("is_deleted"))
        .select("id", "email", "first_name", "last_name")
        .orderBy("first_name", "id")
    )


def blacklisted_users(app_user: DataFrame) -> DataFrame:
    """Emails of blacklisted users exactly as stored."""
    return app_user.where(F.col("is_blacklisted")).select("email")


def admin_technician_relations(access_rule: DataFrame) -> DataFrame:
    """Distinct (client admin, technician) pairs, both lower-cased, sorted by both."""
    return bridge_pairs(access_rule, "client_admin_technician", "client_admin", "technician",
                        lower_right=True).orderBy("client_admin", "technician")


def manager_client_relations(access_rule: DataFrame, client: DataFrame) -> DataFrame:
    """Account managers with the clients they manage and the company names."""
    pairs = bridge_pairs(access_rule, "account_manager_client", "account_manager", "client_id",
                         lower_right=False)
    clients = client.select(F.col("id").alias("client_id"), "company_name")
    return pairs.join(clients, "client_id").select(
        "account_manager", "client_id", "company_name"
    ).orderBy("account_manager", "client_id")


def client_admins(app_user: DataFrame, access_rule: DataFrame, client: DataFrame) -> DataFrame:
    """Direct client_admin holders with their client's company, by company then id."""
    holders = holders_of(access_rule, "client_admin")
    users = app_user.withColumn("email_lc", F.lower("email")).join(holders, "email_lc",
                                                                   "left_semi")
    clients = client.select(F.col("id").alias("_cid"), "company_name")
    return (
        users.join(clients, users["client_id"] == clients["_cid"])
        .select("id", "email", "company_name")
        .orderBy("company_name", "id")
    )


def account_managers(app_user: DataFrame, access_rule: DataFrame) -> DataFrame:
    """Active direct employee_account_manager holders, by first name then id."""
    holders = holders_of(access_rule, "employee_account_manager")
    return (
        app_user.where(F.col("is_active"))
        .withColumn("email_lc", F.lower("email"))
        .join(holders, "email_lc", "left_semi")
        .select("id", "email", "first_name", "last_name")
        .orderBy("first_name", "id")
    )


def user_profiles(api_request: DataFrame, app_user: DataFrame, access_rule: DataFrame) -> DataFrame:
    """Profiles of every user who called a profile route, with their first direct role."""
    asked = (
        api_request.where(F.col("path").isin(PROFILE_PATHS) & F.col("subject_email").isNotNull())
        .select(F.lower("subject_email").alias("email"))
        .distinct()
    )
    users = app_user.select(F.lower("email").alias("email"), "id", "first_name", "last_name",
                            "hex_color", "client_id", "has_set_recovery_phrase",
                            "onboarding_done", "is_client")
    roles = first_direct_role(access_rule).withColumnRenamed("email_lc", "email")
    return asked.join(users, "email").join(roles, "email", "left").select(
        "email", "id", "first_name", "last_name", "hex_color", "client_id",
        "has_set_recovery_phrase", "onboarding_done", "is_client", "role",
    )


def project_assessments(api_request: DataFrame, project: DataFrame) -> DataFrame:
    """Assessment notes of every project asked for through the assessment route."""
    asked = (
        api_request.where((F.col("path") == ASSESSMENT_PATH)
                          & F.col("body.project_id").isNotNull())
        .select(F.col("body.project_id").alias("project_id"))
        .distinct()
    )
    notes = project.select(F.col("id").alias("project_id"), "visit_notes", "planned_resolution",
                           "material_parts_needed")
    return notes.join(asked, "project_id", "left_semi")


def calendar_events(project: DataFrame, month: int) -> DataFrame:
    """Projects whose event date (scheduled date, else due date) falls in ``month`` of any
    year, by event date then id."""
    if not isinstance(month, int) or isinstance(month, bool) or not 1 <= month <= 12:
        raise ValueError(f"month must be an integer from 1 to 12, got {month!r}")
    rows = project.select("id", "client_id", "business_name", "status_id", "scheduled_date",
                          "due_date",
                          F.coalesce("scheduled_date", "due_date").alias("event_date"))
    return rows.where(F.month("event_date") == month).orderBy("event_date", "id")


def run_lookup_lists(spark: SparkSession, root: str) -> DataFrame:
    return lookup_lists(Tables(prepare(spark), root).lookup_value)


def run_status_lists(spark: SparkSession, root: str) -> DataFrame:
    return status_lists(Tables(prepare(spark), root).lookup_value)


def run_live_users(spark: SparkSession, root: str) -> DataFrame:
    return live_users(Tables(prepare(spark), root).app_user)


def run_blacklisted_users(spark: SparkSession, root: str) -> DataFrame:
    return blacklisted_users(Tables(prepare(spark), root).app_user)


def run_admin_technician_relations(spark: SparkSession, root: str) -> DataFrame:
    return admin_technician_relations(Tables(prepare(spark), root).access_rule)


def run_manager_client_relations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return manager_client_relations(t.access_rule, t.client)


def run_client_admins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return client_admins(t.app_user, t.access_rule, t.client)


def run_account_managers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return account_managers(t.app_user, t.access_rule)


def run_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return user_profiles(t.api_request, t.app_user, t.access_rule)


def run_project_assessments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return project_assessments(t.api_request, t.project)


def run_calendar_events(spark: SparkSession, root: str, month: int = 3) -> DataFrame:
    return calendar_events(Tables(prepare(spark), root).project, month)
