"""Role edges read from the access rules.

Access rules are rows ``(ptype, v0..v5)``.  ``g`` rows are role edges ``(member, role,
domain)``; ``p`` rows are policies ``(role, domain, object, action)``.  A user's *direct*
roles are the ``g`` rows naming the user's email (ignoring case) in the global domain,
written ``*`` or, in older rows, the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GLOBAL_DOMAINS = ["*", ""]


def direct_role_rows(access_rule: DataFrame) -> DataFrame:
    """(``email_lc``, ``role``, ``rule_id``) for every direct-role row; repeats kept."""
    return access_rule.where(
        (F.col("ptype") == "g") & F.col("v2").isin(GLOBAL_DOMAINS) & F.col("v0").isNotNull()
    ).select(
        F.lower("v0").alias("email_lc"), F.col("v1").alias("role"), F.col("id").alias("rule_id")
    )


def holders_of(access_rule: DataFrame, role: str) -> DataFrame:
    """Distinct lower-cased emails holding ``role`` directly (``email_lc``)."""
    return (
        direct_role_rows(access_rule).where(F.col("role") == role).select("email_lc").distinct()
    )


def first_direct_role(access_rule: DataFrame) -> DataFrame:
    """(``email_lc``, ``role``): the direct role on the rule with the lowest id."""
    return direct_role_rows(access_rule).groupBy("email_lc").agg(
        F.min_by("role", "rule_id").alias("role")
    )


def bridge_pairs(access_rule: DataFrame, family: str, left: str, right: str,
                 lower_right: bool) -> DataFrame:
    """Distinct pairs of one derived edge family (``account_manager_client`` or
    ``client_admin_technician``) with the member email lower-cased."""
    right_col = F.lower("v2") if lower_right else F.col("v2")
    return (
        access_rule.where((F.col("ptype") == "g") & (F.col("v1") == family))
        .select(F.lower("v0").alias(left), right_col.alias(right))
        .where(
            F.col(left).isNotNull() & (F.col(left) != "")
            & F.col(right).isNotNull() & (F.col(right) != "")
        )
        .distinct()
    )
