"""Access analysis: principals, effective grants and the access test in bulk.

These functions analyse grant tables; they do not enforce access.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.inventory import distinct_events
from tidewater.sources.inline import inline_frame

# Tables the role grants are written against.
GRANT_TABLES = ("customer", "rental", "payment", "film", "inventory", "film_actor", "film_category",
                "staff", "address", "store")
# Role grants: (role, table or '*' for every table above, privilege).
ROLE_GRANTS = (
    ("readonly_role", "*", "SELECT"),
    ("staff_role", "*", "SELECT"),
    ("staff_role", "customer", "INSERT"), ("staff_role", "customer", "UPDATE"),
    ("staff_role", "rental", "INSERT"), ("staff_role", "rental", "UPDATE"),
    ("staff_role", "payment", "INSERT"), ("staff_role", "payment", "UPDATE"),
    ("manager_role", "*", "SELECT"),
    ("manager_role", "film", "INSERT"), ("manager_role", "film", "UPDATE"), ("manager_role", "film", "DELETE"),
    ("manager_role", "inventory", "INSERT"), ("manager_role", "inventory", "UPDATE"),
    ("manager_role", "inventory", "DELETE"),
    ("manager_role", "film_actor", "INSERT"), ("manager_role", "film_actor", "UPDATE"),
    ("manager_role", "film_actor", "DELETE"),
    ("manager_role", "film_category", "INSERT"), ("manager_role", "film_category", "UPDATE"),
    ("manager_role", "film_category", "DELETE"),
)
# What "all privileges" on a table stands for.
PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER", "MAINTAIN")
SENSITIVE_TABLES = ("customer", "payment", "rental")
# System accounts left out of principal listings: names LIKE this pattern, and the superuser.
SYSTEM_PATTERN, SUPERUSER = "pg_%", "postgres"


def principals(staff: DataFrame, exclude_like: str = SYSTEM_PATTERN, exclude: Sequence[str] = (SUPERUSER,),
               names: Sequence[str] | None = None) -> DataFrame:
    """Logins (one per username; can log in if any of its rows can) and roles (never log
    in), without names matching ``exclude_like`` (SQL LIKE: '_' is any one character)
    or listed in ``exclude``; with ``names``, only those principals."""
    logins = staff.filter(F.col("username").isNotNull()).select(
        F.col("username").alias("name"), F.coalesce(F.col("can_login"), F.lit(False)).alias("can_login"))
    roles = staff.filter(F.col("db_role").isNotNull()).select(
        F.col("db_role").alias("name"), F.lit(False).alias("can_login"))
    found = logins.unionByName(roles).groupBy("name").agg(F.bool_or("can_login").alias("can_login"))
    keep = ~F.col("name").like(exclude_like)
    if names is not None:
        keep = keep & F.col("name").isin(*names)
    if exclude:
        keep = keep & ~F.col("name").isin(*exclude)
    return found.filter(keep)


def grants_frame(spark: SparkSession, grants=ROLE_GRANTS) -> DataFrame:
    return inline_frame(spark, list(grants), "grantee string, table_name string, privilege string")


def expand_grants(grants: DataFrame, tables: Sequence[str] = GRANT_TABLES) -> DataFrame:
    """Replace '*' by one row per listed table, or per privilege, so that a grant on all tables or of
    all privileges covers exactly those that exist when it is expanded."""
    each = lambda column, values: F.explode(F.when(F.col(column) == "*", F.array(*map(F.lit, values))).otherwise(F.array(column))).alias(column)
    return grants.select("grantee", each("table_name", tables), "privilege").select(
        "grantee", "table_name", each("privilege", PRIVILEGES)).distinct()


def effective_grants(staff: DataFrame, role_grants: DataFrame) -> DataFrame:
    """(principal, table_name, privilege) for every role and for every username whose
    db_role names a role (one level of membership)."""
    roles = role_grants.select(F.col("grantee").alias("principal"), "table_name", "privilege")
    members = staff.filter(F.col("username").isNotNull() & F.col("db_role").isNotNull()).select(
        "username", F.col("db_role").alias("grantee")).distinct()
    via_role = members.join(role_grants, "grantee", "inner").select(
        F.col("username").alias("principal"), "table_name", "privilege")
    return roles.unionByName(via_role).distinct()


def grant_report(effective: DataFrame, grantees: Sequence[str], tables: Sequence[str] = SENSITIVE_TABLES) -> DataFrame:
    """Grants of the chosen grantees on the chosen tables, by grantee, table, privilege."""
    return effective.filter(F.col("principal").isin(*grantees) & F.col("table_name").isin(*tables)).select(
        F.col("principal").alias("grantee"), "table_name", "privilege"
    ).coalesce(1).orderBy("grantee", "table_name", "privilege")  # a few rows per chosen grantee


def check_access(access_log: DataFrame, effective: DataFrame) -> DataFrame:
    """Each logged statement once, with lower-cased table, upper-cased action and whether
    the effective grants allow it (users without grants, TRUNCATE and unknown tables
    are denied)."""
    events = distinct_events(access_log, "username", F.lower("table_name").alias("table_name"),
                             F.upper("action").alias("action"))
    allowed = effective.select(
        F.col("principal").alias("username"), "table_name", F.col("privilege").alias("action"),
        F.lit(True).alias("allowed")).distinct()
    return events.join(allowed, ["username", "table_name", "action"], "left").select(
        "event_id", "username", "table_name", "action", F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed"))


def denied_by_user(decisions: DataFrame) -> DataFrame:
    """Per username: events, denied events and distinct tables among denied events."""
    return decisions.groupBy("username").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("allowed")).alias("denied"),
        F.count_distinct(F.when(~F.col("allowed"), F.col("table_name"))).alias("denied_tables"),
    )


def _statement_counts(access_log: DataFrame, *more) -> DataFrame:
    """Distinct statements per username, lower-case table and upper-case action."""
    names = ("username", F.lower("table_name").alias("table_name"), F.upper("action").alias("action"))
    return distinct_events(access_log, *names, *more).groupBy("username", "table_name", "action")


def changed_decisions(access_log: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Logged statements that ``after`` would decide otherwise than ``before`` (both effective grants),
    counted per username, table and action before any grant is looked up."""
    counts = _statement_counts(access_log).agg(F.count(F.lit(1)).alias("statements"))
    for grants, name in ((before, "allowed_before"), (after, "allowed_after")):
        held = grants.select(F.col("principal").alias("username"), "table_name", F.col("privilege").alias("action"), F.lit(True).alias(name))
        counts = counts.join(held.distinct(), ["username", "table_name", "action"], "left").fillna(False, [name])
    return counts.where("allowed_before != allowed_after").select(
        "username", "table_name", "action", "allowed_before", "allowed_after", "statements")


def grant_usage(access_log: DataFrame, staff: DataFrame, effective: DataFrame) -> DataFrame:
    """Each grant of each username with the statements that used it and the time of the last one."""
    used = _statement_counts(access_log, "logged_at").agg(F.count(F.lit(1)).alias("statements"), F.max("logged_at").alias("last_used"))
    users = staff.where("username IS NOT NULL").select(F.col("username").alias("principal")).distinct()
    return effective.join(users, "principal", "left_semi").join(
        used.select(F.col("username").alias("principal"), "table_name", F.col("action").alias("privilege"), "statements", "last_used"),
        ["principal", "table_name", "privilege"], "left").fillna(0, ["statements"])
