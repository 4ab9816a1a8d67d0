"""Security run: gaps, principals, grants, e-mail encryption, access decisions, audit log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import access, audit, catalog, crypto, ids
from tidewater.operators.etl import recode
from tidewater.operators.reports import metric_report, metric_rows
from tidewater.session import fresh_dir
from tidewater.sources.store import append_once, materialize, read_log, run_folder, store_and_reload
from tidewater.sources.tables import TABLES, read_table, table_path

RUN_CLOCK = "2026-01-01 00:00:00"
RUN_ACTOR = "tidewater"
PROTECTED = "patrons_protected"
THREE_ROLES = ("readonly_role", "staff_role", "manager_role")


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


# --- encryption ---------------------------------------------------------------------

def encrypted_patrons(patrons: DataFrame, key: bytes) -> DataFrame:
    return crypto.encrypt_column(patrons, "email", key, "email_encrypted")


def encrypt_emails(spark: SparkSession, dataset: str, key: bytes | None = None) -> DataFrame:
    """Patrons with an encrypted e-mail beside the plain one, stored and read back
    (customer_id, email, email_encrypted). A fresh key is drawn when none is given."""
    key = key or crypto.new_key()
    stored = store_and_reload(encrypted_patrons(_t(spark, dataset, "patrons"), key), fresh_dir(spark, PROTECTED))
    return stored.select("customer_id", "email", "email_encrypted")


def decrypt_emails(spark: SparkSession, dataset: str, key: bytes | None = None) -> DataFrame:
    """E-mails recovered from a stored encrypted copy with the key that made it."""
    key = key or crypto.new_key()
    stored = store_and_reload(encrypted_patrons(_t(spark, dataset, "patrons"), key), fresh_dir(spark, PROTECTED))
    return crypto.decrypt_column(stored, "email_encrypted", key, "email_plain").select("customer_id", "email_plain")


DECRYPT_EMAILS_SQL = "SELECT customer_id, email AS email_plain FROM patrons"


def sensitive_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Columns named like protected data in the twelve tables and the encrypted patrons copy."""
    key = crypto.new_key()
    target = fresh_dir(spark, PROTECTED)
    materialize(encrypted_patrons(_t(spark, dataset, "patrons"), key), target)
    paths = {n: table_path(dataset, n) for n in TABLES}
    paths[PROTECTED] = target
    return catalog.find_columns(catalog.column_catalog(spark, paths))


# --- principals and grants ------------------------------------------------------------

def list_principals(spark: SparkSession, dataset: str) -> DataFrame:
    """Logins and roles with their login flag, without system accounts."""
    return access.principals(_t(spark, dataset, "staff"))


LIST_PRINCIPALS_SQL = """
WITH p AS (
    SELECT username AS name, COALESCE(can_login, false) AS can_login FROM staff WHERE username IS NOT NULL
    UNION ALL SELECT db_role, false FROM staff WHERE db_role IS NOT NULL)
SELECT name, bool_or(can_login) AS can_login FROM p
WHERE name NOT LIKE 'pg_%' AND name <> 'postgres' GROUP BY name
"""


def _effective(spark: SparkSession, staff: DataFrame) -> DataFrame:
    return access.effective_grants(staff, access.expand_grants(access.grants_frame(spark)))


def effective_grants(spark: SparkSession, dataset: str) -> DataFrame:
    """Role grants and one level of membership as (principal, table, privilege), stored."""
    return store_and_reload(_effective(spark, _t(spark, dataset, "staff")), fresh_dir(spark, "effective_grants"))


def _grant_values() -> str:
    rows = []
    for role, table, priv in access.ROLE_GRANTS:
        tables = access.GRANT_TABLES if table == "*" else (table,)
        rows.extend(f"('{role}', '{t}', '{priv}')" for t in tables)
    return ", ".join(rows)


ROLE_GRANTS_SQL = f"SELECT * FROM (VALUES {_grant_values()}) AS g(grantee, table_name, privilege)"

EFFECTIVE_GRANTS_SQL = f"""
WITH g AS ({ROLE_GRANTS_SQL})
SELECT DISTINCT grantee AS principal, table_name, privilege FROM g
UNION
SELECT DISTINCT s.username, g.table_name, g.privilege FROM staff s JOIN g ON g.grantee = s.db_role
WHERE s.username IS NOT NULL
"""


def grant_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Grants of the three roles on customer, payment and rental."""
    return access.grant_report(_effective(spark, _t(spark, dataset, "staff")), THREE_ROLES)


GRANT_REPORT_SQL = f"""
SELECT principal AS grantee, table_name, privilege FROM ({EFFECTIVE_GRANTS_SQL}) e
WHERE principal IN ('readonly_role', 'staff_role', 'manager_role') AND table_name IN ('customer', 'payment', 'rental')
ORDER BY 1, 2, 3
"""


def _decisions(spark: SparkSession, dataset: str) -> DataFrame:
    return access.check_access(_t(spark, dataset, "access_log"), _effective(spark, _t(spark, dataset, "staff")))


def check_access(spark: SparkSession, dataset: str) -> DataFrame:
    """Allowed or denied for every logged statement, stored."""
    return store_and_reload(_decisions(spark, dataset), fresh_dir(spark, "access_decisions"))


CHECK_ACCESS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) event_id, username, lower(table_name) AS table_name,
                  upper(action) AS action FROM access_log),
     g AS ({EFFECTIVE_GRANTS_SQL})
SELECT e.event_id, e.username, e.table_name, e.action,
       EXISTS (SELECT 1 FROM g WHERE g.principal = e.username AND g.table_name = e.table_name
               AND g.privilege = e.action) AS allowed
FROM e
"""


# Grants to try out: (role, table or '*', privilege or '*'), and the role that each of today's roles would become.
PROPOSED_GRANTS = (("db_monitor", "*", "SELECT"), ("db_admin", "*", "*"))
PROPOSED_ROLES = {"readonly_role": "db_monitor", "staff_role": "db_monitor", "manager_role": "db_admin"}


def grant_change_preview(spark: SparkSession, dataset: str, grants: Sequence[tuple[str, str, str]] = PROPOSED_GRANTS,
                         roles: Mapping[str, str] = PROPOSED_ROLES) -> DataFrame:
    """Logged statements that would be allowed or denied otherwise under new grants, which are stored."""
    staff = _t(spark, dataset, "staff")
    members = staff.withColumn("db_role", recode("db_role", roles))
    proposed = store_and_reload(access.effective_grants(members, access.expand_grants(access.grants_frame(spark, grants))),
                                fresh_dir(spark, "proposed_grants"))
    return access.changed_decisions(_t(spark, dataset, "access_log"), _effective(spark, staff), proposed)


GRANT_CHANGE_PREVIEW_SQL = f"""
WITH c AS ({CHECK_ACCESS_SQL}),
r AS (SELECT username, bool_or(db_role = 'manager_role') AS admin, bool_or(db_role IN ('readonly_role', 'staff_role')) AS monitor
      FROM staff GROUP BY username),
d AS (SELECT c.username, table_name, action, allowed AS allowed_before, COALESCE(
             table_name IN {access.GRANT_TABLES} AND (monitor AND action = 'SELECT' OR admin AND action IN {access.PRIVILEGES}), false) AS allowed_after
      FROM c LEFT JOIN r ON r.username = c.username)
SELECT *, COUNT(*) AS statements FROM d WHERE allowed_before <> allowed_after GROUP BY ALL
"""


def grant_usage(spark: SparkSession, dataset: str) -> DataFrame:
    """How often and when last each user's grants were used."""
    staff = _t(spark, dataset, "staff")
    return access.grant_usage(_t(spark, dataset, "access_log"), staff, _effective(spark, staff))


GRANT_USAGE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM access_log)
SELECT g.principal, g.table_name, g.privilege, COUNT(e.event_id) AS statements, MAX(e.logged_at) AS last_used
FROM ({EFFECTIVE_GRANTS_SQL}) g LEFT JOIN e
  ON e.username = g.principal AND lower(e.table_name) = g.table_name AND upper(e.action) = g.privilege
WHERE g.principal IN (SELECT username FROM staff) GROUP BY 1, 2, 3
"""


def denied_access_by_user(spark: SparkSession, dataset: str) -> DataFrame:
    """Events, denied events and tables touched without a grant, per user."""
    return access.denied_by_user(_decisions(spark, dataset))


DENIED_ACCESS_BY_USER_SQL = f"""
SELECT username, COUNT(*) AS events, COUNT(*) FILTER (WHERE NOT allowed) AS denied,
       COUNT(DISTINCT CASE WHEN NOT allowed THEN table_name END) AS denied_tables
FROM ({CHECK_ACCESS_SQL}) c GROUP BY username
"""


# --- audit ----------------------------------------------------------------------------------

def _with_ids(log: DataFrame, key: str, start: int = 0) -> DataFrame:
    return ids.assign_ids(log, [key], start)


def new_patrons(patrons: DataFrame, feed: DataFrame) -> DataFrame:
    """The first version in ``feed`` of each patron that ``patrons`` lacks, unless it is deleted."""
    given = ("store_id", "first_name", "last_name", "email", "active")
    first = feed.groupBy("customer_id").agg(F.min_by(F.struct("deleted", *given), "seq").alias("v"))
    return first.where(~F.col("v.deleted")).join(patrons, "customer_id", "left_anti").select(
        "customer_id", *(f"v.{c}" for c in given))


def audited_insert(spark: SparkSession, dataset: str, clock: str = RUN_CLOCK, actor: str = "auditor") -> DataFrame:
    """Insert the patrons that only the change feed knows, logging every inserted row.

    Columns that the feed lacks take their defaults: activebool true, create_date and
    last_update from ``clock`` (UTC). The table is written as a new copy."""
    patrons = _t(spark, dataset, "patrons")
    wall = F.lit(clock).cast("timestamp_ntz")
    defaults = {"activebool": F.lit(True), "create_date": wall.cast("date"), "last_update": wall}
    combined, log = audit.audited_insert(patrons, new_patrons(patrons, _t(spark, dataset, "patron_changes")), "patrons",
                                         actor, F.lit(f"{clock}+00:00"), "customer_id", defaults)
    out = fresh_dir(spark, "audited_insert")
    materialize(combined, f"{out}/patrons")
    append_once(_with_ids(log, "customer_id"), f"{out}/audit_log", "insert")
    return read_log(spark, f"{out}/audit_log").select(
        "id", "table_name", "operation", "actor", "customer_id", "old_value", "new_value", "changed_at")


def audited_update(spark: SparkSession, dataset: str, clock: str = RUN_CLOCK, actor: str = RUN_ACTOR) -> DataFrame:
    """Set active = 0 for patrons whose activebool is false, logging every matched row.

    The updated table and the log come from the same stored input with one clock; the
    table is written as a new copy and the log rows are appended to a new log."""
    patrons = _t(spark, dataset, "patrons")
    updated, log = audit.audited_update(patrons, F.col("activebool") == F.lit(False), {"active": F.lit(0)},
                                        "patrons", actor, clock, "customer_id")
    out = fresh_dir(spark, "audited_update")
    materialize(updated, f"{out}/patrons")
    append_once(_with_ids(log, "customer_id"), f"{out}/audit_log", "update")
    return read_log(spark, f"{out}/audit_log").select(
        "id", "table_name", "operation", "actor", "customer_id", "old_value", "new_value", "changed_at")


def audited_delete(spark: SparkSession, dataset: str, clock: str = RUN_CLOCK, actor: str = RUN_ACTOR) -> DataFrame:
    """Delete patrons whose activebool is false, logging each removed row's old image."""
    patrons = _t(spark, dataset, "patrons")
    kept, log = audit.audited_delete(patrons, F.col("activebool") == F.lit(False), "patrons", actor, clock,
                                     "customer_id")
    out = fresh_dir(spark, "audited_delete")
    materialize(kept, f"{out}/patrons")
    append_once(_with_ids(log, "customer_id"), f"{out}/audit_log", "delete")
    return read_log(spark, f"{out}/audit_log").select(
        "id", "table_name", "operation", "actor", "customer_id", "old_value", "new_value", "changed_at")


def _feed_log(spark: SparkSession, dataset: str) -> DataFrame:
    return audit.audit_feed(_t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"))


def audit_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Audit rows derived from the patron change feed, appended to a new log."""
    out = fresh_dir(spark, "audit_log")
    append_once(_feed_log(spark, dataset), out, "feed")
    return read_log(spark, out).select(*audit.LOG_COLUMNS)


_IMAGE = "json_object('customer_id', customer_id, 'store_id', store_id, 'first_name', first_name, " \
         "'last_name', last_name, 'email', email, 'active', active)"

AUDIT_FEED_SQL = f"""
WITH v AS (SELECT DISTINCT ON (change_id) * FROM patron_changes),
h AS (
    SELECT customer_id, NULL::BIGINT AS change_id, 0 AS src, NULL::BIGINT AS seq, false AS deleted,
           NULL AS actor, NULL::TIMESTAMPTZ AS changed_at, {_IMAGE} AS img FROM patrons
    UNION ALL
    SELECT customer_id, change_id, 1, seq, deleted, actor, changed_at, {_IMAGE} FROM v),
p AS (
    SELECT *, lag(img) OVER w AS prev_img, lag(deleted) OVER w AS prev_deleted,
           lag(src) OVER w AS prev_src FROM h
    WINDOW w AS (PARTITION BY customer_id ORDER BY src, seq))
SELECT change_id AS id, 'patrons' AS table_name,
       CASE WHEN NOT deleted AND prev_src IS NOT NULL AND NOT prev_deleted THEN 'UPDATE'
            WHEN NOT deleted THEN 'INSERT' ELSE 'DELETE' END AS operation,
       actor,
       CASE WHEN prev_src IS NOT NULL AND NOT prev_deleted THEN prev_img END::VARCHAR AS old_value,
       CASE WHEN NOT deleted THEN img END::VARCHAR AS new_value,
       changed_at
FROM p WHERE src = 1 AND NOT (deleted AND (prev_src IS NULL OR prev_deleted))
"""


def audit_trail(spark: SparkSession, dataset: str) -> DataFrame:
    """Audit entries without images, newest first."""
    return audit.audit_trail(_feed_log(spark, dataset))


AUDIT_TRAIL_SQL = f"""
SELECT id, table_name, operation, actor, changed_at FROM ({AUDIT_FEED_SQL}) a ORDER BY changed_at DESC, id DESC
"""


def audit_activity_by_actor(spark: SparkSession, dataset: str) -> DataFrame:
    """Audit rows and distinct patrons touched per actor and operation."""
    return audit.activity_by_actor(_feed_log(spark, dataset))


AUDIT_ACTIVITY_BY_ACTOR_SQL = f"""
SELECT actor, operation, COUNT(*) AS entries,
       COUNT(DISTINCT CAST(json_extract(COALESCE(new_value, old_value), '$.customer_id') AS BIGINT)) AS patrons
FROM ({AUDIT_FEED_SQL}) a GROUP BY actor, operation
"""


def security_report_of(staff: DataFrame, protected: DataFrame, log: DataFrame) -> DataFrame:
    return metric_report([
        metric_rows(staff, [("Role count", F.count_distinct(F.when(F.col("db_role").like("%_role"), F.col("db_role"))))]),
        metric_rows(protected, [("Encrypted patron rows", F.count("email_encrypted"))], order_base=1),
        metric_rows(log, [
            ("Audit log rows", F.count(F.lit(1))),
            ("Audited table operations", F.count_distinct("table_name", "operation")),
        ], order_base=2),
    ])


def security_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Roles, encrypted patron rows, audit rows and audited table operations."""
    protected = encrypted_patrons(_t(spark, dataset, "patrons"), crypto.new_key())
    return security_report_of(_t(spark, dataset, "staff"), protected, _feed_log(spark, dataset))


SECURITY_REPORT_SQL = f"""
SELECT 'Role count' AS label, CAST(COUNT(DISTINCT db_role) FILTER (WHERE db_role LIKE '%_role') AS VARCHAR) AS value FROM staff
UNION ALL SELECT 'Encrypted patron rows', CAST(COUNT(email) AS VARCHAR) FROM patrons
UNION ALL SELECT 'Audit log rows', CAST(COUNT(*) AS VARCHAR) FROM ({AUDIT_FEED_SQL}) a
UNION ALL SELECT 'Audited table operations', CAST(COUNT(DISTINCT (table_name, operation)) AS VARCHAR) FROM ({AUDIT_FEED_SQL}) b
"""


def run_security_job(spark: SparkSession, dataset: str, out: str, key: bytes, run_id: str | None = None) -> DataFrame:
    """The whole security run on ``dataset``, writing under ``out``; returns its report.

    Searches column names for encrypt/hash/secret before encrypting, lists principals,
    stores effective grants and the grant report, writes patrons with an encrypted
    e-mail, checks that every stored ciphertext decrypts to its e-mail, stores per-event
    access decisions, and stores the audit log from the change feed.
    The key is only ever an argument: it is redacted from plans and never stored.
    Each run writes to its own folder; a stopped run continues under its ``run_id`` and
    with the same key (the round-trip check fails loudly otherwise)."""
    out = run_folder(out, run_id)
    staff, patrons = _t(spark, dataset, "staff"), _t(spark, dataset, "patrons")
    paths = {n: table_path(dataset, n) for n in TABLES}
    materialize(catalog.find_columns(catalog.column_catalog(spark, paths)), f"{out}/sensitive_columns")
    materialize(access.principals(staff), f"{out}/principals")
    effective = store_and_reload(_effective(spark, staff), f"{out}/effective_grants")
    materialize(access.grant_report(effective, THREE_ROLES), f"{out}/grant_report")
    protected = store_and_reload(encrypted_patrons(patrons, key), f"{out}/{PROTECTED}")
    checked = crypto.decrypt_column(protected, "email_encrypted", key, "_plain")
    bad = checked.filter(~F.col("_plain").eqNullSafe(F.col("email"))).count()
    if bad:
        raise AssertionError(f"{bad} stored ciphertexts do not decrypt to their e-mail")
    materialize(access.check_access(_t(spark, dataset, "access_log"), effective), f"{out}/access_decisions")
    append_once(_feed_log(spark, dataset), f"{out}/audit_log", "feed")
    log = read_log(spark, f"{out}/audit_log")
    materialize(audit.audit_trail(log), f"{out}/audit_trail")
    return security_report_of(staff, protected, log)


def security_audit_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The whole security run into a new output folder with a fresh key."""
    return run_security_job(spark, dataset, fresh_dir(spark, "security_run"), crypto.new_key())


SECURITY_AUDIT_JOB_SQL = SECURITY_REPORT_SQL


def replay_mismatches(snapshot: DataFrame, feed: DataFrame, log: DataFrame) -> DataFrame:
    """Keys whose image after replaying ``log`` over ``snapshot`` differs from the image
    the feed merge gives (customer_id, replayed_image, merged_image); empty when the log
    is complete. Log rows are ordered by their version's seq, taken from the feed."""
    from tidewater.operators.backup import merge_latest

    seqs = feed.select(F.col("change_id").alias("id"), "seq").dropDuplicates()
    last = log.join(seqs, "id", "inner").groupBy("customer_id").agg(
        F.max_by(F.struct("operation", "new_value"), F.col("seq")).alias("_last"))
    snap = snapshot.select("customer_id", audit.row_image(audit.PATRON_IMAGE).alias("_snap"))
    replayed = snap.join(last, "customer_id", "full").select(
        "customer_id",
        F.when(F.col("_last").isNull(), F.col("_snap"))
        .when(F.col("_last.operation") == "DELETE", F.lit(None))
        .otherwise(F.col("_last.new_value")).alias("replayed_image"))
    merged = merge_latest(snapshot, feed).select(
        "customer_id", audit.row_image(audit.PATRON_IMAGE).alias("merged_image"))
    both = replayed.join(merged, "customer_id", "full")
    return both.filter(~F.col("replayed_image").eqNullSafe(F.col("merged_image")))


def audit_replay_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Patrons whose replayed audit log disagrees with the merged change feed (none expected)."""
    snapshot, feed = _t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes")
    return replay_mismatches(snapshot, feed, _feed_log(spark, dataset))


AUDIT_REPLAY_CHECK_SQL = """
SELECT CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS replayed_image,
       CAST(NULL AS VARCHAR) AS merged_image WHERE false
"""


def denied_by_role(decisions: DataFrame, staff: DataFrame) -> DataFrame:
    """Denied statements per database role (NULL for users without one, 'unknown user'
    rows for users absent from staff), table and action, with the users involved."""
    roles = staff.filter(F.col("username").isNotNull()).groupBy("username").agg(
        F.min("db_role").alias("db_role"), F.lit(True).alias("_known"))
    denied = decisions.filter(~F.col("allowed")).join(roles, "username", "left")
    return denied.groupBy(
        F.when(F.col("_known").isNull(), F.lit("unknown user")).otherwise(F.col("db_role")).alias("db_role"),
        "table_name", "action").agg(
        F.count(F.lit(1)).alias("denied_events"), F.count_distinct("username").alias("users"))


def grant_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Logged actions the effective grants deny, per role, table and action."""
    return denied_by_role(_decisions(spark, dataset), _t(spark, dataset, "staff"))


GRANT_DRIFT_SQL = f"""
WITH d AS ({CHECK_ACCESS_SQL}),
r AS (SELECT username, min(db_role) AS db_role FROM staff WHERE username IS NOT NULL GROUP BY username)
SELECT CASE WHEN r.username IS NULL THEN 'unknown user' ELSE r.db_role END AS db_role, d.table_name, d.action,
       COUNT(*) AS denied_events, COUNT(DISTINCT d.username) AS users
FROM d LEFT JOIN r ON r.username = d.username WHERE NOT d.allowed GROUP BY 1, 2, 3
"""


def run_erasure_job(spark: SparkSession, dataset: str, out: str, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Erase names and e-mails of deleted patrons; returns the audit log and the run's folder.

    That folder is a data set of its own with the erased patrons and patron_changes tables; every
    row stays, so counts and history do too. The run fails if a written row of an erased patron
    still holds a name or an e-mail."""
    folder = run_folder(out, run_id)
    erased = store_and_reload(audit.deleted_keys(_t(spark, dataset, "patron_changes")), f"{folder}/erased_patrons")
    for name in ("patrons", "patron_changes"):
        written = store_and_reload(audit.erase_values(_t(spark, dataset, name), erased), table_path(folder, name))
        left = written.where(F.coalesce(*audit.PERSONAL).isNotNull()).join(erased, "customer_id", "left_semi")
        if not left.isEmpty():
            raise AssertionError(f"{name} still holds values of erased patrons")
    log = store_and_reload(audit.erase_images(_feed_log(spark, dataset), erased), f"{folder}/audit_log")
    values = [F.get_json_object(image, f"$.{c}") for image in ("old_value", "new_value") for c in audit.PERSONAL]
    if not log.where(F.coalesce(*values).isNotNull()).join(erased, "customer_id", "left_semi").isEmpty():
        raise AssertionError("the audit log still holds values of erased patrons")
    return log.select(*audit.LOG_COLUMNS), folder


def patron_erasure_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The audit log without names and e-mails of deleted patrons, erased in a new folder."""
    return run_erasure_job(spark, dataset, fresh_dir(spark, "erasure"))[0]
