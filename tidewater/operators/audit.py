"""Row audit logs: what a row trigger would have logged, rebuilt as DataFrame jobs.

* :func:`audited_update` and :func:`audited_delete` apply a change to a table and log
  every affected row from the same input, with one clock.
* :func:`audit_feed` derives the log from a feed of row versions: per key, each version
  is compared with its predecessor (the snapshot row, then earlier versions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import row_image

LOG_COLUMNS = ("id", "table_name", "operation", "actor", "old_value", "new_value", "changed_at")
# Columns that make up a patron image in the audit log.
PATRON_IMAGE = ("customer_id", "store_id", "first_name", "last_name", "email", "active")


def _matched(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _stamp(clock) -> Column:
    """The log time: a given clock (text, datetime or Column), or the query's start time."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp") if not isinstance(clock, Column) else clock.cast("timestamp")


def _actor(actor) -> Column:
    """The acting user: a given name, or the session's current user."""
    return F.current_user() if actor is None else F.lit(actor)


def audited_insert(df: DataFrame, rows: DataFrame, table: str, actor: str, clock, key: str,
                   defaults: Mapping[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` (by column name, omitted columns take ``defaults`` or NULL).

    Returns (table with the rows, log) with one INSERT row per inserted row carrying its
    new image; the log's ``id`` is left for the caller to assign."""
    from tidewater.operators.changes import insert_rows

    combined = insert_rows(df, rows, defaults)
    shaped = insert_rows(df.limit(0), rows, defaults)
    log = shaped.select(
        F.lit(table).alias("table_name"), F.lit("INSERT").alias("operation"), _actor(actor).alias("actor"),
        F.col(key), F.lit(None).cast("string").alias("old_value"), row_image(df.columns).alias("new_value"),
        _stamp(clock).alias("changed_at"),
    )
    return combined, log


def audited_update(df: DataFrame, condition: Column, assignments: Mapping[str, Column], table: str,
                   actor: str, clock, key: str) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` to rows where ``condition`` is true (NULL leaves a row alone).

    Returns (updated table, log). The log has one UPDATE row per matched row, even when
    nothing changes, with the full old and new images; right-hand sides see old values.
    The log's ``id`` is left for the caller to assign."""
    m = _matched(condition)
    new_cols = {c: F.when(m, expr).otherwise(F.col(c)) for c, expr in assignments.items()}
    updated = df.withColumns(new_cols)
    matched = df.filter(m)
    log = matched.select(
        F.lit(table).alias("table_name"), F.lit("UPDATE").alias("operation"), _actor(actor).alias("actor"),
        F.col(key), row_image(df.columns).alias("old_value"),
        row_image([assignments[c].alias(c) if c in assignments else F.col(c) for c in df.columns])
        .alias("new_value"),
        _stamp(clock).alias("changed_at"),
    )
    return updated, log


def audited_delete(df: DataFrame, condition: Column, table: str, actor: str, clock, key: str) -> tuple[DataFrame, DataFrame]:
    """Remove rows where ``condition`` is true (NULL keeps the row). Returns (remaining
    table, log) with one DELETE row per removed row carrying its old image."""
    m = _matched(condition)
    kept = df.filter(~m)
    log = df.filter(m).select(
        F.lit(table).alias("table_name"), F.lit("DELETE").alias("operation"), _actor(actor).alias("actor"),
        F.col(key), row_image(df.columns).alias("old_value"), F.lit(None).cast("string").alias("new_value"),
        _stamp(clock).alias("changed_at"),
    )
    return kept, log


def previous_in_order(df: DataFrame, key: str, order: str, value: Column, output: str = "prev",
                      span: int = 1 << 16, initial: DataFrame | None = None) -> DataFrame:
    """Adds ``output``: ``value`` of the previous row of the same ``key`` in ``order``,
    where ``order`` is a distinct integer per key. The first row of a key gets the
    key's value in ``initial`` (columns ``key`` and ``output``), or NULL.

    A key's rows are split into runs of ``span`` consecutive order values, each run its
    own window partition, so a key holding a large share of all rows is spread over many
    tasks. The first row of a run takes the last value of the nearest earlier run (or
    the initial value) from a small per-run summary, joined on the same partitioning."""
    run = F.expr(f"`{order}` div {int(span)}")  # integer division: monotone in the order value
    tagged = df.withColumn("_run", run).withColumn("_v", value)
    w = Window.partitionBy(key, "_run").orderBy(order)
    inner = tagged.withColumn("_p", F.lag("_v").over(w))
    last = tagged.groupBy(key, "_run").agg(F.max_by("_v", F.col(order)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_run"))).select(
        key, "_run", "_carry")
    if initial is not None:
        # Only the first run of a key has no earlier run; it starts from the initial value.
        carry = carry.join(initial.select(key, F.col(output).alias("_init")), key, "left").select(
            key, "_run", F.coalesce(F.col("_carry"), F.col("_init")).alias("_carry"))
    out = inner.join(carry, [key, "_run"], "left")
    return out.withColumn(output, F.coalesce(F.col("_p"), F.col("_carry"))).drop("_run", "_v", "_p", "_carry")


def audit_feed(snapshot: DataFrame, feed: DataFrame, table: str = "patrons", key: str = "customer_id",
               seq: str = "seq", deleted: str = "deleted", image: Sequence[str] = PATRON_IMAGE) -> DataFrame:
    """Audit rows from a feed of row versions over a snapshot.

    Copies (same change_id) count once. Per key the history is the snapshot row (live,
    if present), then the versions in ``seq`` order. A version that is not a tombstone is
    an UPDATE when its predecessor is live, else an INSERT; a tombstone on a live
    predecessor is a DELETE; a tombstone without one logs nothing. Returns the log
    columns plus the key."""
    # Copies are identical rows, so de-duplicating the projected rows (a hash aggregate)
    # keeps one row per change_id.
    versions = feed.select(
        "change_id", key, seq, deleted, "actor", "changed_at", row_image(image).alias("_img")).dropDuplicates()
    prev_value = F.struct(F.col(deleted).alias("deleted"), F.col("_img").alias("img"))
    # The first version of a key compares with the snapshot row, a live image.
    snap = snapshot.select(key, F.struct(F.lit(False).alias("deleted"), row_image(image).alias("img")).alias("_prev"))
    history = previous_in_order(versions, key, seq, prev_value, "_prev", initial=snap)
    live = F.col("_prev").isNotNull() & ~F.col("_prev.deleted")
    op = (F.when(~F.col(deleted) & live, "UPDATE")
          .when(~F.col(deleted), "INSERT")
          .when(live, "DELETE"))
    logged = history.withColumn("operation", op).filter(F.col("operation").isNotNull())
    return logged.select(
        F.col("change_id").alias("id"), F.lit(table).alias("table_name"), "operation", "actor",
        F.when(live, F.col("_prev.img")).alias("old_value"),
        F.when(~F.col(deleted), F.col("_img")).alias("new_value"),
        "changed_at", key,
    )


def audit_trail(log: DataFrame) -> DataFrame:
    """Log entries without images, newest first (ties by id, highest first)."""
    return log.select("id", "table_name", "operation", "actor", "changed_at").orderBy(
        F.col("changed_at").desc(), F.col("id").desc())


def activity_by_actor(log: DataFrame, key: str = "customer_id") -> DataFrame:
    """Log rows and distinct keys touched per (actor, operation)."""
    return log.groupBy("actor", "operation").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(key).alias("patrons"))


# --- erasure ----------------------------------------------------------------------------------

PERSONAL = ("first_name", "last_name", "email")
IMAGE_TYPES = "customer_id long, store_id int, first_name string, last_name string, email string, active int"


def deleted_keys(feed: DataFrame, key: str = "customer_id", seq: str = "seq", deleted: str = "deleted") -> DataFrame:
    """Keys whose newest version in the feed is a tombstone."""
    return feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(deleted, seq).alias("_gone")).where("_gone").select(key)


def erase_values(df: DataFrame, keys: DataFrame, key: str = "customer_id", columns: Sequence[str] = PERSONAL) -> DataFrame:
    """``df`` with ``columns`` NULL in the rows of ``keys``; all rows and other values stay."""
    marked = df.join(keys.select(key, F.lit(True).alias("_gone")), key, "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def erase_images(log: DataFrame, keys: DataFrame, key: str = "customer_id", columns: Sequence[str] = PERSONAL,
                 image: str = IMAGE_TYPES) -> DataFrame:
    """An audit log (with its ``key``) whose images of ``keys`` have JSON null for ``columns``."""
    marked = log.join(keys.select(key, F.lit(True).alias("_gone")), key, "left")

    def blanked(c: str) -> Column:
        names = [f.split()[0] for f in image.split(", ")]
        fields = F.from_json(c, image)
        kept = [F.when(F.lit(n not in columns), fields[n]).alias(n) for n in names]
        return F.when(F.col("_gone") & F.col(c).isNotNull(), row_image(kept)).otherwise(F.col(c)).alias(c)

    return marked.select(*[blanked(c) if c in ("old_value", "new_value") else F.col(c) for c in log.columns])
