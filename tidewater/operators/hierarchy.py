"""Management chains by pointer jumping.

Every row points at its manager; each round replaces the pointer by the pointer's
pointer and adds up the steps, so a chain of depth d is resolved in about log2(d)
rounds of one equi-join each, whatever the shape of the tree. Rows still unresolved
once a round resolves nothing new lie on or lead into a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def reporting_chain(staff: DataFrame, key: str = "staff_id", parent: str = "reports_to",
                    checkpoint_every: int = 4) -> DataFrame:
    """Per row: ``top_id`` (the first row up the chain whose parent is NULL or names no
    row) and ``depth`` (steps taken, 0 for a top). Both are NULL when the chain cycles."""
    nodes = staff.select(F.col(key).alias("node"), F.col(parent).alias("parent"))
    known = nodes.select(F.col("node").alias("p_node")).distinct()
    # A parent that names no row makes its child a top.
    linked = nodes.join(known, F.col("parent") == F.col("p_node"), "left").select(
        "node", F.when(F.col("p_node").isNotNull(), F.col("parent")).alias("parent")
    )
    state = linked.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    checkpoint_root(staff.sparkSession)
    state = state.checkpoint(eager=True)
    pending = state.filter(~F.col("done")).count()
    rounds = 0
    while pending:
        # Only unresolved rows move; resolved rows pass through untouched, so rows that
        # already point at a busy top never enter the join again.
        hop = state.select(F.col("node").alias("h_node"), F.col("ptr").alias("h_ptr"),
                           F.col("dist").alias("h_dist"), F.col("done").alias("h_done"))
        moved = state.filter(~F.col("done")).join(hop, F.col("ptr") == F.col("h_node"), "inner").select(
            "node", F.col("h_ptr").alias("ptr"), (F.col("dist") + F.col("h_dist")).alias("dist"),
            F.col("h_done").alias("done"),
        )
        nxt = state.filter(F.col("done")).unionByName(moved)
        rounds += 1
        nxt = nxt.checkpoint(eager=True) if rounds % checkpoint_every == 0 else nxt.cache()
        left = nxt.filter(~F.col("done")).count()
        state.unpersist()
        state = nxt
        if left == pending:
            break
        pending = left
    return state.select(
        F.col("node").cast("int").alias(key),
        F.when(F.col("done"), F.col("ptr")).cast("int").alias("top_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
