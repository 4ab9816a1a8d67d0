"""The tree of all beginnings that conversations have in common.

Turns stand in columns by their position, and one SQL ROLLUP over these columns counts all beginnings at once.
Longer conversations go on in further blocks of columns, keyed by the node that they reached in the block
before. From where a conversation is alone, the rest of it needs no counting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored

#: Turns in a block of columns.
BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]


def _turn(role: str, text: str) -> Column:
    """A turn as half a SHA-256 hash, which tells different ones apart, and the number of its words."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat_ws(":", F.char_length(role).cast("string"), role, text)
    return F.struct(F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, 16).alias("hash"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))


def _rolled_up(rows: DataFrame, values: str) -> DataFrame:
    """``values`` for each ``prior`` and each beginning of its rows' turns: the beginning is in ``path``."""
    turns = ", ".join(TURNS)
    found = rows.sparkSession.sql(
        f"SELECT prior, {turns}, {BLOCK} - bit_count(grouping_id()) AS step, {values} FROM {{rows}} GROUP BY prior, ROLLUP({turns})", rows=rows)
    # Rows that end earlier have nulls in their further columns, which are no beginnings.
    return found.withColumn("path", F.array_compact(F.array(*TURNS))).where(F.size("path") == F.col("step"))


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", position_col: str = "position", role_col: str = "role",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the conversations in ``turns``, whose positions count from 1 without gaps.

    A node is a different sequence of first turns, named by its smallest conversation and its depth; the root
    has depth 0. ``nodes`` has conv_id, depth, parent_conv_id (null for the root), n_convs (conversations that
    begin so), n_children, n_leaves (nodes without children from here on down) and saved_tokens (words that needn't
    be read again from here on down if each node's last turn is read once). ``ends`` has (conv, conv_id, depth):
    the node where each conversation ends.

    A null role or text counts as empty. A row without a position stands for a conversation that may have no
    turns. Rows without a conversation are left out; an empty table gives no nodes."""
    at = F.coalesce(F.col(position_col).cast("long"), F.lit(1)) - 1
    turn = F.when(F.col(position_col).isNotNull(), _turn(role_col, text_col))
    cells = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), at.alias("at"), turn.alias("turn"))
    held = [F.max(F.when(F.col("at") % BLOCK == i, F.col("turn"))).alias(t) for i, t in enumerate(TURNS)]
    path = F.array_compact(F.array(*TURNS))
    wide = stored(cells.groupBy("conv", F.floor(F.col("at") / BLOCK).alias("block")).agg(*held).withColumn("path", path), "turn-columns")
    lengths = wide.groupBy("conv").agg(F.sum(F.size("path")).alias("length"))
    rows = wide.where("block = 0").join(lengths, "conv").withColumn("prior", F.lit(None).cast(wide.schema["conv"].dataType))

    blocks, ends, chains = [], [], []
    while True:
        above = len(blocks) * BLOCK
        nodes = stored(_rolled_up(rows, "MIN(conv) AS conv_id, COUNT(*) AS n_convs").where((F.lit(above) == 0) | (F.col("step") > 0)), "trie-nodes")
        # Each conversation with the deepest node that it reaches in this block.
        same = F.col("r.prior").eqNullSafe(F.col("n.prior")) & (F.col("r.path") == F.col("n.path"))
        reached = stored(rows.alias("r").join(nodes.alias("n"), same).select(
            "conv", "length", "conv_id", "n_convs", (F.col("step") + above).cast("long").alias("depth")), "trie-members")
        parents = nodes.select(F.col("prior").alias("_prior"), F.col("path").alias("_path"), F.col("conv_id").alias("_parent"))
        of_parent = F.col("prior").eqNullSafe(F.col("_prior")) & (F.slice("path", 1, F.greatest(F.col("step") - 1, F.lit(0))) == F.col("_path"))
        blocks.append(nodes.join(parents, of_parent & (F.col("step") > 0), "left").select(
            *nodes.columns, F.coalesce("_parent", "prior").alias("parent_conv_id"), (F.col("step") + above).cast("long").alias("depth")))
        more = F.col("length") > F.col("depth")
        ends.append(reached.where(~more).select("conv", "conv_id", "depth"))
        chains.append(reached.where(more & (F.col("n_convs") == 1)).select("conv", "depth", "length"))
        shared = reached.where(more & (F.col("n_convs") > 1)).select("conv", "length", F.col("conv_id").alias("prior"))
        if shared.isEmpty():
            break
        rows = wide.where(F.col("block") == len(blocks)).join(shared, "conv")
    chains = reduce(DataFrame.union, chains)
    ends.append(chains.select("conv", F.col("conv").alias("conv_id"), F.col("length").alias("depth")))
    return _with_sums(blocks, chains), reduce(DataFrame.unionByName, ends)


def _with_sums(blocks: list[DataFrame], chains: DataFrame) -> DataFrame:
    """All nodes with their children, and with the sums over what is below them, from the deepest block up.

    ``chains`` are conversations that go on alone below ``depth`` until ``length``."""
    links = [b.select("parent_conv_id", "depth") for b in blocks] + [chains.select("conv", F.col("depth") + 1)]
    children = reduce(DataFrame.union, links).where("parent_conv_id IS NOT NULL").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    alone = chains.select("conv", F.explode(F.sequence(F.col("depth") + 1, F.col("length"))).alias("depth"), "length")
    last = (F.col("depth") == F.col("length")).cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    found = [alone.select(F.col("conv").alias("conv_id"), "depth", F.col("conv").alias("parent_conv_id"), one.alias("n_convs"),
                          (1 - last).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"))]
    below = chains.select(F.col("conv").alias("conv_id"), "depth", one.alias("more_leaves"), none.alias("more_saved"))
    for at in reversed(range(len(blocks))):
        words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], F.lit(0))
        own = blocks[at].join(children, ["conv_id", "depth"], "left").join(below, ["conv_id", "depth"], "left").select(
            "prior", *TURNS, F.struct("depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children")).alias("node"),
            (F.col("n_children").isNull().cast("long") + F.coalesce("more_leaves", none)).alias("leaves"),
            ((F.col("n_convs") - 1) * words + F.coalesce("more_saved", none)).alias("saved"))
        # The node itself is the highest of those from it on down.
        sums = stored(_rolled_up(own, "MIN(node) AS node, SUM(leaves) AS n_leaves, SUM(saved) AS saved_tokens"), "trie-sums")
        found.append(sums.where((F.lit(at) == 0) | (F.col("step") > 0)).select(
            "node.conv_id", "node.depth", "node.parent_conv_id", "node.n_convs", "node.n_children", "n_leaves", "saved_tokens"))
        up = sums.where("step = 0 AND prior IS NOT NULL").select(
            F.col("prior").alias("conv_id"), F.lit(at * BLOCK).cast("long").alias("depth"), F.col("n_leaves").alias("more_leaves"),
            F.col("saved_tokens").alias("more_saved"))
        below = below.where(F.col("depth") < at * BLOCK + 1).unionByName(up)
    return reduce(DataFrame.unionByName, found)
