"""Matching rows of two sources by misspelt names, without a common key.

Names are cut into pairs of letters, and MinHash signatures of these bring rows with similar names
into common blocks. Only rows that share a block are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a row, and hashes that two rows must have in common to share one. Names of which
#: 75 % of the letter pairs agree share a block with a chance of 99.8 %.
BLOCKS, HASHES = 12, 3


def _least_hash(pairs: str, seed: int) -> Column:
    return F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, F.lit(seed))))


def _in_blocks(rows: DataFrame, names: Sequence[str], exact: str, side: str) -> DataFrame:
    """``rows`` as structs in ``side``, each once for every ``block`` it belongs to; ``exact`` is part of the block."""
    text = F.concat_ws("\0", *(F.concat(F.lit("\0"), F.coalesce(n, F.lit(""))) for n in names))
    least = [_least_hash("_pairs", seed) for seed in range(BLOCKS * HASHES)]
    blocks = F.array(*(F.xxhash64(F.lit(b), F.coalesce(exact, F.lit("\0")), *least[b * HASHES:(b + 1) * HASHES]) for b in range(BLOCKS)))
    cut = rows.select(F.struct(*rows.columns).alias(side), exact, text.alias("_text")).withColumn("_pairs", F.transform(
        F.sequence(F.lit(1), F.char_length("_text")), lambda i: F.xxhash64(F.substr("_text", i, F.lit(2)))))
    return cut.select(side, F.explode(blocks).alias("block"))


def match_rows(ours: DataFrame, theirs: DataFrame, our_id: str, their_id: str, names: Sequence[str], exact: str,
               most_edits: int = 1) -> DataFrame:
    """(their_id, our_id) for each row of ``theirs``; our_id is NULL where nothing matches.

    A match has the same value in ``exact`` (NULL equals NULL), and each of ``names`` at most ``most_edits``
    letters added, left out or replaced. The one with the fewest edits counts, then the smallest id. Rows that
    are equal in these columns are compared once, so many copies of a row make no more pairs."""
    columns = [*names, exact]
    known = ours.groupBy(*columns).agg(F.min(our_id).alias("found"))
    asked = theirs.select(*columns).distinct()
    # Spark doesn't foresee how many rows the blocks make, and would send all of them through the driver.
    pairs = _in_blocks(asked, names, exact, "b").hint("merge").join(_in_blocks(known, names, exact, "a"), "block").where(
        F.col(f"a.{exact}").eqNullSafe(F.col(f"b.{exact}"))).select("a", "b").distinct()
    edits = [F.levenshtein(F.coalesce(f"a.{n}", F.lit("")), F.coalesce(f"b.{n}", F.lit("")), most_edits) for n in names]
    near = pairs.withColumn("edits", F.array(*edits)).where(F.forall("edits", lambda e: e >= 0))
    total = F.aggregate("edits", F.lit(0), lambda s, e: s + e)
    best = near.groupBy("b").agg(F.min(F.struct(total.alias("edits"), F.col("a.found"))).alias("best"))
    rows = theirs.select(their_id, F.struct(*columns).alias("b"))
    return rows.join(best, rows.b.eqNullSafe(best.b), "left").select(their_id, F.col("best.found").alias(our_id))
