"""Search for any part of a name through a stored index of three-character pieces.

The index has one posting list per piece and block of names, so a piece that a third of all
names contain makes many short lists instead of one long one. A search reads the lists of
its own pieces, then only the blocks of names that can match, and checks each name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.inline import inline_frame
from tidewater.sources.store import materialize

PIECE = 3


def _pieces(text: Column) -> Column:
    """The pieces that start at each character; those at the end are filled up with NUL, so that
    every text of one or two characters starts some piece."""
    padded = F.concat(text, F.lit("\0" * (PIECE - 1)))
    starts = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array(F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: padded.substr(i, F.lit(PIECE))))


def build_name_index(names: DataFrame, target: str, block_rows: int = 10_000, blocks: int | None = None) -> None:
    """Store ``names`` (source, id, name) and their index under ``target``; rows without a name are left out."""
    named = names.where("name IS NOT NULL")
    blocks = blocks or max(16, named.count() // block_rows)
    dealt = named.select("source", "id", "name", F.pmod(F.xxhash64("source", "id"), F.lit(blocks)).cast("int").alias("block"))
    materialize(dealt.repartition("block"), f"{target}/names", partition_by=["block"])
    postings = dealt.select("block", F.struct("source", "id").alias("row"), F.explode(_pieces(F.col("name"))).alias("piece"))
    lists = postings.groupBy("piece", "block").agg(F.collect_set("row").alias("rows"))
    materialize(lists.repartitionByRange("piece", "block").sortWithinPartitions("piece", "block"), f"{target}/pieces")


def candidates(spark: SparkSession, target: str, texts: Sequence[str]) -> DataFrame:
    """(search_text, block, row): names that have all pieces of a text, or for texts shorter than a
    piece one that starts with it."""
    index = spark.read.parquet(f"{target}/pieces")
    long = {t: {t[i:i + PIECE] for i in range(len(t) - PIECE + 1)} for t in set(texts) if len(t) >= PIECE}
    wanted = inline_frame(spark, [(t, p, len(ps)) for t, ps in long.items() for p in sorted(ps)], "search_text string, piece string, needed int")
    held = index.where(F.col("piece").isin(sorted(set().union(*long.values())))).join(wanted, "piece")
    found = held.select("search_text", "needed", "block", F.explode("rows").alias("row")).groupBy(
        "search_text", "block", "row", "needed").count().where("count = needed").select("search_text", "block", "row")
    for text in sorted(t for t in set(texts) if len(t) < PIECE):
        starts = index.where(F.col("piece").startswith(text)).select(F.lit(text).alias("search_text"), "block", F.explode("rows").alias("row"))
        found = found.unionByName(starts.distinct())
    return found


def search_names(spark: SparkSession, target: str, texts: Sequence[str]) -> DataFrame:
    """(search_text, source, id, name) for each different text and each name that contains it.

    A text's characters must stand in the name one after the other, exactly as given."""
    found = candidates(spark, target, texts)
    blocks = [r.block for r in found.select("block").distinct().collect()]
    names = spark.read.parquet(f"{target}/names").where(F.col("block").isin(blocks)).withColumn("row", F.struct("source", "id"))
    return names.join(found, ["block", "row"]).where(F.contains("name", "search_text")).select("search_text", "source", "id", "name")
