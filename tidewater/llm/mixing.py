"""Mixing sources to target weights by thresholds on a hash, without sorting.

Every document has a fixed hash of its id; a source's share of the mix is what lies below a
threshold. Words are summed by source and hash range, the range in which the budget ends is
looked into again in finer steps, and the documents are filtered by the threshold found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored

#: Hash ranges of each round, in bits: the last round parts single documents.
ROUND_BITS = (14, 14, 14)
HASH_BITS = sum(ROUND_BITS)


def hash_of(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - HASH_BITS)


def words_in(text_col: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")


def targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): ``share`` of all sizes, dealt by weight.

    A target stops at ``max_repeats`` times its source's size; what is over goes to the
    others by weight. That is one level for all: target = least(limit, level * weight).
    """
    limit = F.col("source_size") * max_repeats
    by_level = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(by_level), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_level), F.lit(0)))
    levelled = sources.withColumn("level", level)
    common = F.max(F.when(limit / F.col("weight") >= F.col("level"), F.col("level"))).over(whole)
    return levelled.withColumn("common", common).withColumn(
        "target", F.least(limit.cast("double"), F.coalesce(F.col("common") * F.col("weight"), limit.cast("double")))
    ).drop("level", "common")


def thresholds(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Adds ``repeats`` and ``threshold`` to ``planned`` (source, source_size, target).

    Each document of a source is taken ``repeats`` times, and once more if its hash is below
    ``threshold``. ``sized`` has (source, size, hash).
    """
    size = F.col("source_size")
    repeats = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)
    cut = planned.withColumn("repeats", repeats.cast("int")).withColumn("left", F.col("target") - F.col("repeats") * size).withColumn(
        "threshold", F.lit(0).cast("long"))
    shift = HASH_BITS
    for bits in ROUND_BITS:
        cut = stored(cut, "mix-thresholds")
        names = cut.select(F.col("source").alias("name"), F.col("threshold").alias("range"))
        around = sized.join(names, F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("hash", shift) == F.col("range")))
        shift -= bits
        counted = around.groupBy("source", F.shiftright("hash", shift).alias("probe")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("probe"))
        reached = counted.withColumn("upto", upto).join(
            cut.select(F.col("source").alias("name"), "left"), F.col("source").eqNullSafe(F.col("name"))).where("upto > left")
        ends = reached.groupBy(F.col("source").alias("name")).agg(F.min(F.struct("probe", "upto", "words")).alias("end"))
        below = F.col("end.upto") - F.col("end.words")
        # Of the last round's range, which is one document, the nearer side is taken.
        nearer = (F.col("left") - below > F.col("end.words") / 2).cast("long") if shift == 0 else F.lit(0)
        cut = cut.join(ends, F.col("source").eqNullSafe(F.col("name")), "left").select(
            *(c for c in cut.columns if c not in ("left", "threshold")),
            F.coalesce(F.col("left") - below, F.lit(0.0)).alias("left"),
            F.coalesce(F.col("end.probe") + nearer, F.shiftleft("threshold", bits)).alias("threshold"))
    # Without a budget left nothing is taken once more, texts without words included.
    budget = F.col("target") > F.col("repeats") * size
    return stored(cut.withColumn("threshold", F.when(budget, F.col("threshold")).otherwise(0)), "mix-thresholds").drop("left")


def _cuts(docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, id_col: str, text_col: str,
          source_col: str) -> tuple[DataFrame, DataFrame]:
    """Ids with source, size and hash; what :func:`thresholds` finds for each source."""
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words_in(text_col).alias("size"),
                               hash_of(id_col).alias("hash")), "mix-sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.where("weight > 0").select(F.col("source").alias("name"), "weight")
    weighed = sums.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return sized, thresholds(sized, targets(weighed, share, max_repeats)).withColumnRenamed("source", "name")


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: (id, source, size, source_size, target, repeats).

    ``weights`` has one row (source, weight) for each source; sources that it doesn't name,
    or whose weight is null or 0, aren't taken. The mix holds ``share`` times the words of the
    named sources, and no document more than ``max_repeats`` times. Reruns choose alike, and
    with a larger target a source keeps all that a smaller one took. A null source is a source
    like others; a null text has no words; documents of equal id are chosen together; an
    empty table gives an empty result.
    """
    sized, cut = _cuts(docs, weights, share, max_repeats, id_col, text_col, source_col)
    once_more = (F.col("hash") < F.col("threshold")).cast("int")
    return sized.join(cut, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("id").alias(id_col), "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce(F.col("repeats") + once_more, F.lit(0)).alias("repeats"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`plan_mix` says."""
    _, cut = _cuts(docs, weights, share, max_repeats, id_col, text_col, source_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(source_col).alias("source"),
                       hash_of(id_col).alias("hash"))
    times = F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("int")
    taken = rows.join(cut, F.col("source").eqNullSafe(F.col("name"))).select("row", F.explode(F.array_repeat(F.lit(0), times)))
    return taken.select("row.*")


def repeating_weights(docs: DataFrame, pattern: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """(source, weight): the sources in order of their names, null last, weigh as ``pattern`` repeats."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, pattern)), (order % len(pattern)).cast("int"))
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", weight.alias("weight"))
