"""From raw documents to training shards: grade, de-duplicate, decontaminate, mix and shard.

``STAGES`` lists the stages in order. Each takes what the one before kept, and all but the last
return the columns of the documents table. ``run`` applies them, storing every stage's result in
the session's shared folder, so that a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, mixing, queries, sharding, simhash
from tidewater.llm.common import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the ordinal quality model finds good: readable text without abuse."""
    scored = queries.graded(docs, spark, sf_dir)
    return scored.where(F.col("good_chance") >= queries.LEAST_GOOD_CHANCE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Rows are told apart by id and text, as ids can be missing or repeated."""
    named = docs.withColumn("__row", F.concat_ws(" ", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))))
    found = decontamination.find_passages(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "__row")
    return named.join(found.select("__row").distinct(), "__row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: sources by weight, small ones repeated up to twice."""
    return mixing.mix(docs, mixing.repeating_weights(docs), share=1.5, max_repeats=2)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row of the mix with its shard and its place there."""
    return sharding.shard(docs, queries.SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
