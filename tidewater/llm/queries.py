"""The text operators over a data-set folder, each (spark, dataset) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontamination, html_text, lattice_lm, mixing, phrases, quality, repeats, secret_scan, sharding, simhash, url_filter, vector_search)

SHARDS = 40
#: Rules of the URL filter: (host, path, allow).
URL_RULES = (("net", "/", False), ("example.net", "/en/", True), ("example.com", "/de/", False), ("org", "/fr/", True))
#: Grades of a document: unfit text, good text with abuse in it, good text.
GRADES, GOOD = 3, 2
LEAST_GOOD_CHANCE = 0.5
VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def fingerprint_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Near-duplicate groups of all documents, by SimHash of three-word shingles within two bits."""
    return simhash.near_duplicates(_table(spark, dataset, "documents"), shingle_words=3, max_bits=2)


def judged_urls(spark: SparkSession, dataset: str) -> DataFrame:
    """A verdict for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, allow boolean")
    return url_filter.judge_urls(_table(spark, dataset, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Documents that hold a benchmark item, or most of one, with the items found."""
    return decontamination.find_passages(_table(spark, dataset, "documents"), _table(spark, dataset, "benchmark"))


def equal_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """The shard and place of every document, with shards of equal bytes."""
    placed = sharding.shard(_table(spark, dataset, "documents"), SHARDS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + sharding.ROW_BYTES
    return placed.select("doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def text_likelihood(spark: SparkSession, dataset: str, vocabulary: str | None = None) -> DataFrame:
    """Log-probabilities of all documents; one in seven is held out from learning."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lattice_lm.score_texts(_table(spark, dataset, "documents"), lattice_lm.load_pieces(path), held_out, group_col="lang")


def rated_grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from ``labels``: 0 for unfit text, 1 for good text with abuse, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded(docs: DataFrame, spark: SparkSession, dataset: str) -> DataFrame:
    """``docs`` with their grades, by a model fitted on the rated documents."""
    model = quality.train(_table(spark, dataset, "documents"), rated_grades(_table(spark, dataset, "labels")), GRADES)
    return quality.grade_documents(docs, model, GOOD)


def document_grades(spark: SparkSession, dataset: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to keep."""
    scored = graded(_table(spark, dataset, "documents"), spark, dataset)
    return scored.select("doc_id", "expected_grade", "good_chance", (F.col("good_chance") >= LEAST_GOOD_CHANCE).alias("keep"))


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, dataset, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, in whole numbers."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * 256))
    rows = _table(spark, dataset, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = vector_search.top_products(rows, rows.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secret_spans(spark: SparkSession, dataset: str) -> DataFrame:
    """Where every document has secrets, by known forms and by random-looking strings."""
    docs = _table(spark, dataset, "documents")
    ratios = secret_scan.random_strings_ratio(secret_scan.labelled_samples(docs, "doc_id", "text"))
    scanned = secret_scan.scan_secrets(docs.select("doc_id", "text"), ratios)
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *(number(kind) for kind, *_ in secret_scan.KNOWN_FORMS),
                          F.sha2(joined("known_secrets").cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def source_mix(spark: SparkSession, dataset: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    docs = _table(spark, dataset, "documents")
    planned = mixing.plan_mix(docs, mixing.repeating_weights(docs), share=1.5, max_repeats=2)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def phrase_collocations(spark: SparkSession, dataset: str) -> DataFrame:
    """The firmest phrases of up to four words in each language."""
    return phrases.collocations(_table(spark, dataset, "documents"), min_count=30, max_words=4, covered=80, top=2000)


def unrepeated_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    left = repeats.remove_repeats(_table(spark, dataset, "documents"), min_bytes=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
