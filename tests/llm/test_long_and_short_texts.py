"""Benchmark passages among very many texts without words, and inside one very long text. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from tidewater.llm import decontamination


def test_slices_stay_small():
    batch = pa.RecordBatch.from_arrays([pa.array(range(100_000)), pa.array([b""] * 100_000, pa.binary())], ["id", "words"])
    sizes = [len(rows) for _, rows in decontamination._slices(iter([batch]))]
    assert sum(sizes) == 100_000 and max(sizes) <= decontamination.WORDS_AT_ONCE // decontamination.ROW_WORDS + 1
    long = np.arange(3 * decontamination.WORDS_AT_ONCE, dtype=np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([long.tobytes()], pa.binary())], ["id", "words"])
    parts = [rows[0] for _, rows in decontamination._slices(iter([batch]), 500)]
    assert max(map(len, parts)) <= decontamination.WORDS_AT_ONCE + 500
    assert all(a[-1] >= b[0] + 499 for a, b in zip(parts, parts[1:])) and parts[-1][-1] == long[-1]


def test_passages_are_found_once_wherever_they_stand(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(5)]
    filler = lambda n: [word() for _ in range(n)]
    long = filler(700_000)
    for i, (_, text) in enumerate(items):
        at = 130_000 * (i + 1) - 15
        long[at:at + 30] = text.split()
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(filler(50))), *((i, "") for i in range(3, 3000))], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, i) for i in range(5)]
