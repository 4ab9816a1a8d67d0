"""Near-duplicates, sharding and mixing against brute force. All texts are made up."""

import random
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import mixing, sharding, simhash

DOCS = "doc_id long, text string, source string, shard string, repeats int"


def words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = words(rng, 400).split()
    found = [(i, words(rng, rng.randint(1, 60)), f"s{i % 4}", "x", 1) for i in range(60)]
    for i in range(60, 120):  # altered copies of one text
        copy = list(base)
        copy[rng.randrange(400)] = "omega"
        found.append((i, " ".join(copy), "s0", None, None))
    found += [(i, "one text  many\ttimes", "s0", None, None) for i in range(120, 180)]
    return found + [(200, None, None, None, None), (201, "", "s1", None, None), (202, " \n", "s1", None, None),
                    (203, "Ünï çode " * 9000, "s2", None, None), (5, found[5][1], "s1", "x", 1)]


def slow_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits):
    """Smallest id reachable, from (id, fingerprint)."""
    best = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= max_bits and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


@pytest.mark.parametrize("trie_rows", [simhash.TRIE_ROWS, 1])
def test_near_duplicates_match_all_pairs(spark, rows, trie_rows, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", trie_rows)  # 1 splits every shared trie
    docs = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicates(docs).collect()
    prints = [(r[0], slow_fingerprint(r[1])) for r in rows]
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in got) == sorted(prints)
    best = slow_components(prints, 2)
    assert all(r.component_id == best[r.doc_id] for r in got)
    assert len(set(best.values())) < 70


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([*rows, (None, "no id at all", "s1", None, None)], DOCS)
    kept = simhash.keep_one(docs)
    best = slow_components([(r[0], slow_fingerprint(r[1])) for r in rows], 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(best.values()))
    assert kept.where("doc_id is null").count() == 1


def test_unlike_texts_with_the_same_id_stay(spark):
    rng = random.Random(8)
    first, second, third = (words(rng, 60) for _ in range(3))
    rows = [(5, first, "a"), (5, second, "a"), (5, second, "b"), (4, second, "a"), (5, third, "a"), (5, third, "a"), (None, third, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, simhash.keep_one(docs).collect())) == sorted([(5, first, "a"), (4, second, "a"), (5, third, "a")])


def test_shards_are_equal_and_gapless(spark):
    rng = random.Random(3)
    texts = ["hot text " * 20] * 700 + [words(rng, rng.randint(0, 60)) for _ in range(1300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("shard", F.lit("old"))
    for part_bytes in (1 << 27, 3000):
        got = sharding.shard(docs, 7, part_bytes=part_bytes).collect()
        assert sorted(r.doc_id for r in got) == list(range(len(texts)))
        sizes = {s: sum(len((r.text or "").encode()) + 16 for r in got if r.shard == s) for s in range(7)}
        assert max(sizes.values()) - min(sizes.values()) < 1000
        for s in range(7):
            assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    weights = mixing.repeating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}
    plan = mixing.plan_mix(docs, weights).collect()
    assert len(plan) == len(rows) and all(r.repeats in (0, 1, 2) for r in plan)
    sizes = {s: sum(len((r[1] or "").encode().split()) for r in rows if r[2] == s) for s in ("s0", "s1", "s2", "s3", None)}
    left, targets, open_ = 1.5 * sum(sizes.values()), {}, dict(s0=5, s1=2, s2=1, s3=5)
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        for s in over:
            targets[s] = 2 * sizes[s]
        left -= sum(targets[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s, target in targets.items():
        mine = [r for r in plan if r.source == s]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[s] for r in mine)
        assert abs(sum(r["size"] * r.repeats for r in mine) - target) <= max(r["size"] for r in mine) / 2 + 1
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in plan)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == 0
    assert sharding.shard(docs, 3).count() == 0
    assert mixing.mix(docs, mixing.repeating_weights(docs)).count() == 0
    assert zlib.crc32(b"") == 0


def test_texts_without_words_are_mixed_at_most_twice(spark):
    """A small source stops at its limit; its empty texts stop there too."""
    rows = [(i, "" if i % 5 else "one two", "small") for i in range(100)] + [(i, "some words of a large source " * 40, "large") for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("small", 5.0), ("large", 1.0)], "source string, weight double")
    plan = {r.doc_id: r.repeats for r in mixing.plan_mix(docs, weights).collect()}
    assert {plan[i] for i in range(100)} == {2} and max(plan.values()) == 2
    assert mixing.mix(docs, weights).groupBy("doc_id").count().where("count > 2").isEmpty()
