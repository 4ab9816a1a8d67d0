"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Each text becomes one 64-bit fingerprint. Fingerprints that differ in a few bits are found
by joining a binary trie with itself: node pairs are walked down together, differing bits
add up, and a pair is dropped as soon as they exceed the budget. The trie is dealt out to
tasks by parts of the fingerprint that linked fingerprints must share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

HASH_SEED = 42
#: Tries over more fingerprints than this are split further (by more shared bits).
TRIE_ROWS = 4096
#: Node pairs looked at together; more are taken in turns, which bounds the memory.
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, shingle_words: int) -> np.int64:
    """The SimHash of one UTF-8 text: per bit, the majority over its shingles' hashes."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return np.int64(0)
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(np.int64)[0]


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint long) for each row of ``docs``; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def trie_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs that share a key and differ in ``max_bits`` bits at most.

    ``keys`` and ``prints`` (unsigned) are sorted by key, then fingerprint, without repeats,
    so that each trie node is a range of rows; there is one trie for each key.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    many = ends - starts > 1
    # A pair of nodes: rows [a, b) and [c, d), and the bits in which they differ so far.
    pending = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, many])]
    while pending:
        depth, pairs = pending.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            pending += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, b, c, d, apart = pairs
        single = (b - a == 1) & (d - c == 1)
        if single.any():
            i, j = a[single], c[single]
            close = (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits) & (i != j)
            yield i[close], j[close]
            a, b, c, d, apart = pairs[:, ~single]
        if not len(a) or depth < 0:
            continue
        ones = np.r_[0, np.cumsum((prints >> np.uint64(depth)) & np.uint64(1), dtype=np.int64)]
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        twin = a == c  # a node with itself: its mixed children come once
        children = np.concatenate([
            np.stack([a, m, c, n, apart]), np.stack([m, b, n, d, apart]), np.stack([a, m, n, d, apart + 1]),
            np.stack([m, b, c, n, apart + 1])[:, ~twin]], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        pending.append((depth - 1, children[:, keep]))


def forest(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever :func:`trie_pairs` joins: from rows to the first of theirs."""
    found = list(trie_pairs(keys, prints, max_bits))
    i, j = (np.concatenate([x[k] for x in found] or [np.empty(0, np.int64)]) for k in (0, 1))
    first = np.arange(len(prints))
    while (first[i] != first[j]).any():
        low = np.minimum(first[i], first[j])
        np.minimum.at(first, first[i], low)
        np.minimum.at(first, first[j], low)
        first = first[first]
    linked = np.flatnonzero(first != np.arange(len(prints)))
    return linked, first[linked]


def _cut(bits: list[int], count: int) -> list[list[int]]:
    """``bits`` in ``count`` runs of almost equal length."""
    return [bits[len(bits) * i // count:len(bits) * (i + 1) // count] for i in range(count)]


def _shared(bits: list[int]) -> Column:
    """A key that two fingerprints have in common if they agree in ``bits``."""
    mask = sum(1 << b for b in bits)
    return F.xxhash64(F.lit(mask - (mask >> 63 << 64)), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has the distinct values in ``fingerprint``. With the 64 bits cut into
    ``max_bits + 2`` parts, two linked fingerprints agree in two parts at least, so each
    goes to the tries of all pairs of parts. A trie that many share, as among altered
    copies of one text, is split by a third part cut from the others; nothing is left out.
    """
    bits = list(range(64))
    choices = [x + y for x, y in combinations(_cut(bits, max_bits + 2), 2)]
    finer = [[c + more for more in _cut([b for b in bits if b not in c], max_bits + 1)] for c in choices]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(_shared, choices))).alias("choice", "key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > TRIE_ROWS).select("key", F.lit(True).alias("crowded"))
    split = F.get(F.array(*(F.array(*map(_shared, x)) for x in finer)), F.col("choice"))
    dealt = keyed.join(crowded, "key", "left").select(
        "fingerprint", F.explode(F.when(F.col("crowded"), split).otherwise(F.array("key"))).alias("key"))
    dealt = dealt.repartition("key").sortWithinPartitions("key", "fingerprint")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.empty((0, 2), np.int64)
        for batch in [*batches, None]:
            rows = left
            if batch is not None:
                rows = np.r_[left, np.stack([batch.column(1).to_numpy(), batch.column(0).to_numpy()], axis=1)]
                cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
                rows, left = rows[:cut], rows[cut:]  # the last key may go on in the next batch
            if not len(rows):
                continue
            prints = rows[:, 1].view(np.uint64)
            order = np.lexsort([prints, rows[:, 0]])
            rows, prints = rows[order], prints[order]
            a, b = forest(rows[:, 0], prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(rows[a, 1]), pa.array(rows[b, 1])], ["a", "b"])

    return dealt.mapInArrow(join, "a long, b long")


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's smallest node.

    Each round links all larger neighbours of a node, then all smaller ones, to the
    smallest; the number of rounds follows the logarithm of the longest chain. Minima are
    taken before rows are exchanged, and a node with very many links is split by the join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), label)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least.select("a", F.col("low").alias("b"))).distinct(), label)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id that can be
    reached over links of ``max_bits`` differing bits or fewer, the row's own included.
    Texts without words, and null texts, have fingerprint zero and are linked like others.
    Null ids are passed over when the smallest is looked for. Repeated rows stay, one result
    each; an empty table gives an empty result, and other columns aren't looked at.
    """
    signed = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = signed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    found = components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    linked = found.join(firsts, found.node == firsts.fingerprint)
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    joined = found.join(least, "root").select(F.col("node").alias("fingerprint"), "least")
    classes = firsts.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return signed.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Rows with the same id, and rows without one, are told apart by a hash of their columns, so unlike
    texts all stay and the choice is the same in each run. Repeated rows leave one.
    """
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(*hashed).alias("hash"))
    named = docs.withColumn("__row", row)
    groups = near_duplicates(named, "__row", text_col, shingle_words, max_bits)
    chosen = groups.where("__row = component_id").select("__row").distinct()
    return named.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
