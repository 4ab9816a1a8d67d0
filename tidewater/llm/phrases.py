"""Phrases whose words stand together far more often than apart.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over its words' hashes. Only
fingerprints, their counts and one text that holds them are shuffled; the words of frequent phrases
are then read from these texts, by which each phrase is checked. A second fingerprint keeps phrases apart
that share the first.

Phrases of three or more words are counted in a second pass, and only where every two neighbouring words
are a frequent pair. A bitmap of fixed size tells which pairs are; where it is crowded it lets more through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Characters that end a piece of text; phrases don't cross them.
SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
UPPER = bytes(range(65, 91))
FOLDED = bytes.maketrans(UPPER + SEPARATORS, UPPER.lower() + b"\n" * len(SEPARATORS))
TOKEN = re.compile(rb"\n|[^ \t\n]+")
#: Bases of the two polynomials (odd, so that they have inverses modulo 2^64).
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bytes of text that are counted together, words whose hashes are remembered, and bits of the pair bitmap.
CHUNK, VOCABULARY, BITMAP = 1 << 20, 1 << 18, 1 << 27
#: Bits of the first fingerprint that are used.
PRINT_BITS = 64
GRAMS = "print long, proof long, count long, text long"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= VOCABULARY:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word) if word != b"\n" else 0
        return found


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` modulo 2^64, from 0 on."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Prints:
    """Fingerprints of all runs of a given length in a row of words."""

    def __init__(self, words: Sequence[bytes], hashes: _WordHashes, salt: np.ndarray, bits: int) -> None:
        self.bits = bits
        self.hashes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        self.ends = np.r_[0, np.cumsum(self.hashes == 0)]
        self.salt = salt
        self.sums, self.back = [], []
        size = 1 << len(words).bit_length()
        for base in BASES:
            mixed = self.hashes if base == BASES[0] else self.hashes ^ self.hashes >> np.uint64(29)
            self.sums.append(np.r_[np.uint64(0), np.cumsum(mixed * _powers(base, size)[:len(words)])])
            self.back.append(_powers(pow(base, -1, 1 << 64), size))

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, first fingerprints, second fingerprints) of the runs of ``length`` words within pieces."""
        starts = np.flatnonzero(self.ends[length:] == self.ends[:len(self.ends) - length])
        starts = starts[starts < len(self.hashes)]
        first, second = ((s[starts + length] - s[starts]) * b[starts] for s, b in zip(self.sums, self.back))
        first = (first ^ first >> np.uint64(31)) * np.uint64(BASES[1]) + self.salt[starts] * np.uint64(2 * length + 1)
        second += self.salt[starts] * np.uint64(BASES[0])
        return starts, first >> np.uint64(64 - self.bits), second


def _parts(text: bytes, chunk: int) -> Iterator[bytes]:
    """``text`` in parts of about ``chunk`` bytes, cut where a piece ends."""
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + chunk)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _chunks(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """(words, hash of the language of each, key of the text of each), pieces ended by a line feed."""
    words, lengths, keys, langs, size = [], [], [], [], 0
    done = lambda: (words, *(np.repeat(np.array(v, np.int64), lengths) for v in (langs, keys)))
    for batch in batches:
        for lang, text, key in zip(*(c.to_pylist() for c in batch.columns)):
            for part in _parts(text.encode().translate(FOLDED), chunk):
                found = TOKEN.findall(part)
                words += found
                words.append(b"\n")
                for values, value in ((lengths, len(found) + 1), (keys, key), (langs, xxhash.xxh32_intdigest(lang))):
                    values.append(value)
                size += len(part)
                if size >= chunk:
                    yield done()
                    words, lengths, keys, langs, size = [], [], [], [], 0
    if words:
        yield done()


def _languages(langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrase without words, which has the language's hash for its fingerprint, at each word."""
    return np.arange(len(langs)), langs.view(np.uint64), np.zeros(len(langs), np.uint64)


def count_runs(texts: DataFrame, lengths: Sequence[int], pairs: np.ndarray | None = None) -> DataFrame:
    """(print, proof, count, text) of all runs of words of ``lengths`` in ``texts`` (lang, text, key).

    Length 0 stands for any word. With ``pairs``, a bitmap, only runs of frequent pairs are counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for words, langs, keys in _chunks(batches, CHUNK):
            prints = _Prints(words, hashes, langs.astype(np.uint64), PRINT_BITS)
            held = None
            if pairs is not None:
                starts, first, _ = prints.of(2)
                at = first % np.uint64(BITMAP)
                held = np.zeros(len(words) + 1, np.int64)
                held[starts + 1] = pairs[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
                held = np.cumsum(held)
            for length in lengths:
                starts, first, second = prints.of(length or 1)
                if not length:
                    first, second = (part[starts] for part in _languages(langs)[1:])
                if held is not None:
                    frequent = held[starts + length - 1] - held[starts] == length - 1
                    starts, first, second = starts[frequent], first[frequent], second[frequent]
                if not len(starts):
                    continue
                order = np.argsort(first)
                first, second = first[order], second[order]
                new = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
                counts = np.diff(np.r_[new, len(first)])
                columns = (first[new].view(np.int64), second[new].view(np.int64), counts, keys[starts[order[new]]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "proof", "count", "text"])

    runs = texts.mapInArrow(count, GRAMS)
    return runs.groupBy("print", "proof").agg(F.sum("count").alias("count"), F.min("text").alias("text"))


def _print_bitmap(runs: DataFrame) -> np.ndarray:
    """A bitmap of BITMAP bits, with those of the prints of ``runs`` set."""
    bit = F.pmod("print", F.lit(BITMAP))
    parts = runs.groupBy(F.expr(f"pmod(print, {BITMAP}) div 32768").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    bitmap = np.zeros(BITMAP // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _read_phrases(texts: DataFrame, runs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """(lang, words, count) of ``runs``, with the words read from the text that each run names."""
    wanted = stored(runs.groupBy("text").agg(F.collect_list(F.struct("print", "proof", "count")).alias("runs")), "phrase-places")
    places = texts.join(wanted.withColumnRenamed("text", "key"), "key").select("lang", "text", "key", "runs")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            counts = {(r["print"], r["proof"]): r["count"] for runs in batch.column("runs").to_pylist() for r in runs}
            wanted = np.unique(np.array([p for p, _ in counts], np.int64))
            names = {xxhash.xxh32_intdigest(lang): lang for lang in set(batch.column("lang").to_pylist())}
            for words, langs, _ in _chunks(iter([batch.select([0, 1, 2])]), CHUNK):
                prints, out = _Prints(words, hashes, langs.astype(np.uint64), PRINT_BITS), []
                for length in lengths:
                    starts, first, second = prints.of(length) if length else _languages(langs)
                    known = np.flatnonzero(np.isin(first.view(np.int64), wanted))
                    # Each phrase once, where it stands first.
                    known = known[np.unique(np.stack([first[known], second[known]]), axis=1, return_index=True)[1]]
                    for at, *key in zip(starts[known].tolist(), first[known].view(np.int64).tolist(), second[known].view(np.int64).tolist()):
                        count = counts.pop(tuple(key), None)
                        if count is not None:
                            out.append((names[int(langs[at])], [w.decode() for w in words[at:at + length]], count))
                columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.list_(pa.string()), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "count"])

    # Texts that occur several times give their phrases as often.
    return places.mapInArrow(read, "lang string, words array<string>, count long").dropDuplicates(["lang", "words"])


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, words, count) of all phrases of up to ``max_words`` words found ``min_count`` times or more in a
    language, overlaps included; the phrase without words has the number of all words."""
    lang, text = F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    texts = docs.select(lang, text).withColumn("key", F.xxhash64("lang", "text"))
    enough = (F.col("count") >= min_count) | (F.col("proof") == 0)
    runs = stored(count_runs(texts, range(min(max_words, 2) + 1)).where(enough), "frequent-pairs")
    if max_words > 2:
        longer = count_runs(texts, range(3, max_words + 1), _print_bitmap(runs))
        runs = runs.unionByName(stored(longer.where(enough), "frequent-runs"))
    return _read_phrases(texts, runs, range(max_words + 1))


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, covered: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Returns (lang, rank, phrase, a, l, r, n, score). A phrase found ``a`` times is cut in two at each place;
    with ``l`` and ``r`` occurrences of the parts the score is floor(2000000 a / (l + r)), and the lowest cut
    counts, the first of equal ones. ``n`` is the number of all words of the language. Phrases that stand within a
    longer frequent one in ``covered`` per cent of cases are left out. Letters A to Z count as small ones.

    Null texts are empty, a null language is ``und``; repeated rows count each time; an empty table
    gives no phrases. Other columns aren't looked at."""
    found = stored(frequent_phrases(docs, min_count, max_words, text_col, lang_col), "phrases")
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.expr("(CAST(a AS decimal(20,0)) * 2000000) div (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0)))")
    size = F.size("words")
    counts = lambda words, count: found.select("lang", F.col("words").alias(words), F.col("count").alias(count))
    phrases = found.where(size > 1)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "words", F.col("count").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, size).alias("right"))
    scored = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).withColumn("score", score)
    best = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    parts = phrases.where(size > 2).select("lang", "words", "count", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "count", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
    within = parts.groupBy("lang", F.slice("words", F.col("at"), F.col("length")).alias("words")).agg(F.max("count").alias("longer"))
    free = F.col("longer").isNull() | (exact("longer") * 100 < exact("cut.a") * covered)
    kept = best.join(within, ["lang", "words"], "left").where(free).select("lang", F.array_join("words", " ").alias("phrase"), "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = found.where(size == 0).select("lang", F.col("count").alias("n"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

