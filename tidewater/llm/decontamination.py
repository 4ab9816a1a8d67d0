"""Finding benchmark passages in documents by latent semantic retrieval.

Documents are cut into overlapping passages of words. A randomised singular value
decomposition of TF-IDF passages, computed over partitions, gives a small latent space in
which passages near a benchmark item are found by cosine. Each of these candidates is then
compared word by word: the longest common subsequence must cover most of the item, and the
item's answer must be there, so that rephrased passages count and chance likeness doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Words of a half passage; a passage is two halves, and the next one starts at its second.
HALF_WORDS = 16
LATENT = 64
#: Vectors of a run that are added one after the other, before the sums of such parts are.
RUN_PART = 16
LEAST_COSINE = 0.42
#: The part of an item's words that a passage must have in the same order.
LEAST_COMMON = 0.6
#: Without a given answer, the item's rarest words stand for it; this many, and this part of them.
ANSWER_WORDS = 6
LEAST_ANSWER = 0.5
#: Words looked at together, and items compared with them together, which bounds the memory.
WORDS_AT_ONCE = 1 << 17
#: Words that a text counts for at least, so that texts times benchmark items stay few enough.
ROW_WORDS = 32
ITEMS_AT_ONCE = 4096


class Item(NamedTuple):
    item_id: object
    words: np.ndarray
    answer: frozenset[int]


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def encode(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, words binary): each text of ``docs`` (id, text binary) as 32-bit word numbers, -1 for
    words that no benchmark item has."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = _words(text.as_py())
                rows.append(np.fromiter((number(w, -1) for w in words), np.int32, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "words"])

    return docs.mapInArrow(code, f"id {docs.schema['id'].dataType.simpleString()}, words binary")


def document_counts(coded: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` words occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total[np.unique(np.frombuffer(row.as_py(), np.int32))] += 1  # the last one is for -1
        words = np.flatnonzero(total[:size])
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total[words])], ["word", "docs"])

    counted = coded.select("words").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect()
    result = np.zeros(size)
    for word, docs in counted:
        result[word] = docs
    return result


def run_sums(vectors: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sums of ``vectors[at]`` over runs that begin at ``starts``; no run is empty.

    All parts of runs take their next vector together, longest parts first."""
    if not len(at):
        return np.zeros((0, vectors.shape[1]), vectors.dtype)
    ends = np.append(starts[1:], len(at))
    parts = -(-(ends - starts) // RUN_PART)
    begins = np.cumsum(parts) - parts
    first = np.repeat(starts - begins * RUN_PART, parts) + np.arange(parts.sum()) * RUN_PART
    sizes = np.minimum(np.repeat(ends, parts) - first, RUN_PART)
    order = np.argsort(-sizes, kind="stable")
    first = first[order]
    added = vectors[at[first]]
    for k in range(1, sizes.max()):
        longer = np.count_nonzero(sizes > k)
        added[:longer] += vectors[at[first[:longer] + k]]
    sums = np.empty_like(added)
    sums[order] = added
    return sums if len(sums) == len(starts) else run_sums(sums, np.arange(len(sums)), begins)


def half_words(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The known words of ``rows``, the half passage of each, and the number of each half passage's row."""
    lengths = np.array([len(r) for r in rows])
    halves = np.maximum(1, -(-lengths // HALF_WORDS))
    words = np.concatenate(rows)
    shift = (np.cumsum(halves) - halves) * HALF_WORDS - (np.cumsum(lengths) - lengths)
    half = (np.arange(len(words)) + np.repeat(shift, lengths)) // HALF_WORDS
    return words[words >= 0], half[words >= 0], np.repeat(np.arange(len(rows)), halves)


def half_sums(rows: list[np.ndarray], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of ``vectors`` (by word) over each half passage, and the number of its row."""
    words, half, row_of = half_words(rows)
    sums = np.zeros((len(row_of), vectors.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(half, prepend=-1))
    sums[half[starts]] = run_sums(vectors, words, starts)
    return sums, row_of


def _slices(batches: Iterator[pa.RecordBatch], overlap: int = 0) -> Iterator[tuple[list[tuple[int, object]], list[np.ndarray]]]:
    """Numbered ids and rows of (id, words), few enough at a time: short rows count as ROW_WORDS words, and
    long ones come in parts that have ``overlap`` words in common."""
    ids, rows, held, number = [], [], 0, 0
    for batch in batches:
        for id_, words in zip(batch.column(0), batch.column(1)):
            words, number = np.frombuffer(words.as_py(), np.int32), number + 1
            for at in range(0, max(1, len(words) - overlap), WORDS_AT_ONCE):
                ids.append((number, id_.as_py()))
                rows.append(words[at:at + WORDS_AT_ONCE + overlap])
                held += max(len(rows[-1]), ROW_WORDS)
                if held >= WORDS_AT_ONCE:
                    yield ids, rows
                    ids, rows, held = [], [], 0
    if rows:
        yield ids, rows


def gram_product(rows: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'(A basis) for the TF-IDF matrix A of the half passages in ``rows``."""
    sums, _ = half_sums(rows, (weights[:, None] * basis).astype(np.float32))
    words, half, _ = half_words(rows)
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    at = words[order][starts]
    result = np.zeros(basis.shape)
    result[at] = weights[at, None] * run_sums(sums, half[order], starts)
    return result


def latent_space(coded: DataFrame, items: list[Item], weights: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Latent coordinates of each word: the leading right singular vectors of the TF-IDF
    passages of all documents in ``coded``, items included, over their singular values.

    Subspace iteration from a random start: each round, tasks multiply their passages with the
    basis and Spark adds the products up by word, so that the driver holds one basis only.
    """
    size = len(weights)
    width = min(LATENT, size)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    columns = [f"v{i}" for i in range(width)]
    own = [item.words for item in items]
    for turn in range(rounds):
        shared = coded.sparkSession.sparkContext.broadcast((weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, basis = shared.value
            total = np.zeros(basis.shape)
            for _, rows in _slices(batches):
                total += gram_product(rows, weights, basis)
            words = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(words), *(pa.array(total[words, i]) for i in range(width))], ["word", *columns])

        schema = ", ".join(["word long", *(f"{c} double" for c in columns)])
        summed = coded.mapInArrow(multiply, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        product = gram_product(own, weights, basis)
        product[summed["word"].to_numpy()] += np.stack([summed[c].to_numpy() for c in columns], axis=1)
        if turn == rounds - 1:
            values, turned = np.linalg.eigh(basis.T @ product)
            return weights[:, None] * (basis @ turned) / np.sqrt(np.maximum(values, 1e-6 * max(values.max(), 1e-6)))
        basis = np.linalg.qr(product)[0]


def common_words(masks: dict[int, int], length: int, passage: np.ndarray) -> int:
    """The length of the longest common subsequence of a passage and an item, given as the bit
    positions of each of its words."""
    row = (1 << length) - 1
    full = row
    for word in passage.tolist():
        if mask := masks.get(word):
            both = row & mask
            row = ((row + both) | (row - both)) & full
    return length - row.bit_count()


def with_answers(rows: list[np.ndarray], items: list[Item], size: int) -> np.ndarray:
    """Whether each row has enough of each item's answer words, anywhere."""
    word = np.concatenate([np.fromiter(item.answer, np.int64) for item in items])
    item = np.repeat(np.arange(len(items)), [len(item.answer) for item in items])
    order = np.argsort(word, kind="stable")
    word, item = word[order], item[order]
    asked = np.zeros(size + 1, bool)  # the last one is for -1
    asked[word] = True
    words, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    row, words = np.divmod(np.unique(row[asked[words]] * size + words[asked[words]]), size)
    start, end = np.searchsorted(word, words, "left"), np.searchsorted(word, words, "right")
    at = np.repeat(end - np.cumsum(end - start), end - start) + np.arange((end - start).sum())
    counts = np.bincount(np.repeat(row, end - start) * len(items) + item[at], minlength=len(rows) * len(items))
    return counts.reshape(len(rows), -1) >= [LEAST_ANSWER * len(item.answer) for item in items]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, item_id, common, cosine) for each benchmark item found in a document.

    ``benchmark`` has (item_id, text) and may have ``answer``; it must fit into the memory of a
    task, and its items are held against all passages. ``common`` is the part of the item's
    words found in order. Letter case and white space don't count. Null and empty texts have
    no passages and empty items are never found; repeated documents and items are found once for each id.
    """
    has_answer = "answer" in benchmark.columns
    texts = [(r[0], _words(r[1].encode()), _words((r[2] or "").encode())) for r in benchmark.select(
        "item_id", "text", F.col("answer") if has_answer else F.lit("")).distinct().collect() if r[1]]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words, answer in texts for w in (*words, *answer)}))}
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, "item_id")))
    schema = f"id {kind}, item_id {item_kind}, common double, cosine double"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    coded = stored(encode(rows, vocabulary), "coded-words")
    count = coded.count()
    if not vocabulary or not count:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    seen = document_counts(coded, len(vocabulary))
    weights = np.log((count + 1) / (seen + 1)) + 0.01
    items = []
    for item_id, words, answer in texts:
        numbers = np.array([vocabulary[w] for w in words], np.int32)
        if len(numbers):
            rarest = sorted(set(numbers.tolist()), key=lambda w: (seen[w], w))[:ANSWER_WORDS]
            items.append(Item(item_id, numbers, frozenset(vocabulary[w] for w in answer) or frozenset(rarest)))
    latent = latent_space(coded, items, weights).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((latent, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, items = shared.value
        sought = _unit(np.stack([latent[item.words].sum(axis=0) for item in items]))
        masks: dict[int, dict[int, int]] = {}
        # A passage is compared with its surroundings, so parts of a text overlap by twice as much.
        reach = 2 * (max(len(item.words) for item in items) + 2 * HALF_WORDS)
        before: set[tuple[int, int]] = set()
        for ids, rows in _slices(batches, reach):
            sums, row_of = half_sums(rows, latent)
            first = np.searchsorted(row_of, np.arange(len(rows)))
            follows = np.r_[row_of[1:] == row_of[:-1], False]
            sums[follows] += sums[1:][follows[:-1]]
            passages = _unit(sums)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for start in range(0, len(items), ITEMS_AT_ONCE):
                cosines = passages @ sought[start:start + ITEMS_AT_ONCE].T
                answered = with_answers(rows, items[start:start + ITEMS_AT_ONCE], len(latent))
                for p, i in np.argwhere((cosines >= LEAST_COSINE) & answered[row_of]).tolist():
                    key, item = (row_of[p], start + i), items[start + i]
                    if key in found:
                        continue
                    at, length = (p - first[row_of[p]]) * HALF_WORDS, len(item.words)
                    passage = rows[row_of[p]][max(0, at - length):at + 2 * HALF_WORDS + length]
                    if len(item.answer.intersection(passage.tolist())) < LEAST_ANSWER * len(item.answer):
                        continue
                    if start + i not in masks:
                        masks[start + i] = {}
                        for bit, word in enumerate(item.words.tolist()):
                            masks[start + i][word] = masks[start + i].get(word, 0) | 1 << bit
                    common = common_words(masks[start + i], length, passage) / length
                    if common >= LEAST_COMMON:
                        found[key] = common, float(cosines[p, i])
            # A part may repeat what was found at the end of the part before.
            found = {key: value for key, value in {(ids[r], i): v for (r, i), v in found.items()}.items() if (key[0][0], key[1]) not in before}
            before = {key for key in before if key[0] == ids[-1][0]} | {(number, i) for (number, _), i in found if number == ids[-1][0]}
            if found:
                values = [id_ for (_, id_), _ in found], [items[i].item_id for _, i in found], *zip(*found.values())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["id", "item_id", "common", "cosine"])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(docs.schema[id_col].dataType), to_arrow_type(benchmark.schema["item_id"].dataType), pa.float64(), pa.float64()]
    return coded.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
