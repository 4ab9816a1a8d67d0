"""Removing passages that an earlier document has too, by a distributed merge sort of suffixes.

A passage of ``min_bytes`` always holds an anchor, a short gram that is chosen by nothing but the bytes around
it, so equal passages have equal anchors. Only suffixes that start at anchors are sorted. Each task sorts those of
its documents into runs, in which a suffix is written without the prefix that it shares with the one before. Runs are
exchanged by anchor and merged with loser trees, which remember how much of a prefix two suffixes are known
to share and never compare it again. In the merged order, equal passages are next to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of an anchor; bytes of text that are searched for anchors together, whose suffixes are sorted together, and
#: whose suffixes go to one merge; trees that are merged side by side.
GRAM, PIECE, RUN, MERGED, TREES = 8, 1 << 18, 1 << 24, 10_000_000, 2048
MIX, FOLD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE = np.uint64((1 << 26) - 1)
#: Classes of grams whose frequency is counted, and how often an even share of all grams makes a class common.
CLASSES, COMMON = 1 << 16, 4


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place."""
    grams = np.ndarray(max(0, len(data) - GRAM + 1), "<u8", np.ascontiguousarray(data), strides=(1,)) * MIX
    grams ^= grams >> np.uint64(32)
    grams *= FOLD
    return grams ^ grams >> np.uint64(29)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def _anchored(data: np.ndarray, ends: np.ndarray, min_bytes: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, first, last, hash) of all anchors: the passages that start from ``first`` to ``last`` have this one.

    ``ends`` has the end of the document of each byte. An anchor has the least hash of its passage, the first if several do. Grams that
    are ``common`` in prose are taken only where there are no others, as each would bring very many suffixes to one merge."""
    hashes = _gram_hashes(data)
    rare_first = hashes >> np.uint64(1) | common[hashes & np.uint64(CLASSES - 1)].astype(np.uint64) << np.uint64(63)
    keys = rare_first & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_least_in_window(keys, min_bytes - GRAM + 1) & PLACE).astype(np.int64)
    whole = np.flatnonzero(np.arange(len(anchors)) + min_bytes <= ends[:len(anchors)])
    if not len(whole):
        return whole, whole, whole, hashes[:0]
    new = np.flatnonzero(np.r_[True, anchors[whole[1:]] != anchors[whole[:-1]]])
    anchor = anchors[whole[new]]
    return anchor, whole[new], whole[np.r_[new[1:], len(whole)] - 1], hashes[anchor]


def _surroundings(data: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, min_bytes: int) -> np.ndarray:
    """One row per anchor: the bytes from it on, then those before it, as far as its passages reach."""
    left = min_bytes - GRAM
    padded = np.r_[np.zeros(left, np.uint8), data, np.zeros(min_bytes, np.uint8)]
    out = np.zeros((len(anchor), -(-(min_bytes + left) // 8) * 8), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view
    out[:, :min_bytes] = view(padded, min_bytes)[anchor + left]
    out[:, min_bytes:min_bytes + left] = view(padded, left)[anchor]
    out[~_reached(out.shape[1], anchor - last, anchor - first, min_bytes)] = 0
    return out


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first bytes the rows of ``a`` and ``b`` share."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]).astype(np.int16)


def _reached(width: int, least: np.ndarray, most: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which bytes of each row the anchor's passages reach; all others are zero."""
    at, end, offset = np.arange(width), 2 * min_bytes - GRAM, np.arange(min_bytes)[:, None]
    after, before = at < min_bytes - offset, (at >= np.maximum(min_bytes, end - offset)) & (at < end)
    return after[least] | before[most]


def _pack(rows: np.ndarray, columns: list[np.ndarray], table: list[np.ndarray], min_bytes: int) -> bytes:
    """A sorted run, each row without the bytes that it shares with the row before.

    Numbers are written byte by byte, first bytes first, as these are much alike and so compress well."""
    known = np.r_[np.int16(0), _shared(rows[1:], rows[:-1])]
    rest = rows[(np.arange(rows.shape[1]) >= known[:, None]) & _reached(rows.shape[1], *columns[:2], min_bytes)]
    sizes = np.array([len(rows), rows.shape[1], len(table[0])], np.int64)
    numbers = (x.view(np.uint8).reshape(len(x), x.itemsize).T for x in (known, *columns, *table))
    return zstandard.compress(b"".join(x.tobytes() for x in (sizes, *numbers, rest)), 3)


def _unpack(packed: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(rows, bytes shared with the row before, columns) of a packed run; columns are least and most offset, place, document, row."""
    raw = zstandard.decompress(packed)
    n, width, docs = np.frombuffer(raw, np.int64, 3)
    at = 3 * 8

    def take(count: int, kind: type) -> np.ndarray:
        nonlocal at
        size = np.dtype(kind).itemsize
        found = np.frombuffer(raw, np.uint8, count * size, at).reshape(size, count)
        at += found.nbytes
        return np.ascontiguousarray(found.T).view(kind).reshape(count)

    known, least, most, place, doc = take(n, np.int16), take(n, np.int16), take(n, np.int16), take(n, np.int64), take(n, np.int32)
    ids, keys = take(docs, np.int64), take(docs, np.int64)
    columns, reached = np.zeros((width, n), np.uint8), _reached(width, least, most, min_bytes)
    rows = np.zeros((n, width), np.uint8)
    rows[reached & (np.arange(width) >= known[:, None])] = np.frombuffer(raw, np.uint8, offset=at)
    each = np.arange(n, dtype=np.int32)
    for i, column in enumerate(np.ascontiguousarray(rows.T)):  # a byte that was left out is as in the last row that has it
        columns[i] = column[np.maximum.accumulate(np.where(known <= i, each, 0))]
    return np.ascontiguousarray(columns.T), known, [least, most, place, ids[doc], keys[doc]]


class _LoserTrees:
    """Merges sorted runs of rows in many loser trees at once, one for each range of the order.

    Each run's next row has a code: how many words it has left after those that it shares with the row that was put out
    last, then the first of these words, then the run. Of two rows the one with the smaller code is smaller, and the other's
    code holds for it, too. Only if all but the runs are equal are the rows compared, from there on."""

    def __init__(self, rows: np.ndarray, shared: np.ndarray, starts: np.ndarray) -> None:
        self.rows, runs = rows, len(starts) - 1
        text = rows.view(f"S{rows.shape[1]}").ravel()
        trees = min(TREES, len(rows) // 64 + 1)
        cuts = np.sort(text[:: max(1, len(text) // (8 * trees))])[8::8]
        self.leaves = 1 << max(1, (runs - 1).bit_length())
        bounds = np.zeros((len(cuts) + 2, self.leaves), np.int64)
        for run in range(runs):
            low, high = starts[run], starts[run + 1]
            bounds[:, run] = np.r_[low, low + np.searchsorted(text[low:high], cuts), high]
        self.next, self.end = bounds[:-1].copy(), bounds[1:]
        self.run_bits = np.uint64(self.leaves.bit_length() - 1)
        # The longest words that leave room for the run and the number of words, of which one more stands for a run's end.
        size = next(n for n in range(7, 0, -1) if 8 * n + (-(-rows.shape[1] // n) + 1).bit_length() + int(self.run_bits) <= 64)
        self.size, self.count, self.word_bits = size, -(-rows.shape[1] // size), np.uint64(8 * size)
        self.words = np.ndarray(max(0, rows.size - 7), ">u8", rows, strides=(1,))  # eight bytes from each place
        self.codes = self._code(np.arange(len(rows)), np.where(shared < rows.shape[1], shared // size, self.count))
        self.ended = np.uint64(self.count + 1) << self.word_bits

    def _word(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Word ``at`` of each row, with zeros for what the last one lacks."""
        start, width = at * self.size, self.rows.shape[1]
        over = np.maximum(0, start + 8 - width)
        word = self.words[row * width + start - over].astype(np.uint64) << (8 * over).astype(np.uint64)
        return word >> np.uint64(64 - 8 * self.size)

    def _code(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The codes, without runs, of rows that share ``at`` words; 0 if they share all."""
        code = (self.count - at).astype(np.uint64) << self.word_bits | self._word(row, np.minimum(at, self.count - 1))
        return np.where(at < self.count, code, np.uint64(0))

    def _play(self, tree: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(winners, losers) of codes ``a`` against codes ``b``; the losers' codes then refer to the winners."""
        wins, loses = np.minimum(a, b), np.maximum(a, b)
        code = wins >> self.run_bits
        tied = np.flatnonzero((code == loses >> self.run_bits) & (code > 0) & (code < self.ended))
        if len(tied):
            runs = [(c[tied] & np.uint64(self.leaves - 1)).astype(np.int64) for c in (wins, loses)]
            p, q = (self.next[tree[tied], run] for run in runs)
            shared = _shared(self.rows[p], self.rows[q]).astype(np.int64)
            at = np.where(shared < self.rows.shape[1], shared // self.size, self.count)
            first, second = self._code(p, at), self._code(q, at)
            swap, base = first > second, code[tied] << self.run_bits
            runs = [np.where(swap, x, y).astype(np.uint64) for x, y in (runs[::-1], runs)]
            wins[tied], loses[tied] = base | runs[0], np.maximum(first, second) << self.run_bits | runs[1]
        return wins, loses

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """(places of the rows in order, bytes that each shares with the one before)."""
        trees, runs = np.arange(len(self.next)), np.arange(self.leaves)
        won = np.zeros((len(trees), 2 * self.leaves), np.uint64)
        for run in runs:
            more = self.next[:, run] < self.end[:, run]
            code = self._code(np.where(more, self.next[:, run], 0), np.zeros(len(trees), np.int64))
            won[:, self.leaves + run] = np.where(more, code, self.ended) << self.run_bits | np.uint64(run)
        losers = np.zeros((len(trees), self.leaves), np.uint64)
        for node in range(self.leaves - 1, 0, -1):
            won[:, node], losers[:, node] = self._play(trees, won[:, 2 * node], won[:, 2 * node + 1])
        first = np.r_[0, np.cumsum((self.end - self.next).sum(axis=1))]
        order = np.zeros(first[-1], np.int64)
        at, winner = first[:-1].copy(), won[:, 1]
        while True:
            going = winner >> self.run_bits < self.ended
            if not going.all():
                trees, winner, at = trees[going], winner[going], at[going]
            if not len(trees):
                break
            run = (winner & np.uint64(self.leaves - 1)).astype(np.int64)
            place = self.next[trees, run]
            order[at] = place
            at, place = at + 1, place + 1
            self.next[trees, run] = place
            code = np.where(place < self.end[trees, run], self.codes[np.minimum(place, len(self.codes) - 1)], self.ended)
            winner = code << self.run_bits | run.astype(np.uint64)
            node = run + self.leaves >> 1
            while node[0]:
                winner, losers[trees, node] = self._play(trees, winner, losers[trees, node])
                node >>= 1
        return order, np.concatenate([np.zeros(min(1, len(order)), np.int16), *(
            _shared(self.rows[order[i + 1:i + 1 + RUN // 256]], self.rows[order[i:i + RUN // 256][:len(order) - 1 - i]]) for i in range(0, len(order) - 1, RUN // 256))])


def _spans(keys: np.ndarray, starts: np.ndarray, lasts: np.ndarray, min_bytes: int) -> pa.RecordBatch:
    """(row, start, end) of the bytes covered by passages that begin from ``starts`` to ``lasts``, joined where they touch."""
    order = np.argsort(np.unique(keys, return_inverse=True)[1] << 32 | starts)  # by key and start, which has 31 bits at most
    keys, starts, ends = keys[order], starts[order], lasts[order] + min_bytes
    if len(keys):
        # Places count on from document to document, so that the farthest end so far never reaches the next one.
        base = np.cumsum(np.r_[0, keys[1:] != keys[:-1]]) * (int(ends.max()) + 1)
        farthest = np.maximum.accumulate(ends + base)
        new = np.flatnonzero(np.r_[True, (starts + base)[1:] > farthest[:-1]])
        keys, starts, ends = keys[new], starts[new], (farthest - base)[np.r_[new[1:], len(base)] - 1]
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts), pa.array(ends)], ["row", "start", "end"])


def _repeated(order: np.ndarray, shared: np.ndarray, rows: np.ndarray, columns: list[np.ndarray], min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(row keys, starts) of all passages that a document with a smaller id has too, from anchors in merged order."""
    least, most, place, ids, keys = (c[order] for c in columns)
    # Anchors that only one document has can't be in a repeated passage, and neither can one that shares
    # less with its neighbours than the part of each of its passages that follows it.
    group = np.flatnonzero(shared < GRAM)
    several = np.minimum.reduceat(ids, group) != np.maximum.reduceat(ids, group)
    near = np.maximum(shared, np.r_[shared[1:], 0]) >= min_bytes - most
    common = np.flatnonzero(np.repeat(several, np.diff(np.r_[group, len(order)])) & near)
    least, most, place, ids, keys, order = (c[common] for c in (least, most, place, ids, keys, order))
    if len(common):  # two rows share what all between them share
        shared = np.r_[0, np.minimum.reduceat(np.r_[shared[1:], 0], common)[:-1]]
    before, preceding = np.zeros(len(order), np.uint64), np.ascontiguousarray(rows[order, min_bytes:].T)
    found_keys, found_starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for offset in range(min_bytes - GRAM + 1):
        if offset:  # a hash of the bytes before the anchor
            before = (before + preceding[min_bytes - GRAM - offset] + np.uint64(1)) * MIX
            before ^= before >> np.uint64(32)
        follows = shared >= min_bytes - offset
        use = np.flatnonzero((least <= offset) & (offset <= most) & (follows | np.r_[follows[1:], False]))
        if not len(use):
            continue
        same = np.cumsum(~follows).astype(np.uint64)[use] * FOLD ^ before[use]
        by = np.argsort(same)
        use, same = use[by], same[by]
        new = np.flatnonzero(np.r_[True, same[1:] != same[:-1]])
        first = np.repeat(np.minimum.reduceat(ids[use], new), np.diff(np.r_[new, len(use)]))
        late = use[ids[use] > first]
        found_keys.append(keys[late])
        found_starts.append(place[late] - offset)
    return np.concatenate(found_keys), np.concatenate(found_starts)


class _Run:
    """Anchors of some documents, to be sorted and dealt out to merges."""

    def __init__(self, common: np.ndarray) -> None:
        self.common = common
        self.size, self.parts, self.ids, self.keys = 0, [], [], []

    def add(self, texts: list[tuple[int, int, int, bytes]], min_bytes: int) -> None:
        """Take in parts of texts (document, row key, place in the text, bytes)."""
        lengths = np.array([len(t[3]) for t in texts])
        data, stops = np.frombuffer(b"".join(t[3] for t in texts), np.uint8), np.cumsum(lengths)
        self.size += len(data)
        if len(data) < min_bytes:
            return
        anchor, first, last, hashes = _anchored(data, np.repeat(stops, lengths), min_bytes, self.common)
        text = np.searchsorted(stops, first, "right")
        place = anchor - (stops - lengths)[text] + np.array([t[2] for t in texts])[text]
        rows = _surroundings(data, anchor, first, last, min_bytes)
        self.parts.append((rows, (anchor - last).astype(np.int16), (anchor - first).astype(np.int16), place, (text + len(self.ids)).astype(np.int32), hashes))
        self.ids += [t[0] for t in texts]
        self.keys += [t[1] for t in texts]

    def dealt(self, merges: int, min_bytes: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs for each merge, and spans that are known to be repeated already."""
        if not self.parts:
            return
        rows, least, most, place, doc, hashes = (np.concatenate(c) for c in zip(*self.parts))
        ids, keys = np.array(self.ids, np.int64), np.array(self.keys, np.int64)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        rows, least, most, place, doc, hashes = (c[order] for c in (rows, least, most, place, doc, hashes))
        # Of equal surroundings only the first document's go on, so many copies don't burden one merge.
        new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1) | (least[1:] != least[:-1]) | (most[1:] != most[:-1])])
        first = np.repeat(np.minimum.reduceat(ids[doc], new), np.diff(np.r_[new, len(rows)])) if len(rows) else ids[doc]
        late = ids[doc] > first
        spans = _spans(keys[doc[late]], place[late] - most[late], place[late] - least[late], min_bytes)
        none = pa.nulls(len(spans), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(spans.column(0).to_numpy() % merges), none, *spans.columns], OUT)
        merge = (hashes >> np.uint64(32)).astype(np.int64) % merges
        kept = np.flatnonzero(~late)
        kept = kept[np.argsort(merge[kept], kind="stable")]
        cuts = np.flatnonzero(np.r_[True, merge[kept[1:]] != merge[kept[:-1]], True]) if len(kept) else []
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = kept[low:high]
            docs, at = np.unique(doc[part], return_inverse=True)
            run = _pack(rows[part], [least[part], most[part], place[part], at.astype(np.int32)], [ids[docs], keys[docs]], min_bytes)
            none = pa.nulls(1, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([merge[part[0]]]), pa.array([run], pa.binary()), none, none, none], OUT)


OUT = ["merge", "run", "row", "start", "end"]


def _common_grams(docs: DataFrame) -> np.ndarray:
    """Which classes of grams are far more frequent than others in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(CLASSES, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = text.encode()
                for at in range(0, len(text) - GRAM + 1, PIECE):
                    held.append((_gram_hashes(np.frombuffer(text[at:at + PIECE + GRAM - 1], np.uint8)) & np.uint64(CLASSES - 1)).astype(np.int64))
                    size += len(held[-1])
                    if size >= PIECE:
                        counts += np.bincount(np.concatenate(held), minlength=CLASSES)
                        held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(counts)], ["class", "count"])

    found = docs.select("text").mapInArrow(count, "class long, count long").groupBy("class").agg(F.sum("count")).collect()
    counts = np.zeros(CLASSES)
    for at, n in found:
        counts[at] = n
    return counts > COMMON * max(1, counts.mean())


def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """(row, start, end): the bytes of ``docs`` (id, row, text) that repeat a document with a smaller id; spans may overlap."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    merges = math.ceil(total / MERGED) or 1
    common = _common_grams(docs)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, texts, size = _Run(common), [], 0
        for batch in batches:
            for doc, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                for at in range(0, max(1, len(text) - min_bytes + 1), PIECE):
                    texts.append((doc, row, at, text[at:at + PIECE + min_bytes - 1]))
                    size += len(texts[-1][3])
                    if size >= PIECE:
                        run.add(texts, min_bytes)
                        texts, size = [], 0
                        if run.size >= RUN:
                            yield from run.dealt(merges, min_bytes)
                            run = _Run(common)
        if texts:
            run.add(texts, min_bytes)
        yield from run.dealt(merges, min_bytes)

    def merge(table: pa.Table) -> pa.Table:
        known = table.filter(table["run"].is_null()).select(OUT[2:])
        runs = [_unpack(run, min_bytes) for run in table["run"].drop_null().to_pylist()]
        if not runs:
            return known
        rows, shared = (np.concatenate([r[i] for r in runs]) for i in (0, 1))
        columns = [np.concatenate(c) for c in zip(*(r[2] for r in runs))]
        starts = np.cumsum([0, *(len(r[0]) for r in runs)])
        del runs
        order, shared = _LoserTrees(rows, shared, starts).merged()
        keys, places = _repeated(order, shared, rows, columns, min_bytes)
        return pa.concat_tables([known, pa.Table.from_batches([_spans(keys, places, places, min_bytes)])])

    runs = docs.select("id", "row", "text").mapInArrow(sort, "merge long, run binary, row long, start long, end long")
    return runs.groupBy("merge").applyInArrow(merge, "row long, start long, end long")


def remove_repeats(docs: DataFrame, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, spans) for each row of ``docs``: its text as UTF-8 bytes without all that earlier documents have too.

    A byte goes if it lies in ``min_bytes`` equal bytes that also start in a document with a smaller id; texts are compared
    as given, not as left. ``spans`` has the start and end of each stretch that is gone. Ids are whole numbers, and
    rows without one come first. Rows that share an id don't count as earlier than each other. A null text is empty,
    an empty table gives an empty result, and other columns aren't looked at."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), text.alias("text")).withColumn(
        "row", F.xxhash64("doc", "text"))
    spans = repeated_spans(rows, min_bytes).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, parts, joined, at = text.encode(), [], [], 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(span)
                for span in joined:
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, text[at:]]))
                gone.append(joined)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(gone, batch.schema.field("spans").type)],
                                             [id_col, "kept", "spans"])

    joined = rows.join(spans, "row", "left").select("doc", "text", "spans")
    schema = f"`{id_col}` {rows.schema['doc'].dataType.simpleString()}, kept binary, spans array<struct<start: long, end: long>>"
    return joined.mapInArrow(cut, schema)
