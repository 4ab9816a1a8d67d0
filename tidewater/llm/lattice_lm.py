"""Log-probabilities of texts under a subword lattice.

Every way to cut a word into pieces of a public vocabulary counts: a forward recursion in log
space adds up the chances of all of them. Words that the training texts hold are also pieces of
their own, with chances from their counts, so that the model knows the corpus and still gives
every string a chance. The pieces' chances are learned from the cuts of the distinct training words.
Texts in one language share few words with others, so each language can have word chances of its own.
The chance of a text is that of its words and its end, where a word that a text has used before is
likelier to come again in it.

Word counts meet the texts without a row for each word of each text: a task numbers the words
of a chunk of documents, each chunk asks once for each of its words, and gets one table back.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Words of a chunk, which bounds what a task holds.
CHUNK_WORDS = 4_000_000
#: Taken off each seen word's count and given to the piecewise chances of all words.
DISCOUNT = 0.75
#: How many words of a text weigh as much as the corpus in the chance of its next word.
TEXT_WORDS = 3000
WORD_START = "▁"
#: Passes over the distinct words that learn the pieces' chances, and what a piece's own chance counts there, in occurrences of an average one.
PASSES, OWN_CHANCE = 3, 0.01
#: Characters after which a word is cut, with no piece across the cut, and of the words whose lattices are held together.
LONG_WORD, GROUP_CHARS = 10_000, 1 << 19
#: Groups of training texts with word chances of their own.
GROUPS = 8


def load_pieces(path: str) -> dict[str, float]:
    """Natural log-chances of the pieces of a sentencepiece vocabulary, from its own scores.

    A unigram vocabulary's scores are log-chances already. Other vocabularies score pieces by
    rank, 0, -1, -2 and so on; a piece's chance then falls with its rank, as word frequencies do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(s == int(s) for s in scores.values()):
        worst = min(scores.values())
        ranks = {p: 1 - (worst if model.is_byte(i) else scores[p]) for i, p in zip(ids, scores)}
        scores = {p: -math.log(r + 2) for p, r in ranks.items()}
    whole = math.log(sum(map(math.exp, scores.values())))
    return {p: s - whole for p, s in scores.items()}


class Lattice:
    """Adds up the chances of all cuts of a word, for many words at a time.

    The pieces form a trie, which all places of the words walk down together; what they find are the
    arcs of the lattices. A character can also always be spelled by its bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.names = [p for p in pieces if not re.fullmatch(r"<0x[0-9A-F]{2}>", p)]
        self.scores = np.array([pieces[p] for p in self.names])
        self.bytes = [pieces.get(f"<0x{b:02X}>", min(pieces.values(), default=0.0)) for b in range(256)]
        nodes, steps = {"": 0}, {}
        for name in self.names:
            for end in range(1, len(name) + 1):
                node = nodes.setdefault(name[:end], len(nodes))
                steps[nodes[name[:end - 1]] << 21 | ord(name[end - 1])] = node
        self.steps = np.array(sorted(steps) + [np.iinfo(np.int64).max])
        self.nodes = np.array([steps[k] for k in sorted(steps)] + [0])
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[n] for n in self.names]] = np.arange(len(self.names))

    def _arcs(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """(first and last place of each text, depth of each place, from, to, piece and score of each arc)."""
        flat = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        last = np.cumsum(lengths + 1) - 1
        depth = np.arange(len(flat)) - np.repeat(last - lengths, lengths + 1)
        inside = np.ones(len(flat), bool)
        inside[last] = False
        at = np.flatnonzero(inside)
        codes, code = np.unique(flat[at], return_inverse=True)
        spelled = np.array([sum(self.bytes[b] for b in chr(c).encode()) for c in codes])[code]
        found = [(at, at + 1, np.full(len(at), -1), spelled)]
        node, size = np.zeros(len(at), np.int64), 0
        while len(at):
            key = node << 21 | flat[at + size]
            step = np.searchsorted(self.steps, key)
            there = (self.steps[step] == key) & inside[at + size]
            at, node, size = at[there], self.nodes[step[there]], size + 1
            piece = self.piece[node]
            whole = piece >= 0
            found.append((at[whole], at[whole] + size, piece[whole], self.scores[piece[whole]]))
        return last - lengths, last, depth, *map(np.concatenate, zip(*found))

    @staticmethod
    def _add_up(sums: np.ndarray, source: np.ndarray, target: np.ndarray, score: np.ndarray, level: np.ndarray) -> None:
        """Sets each target to the log-sum over its arcs, level by level, so that sources are always complete."""
        order = np.lexsort((target, level))
        source, target, score = source[order], target[order], score[order]
        for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(level[order])) + 1):
            here = slice(part[0], part[-1] + 1)
            heads = np.flatnonzero(np.diff(target[here], prepend=-1))
            sums[target[here][heads]] = np.logaddexp.reduceat(sums[source[here]] + score[here], heads)

    def _groups(self, words: list[bytes]) -> Iterator[tuple[list[int], list[str]]]:
        """Bounded groups of (number of the word, text of it or of its part)."""
        owners, texts, held = [], [], 0
        for number, word in enumerate(words):
            text = WORD_START + word.decode("utf-8", "replace") if word else ""
            for start in range(0, len(text), LONG_WORD):
                owners.append(number)
                texts.append(text[start:start + LONG_WORD])
                held += len(texts[-1])
                if held >= GROUP_CHARS:
                    yield owners, texts
                    owners, texts, held = [], [], 0
        if texts:
            yield owners, texts

    def log_chances(self, words: list[bytes]) -> np.ndarray:
        """The natural log of each word's marginal chance; the empty word stands for a text's end."""
        chances = np.array([0.0 if w else self.bytes[0] for w in words])
        for owners, texts in self._groups(words):
            _, last, depth, start, end, _, score = self._arcs(texts)
            forward = np.zeros(len(depth))
            self._add_up(forward, start, end, score, depth[end])
            np.add.at(chances, owners, forward[last])
        return chances

    def expected_pieces(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in ``words``, over all cuts by their chances."""
        times = np.zeros(len(self.names))
        for _, texts in self._groups(words):
            first, last, depth, start, end, piece, score = self._arcs(texts)
            forward, backward = np.zeros(len(depth)), np.zeros(len(depth))
            self._add_up(forward, start, end, score, depth[end])
            self._add_up(backward, end, start, score, -depth[start])
            whole = np.repeat(forward[last], last - first + 1)
            named = piece >= 0
            share = np.exp(forward[start] + score + backward[end] - whole[start])[named]
            times += np.bincount(piece[named], share, len(times))
        return times


def learn_pieces(words: DataFrame, pieces: dict[str, float], passes: int = PASSES) -> dict[str, float]:
    """Log-chances of ``pieces`` that make the distinct ``words`` (word binary) likelier with each pass.

    Each word counts once, as new words resemble the many seldom ones. A piece's own chance counts a
    little too, so that none becomes impossible. What is collected is one number for each piece.
    """
    learnt = pieces
    for _ in range(passes):
        lattice = words.sparkSession.sparkContext.broadcast(Lattice(learnt))

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            times = sum(lattice.value.expected_pieces(batch.column(0).to_pylist()) for batch in batches)
            found = np.flatnonzero(times)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(found, pa.int64()), "times": pa.array(np.atleast_1d(times)[found], pa.float64())})

        counted = words.mapInArrow(count_pieces, "piece long, times double").groupBy("piece").agg(F.sum("times").alias("times")).collect()
        times = {lattice.value.names[r.piece]: r.times for r in counted}
        own = OWN_CHANCE * len(pieces)
        whole = sum(times.values()) + own
        # Rounded, as sums of fractions depend on their order in the last digits.
        learnt = {p: round(math.log((times.get(p, 0.0) + own * math.exp(s)) / whole), 6) for p, s in pieces.items()}
    return learnt


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The log of the gamma function for positive numbers, by Stirling's series from 8 on."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def seen_chance(seen: np.ndarray, total: int, distinct: int, otherwise: np.ndarray) -> np.ndarray:
    """Log-chances of words ``seen`` so often among ``total``, with what is taken off their counts given to ``otherwise``."""
    if not total:
        return otherwise
    with np.errstate(divide="ignore"):
        # Added as logs, as a piecewise chance can be too small for a float.
        return np.logaddexp(np.log(np.maximum(seen - DISCOUNT, 0)), otherwise + math.log(DISCOUNT * distinct)) - math.log(total)


def text_chance(chance: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log-chances of a text whose distinct words occur ``times``; ``chance`` has a row for each model and a column for each word.

    Each word comes from the corpus or repeats one of the text so far, which counts for more the
    longer the text is; the product over all words does not depend on their order.
    """
    total = chance.sum(axis=1) + len(times) * math.log(TEXT_WORDS)
    again = times > 1
    weight = TEXT_WORDS * np.exp(chance[:, again])
    total += (log_gamma(weight + times[again]) - log_gamma(weight + 1)).sum(axis=1)
    return total + math.lgamma(TEXT_WORDS) - math.lgamma(TEXT_WORDS + int(times.sum()))


def training_groups(rows: DataFrame) -> tuple[Column, list[int]]:
    """The number of each row's group, and how many training texts each has. The largest groups count alone, all others as one."""
    sizes = rows.where(~F.col("held_out")).groupBy("kind").count()
    named = sizes.orderBy(F.desc("count"), "kind").limit(GROUPS - 1).collect()
    number = F.lit(len(named))
    for i, row in enumerate(named):
        number = F.when(F.col("kind").eqNullSafe(F.lit(row["kind"])), i).otherwise(number)
    texts = [row["count"] for row in named]
    rest = (sizes.agg(F.sum("count")).first()[0] or 0) - sum(texts)
    return number, texts + [rest] if rest or not texts else texts


CHUNKS = "chunk long, id {}, held_out boolean, words binary, counts binary, word binary, number int, seen array<long>"


def number_words(docs: DataFrame, groups: int) -> DataFrame:
    """Documents and words of each chunk, from ``docs`` (id, text binary, held_out, kind int).

    A document's row has its distinct words by number and how often each occurs, a word's row its
    number and how often the chunk's training texts of each kind have it. The empty word is a text's end.
    """
    schema = CHUNKS.format(docs.schema["id"].dataType.simpleString())
    kind = pa.schema([("chunk", pa.int64()), ("id", pa.null()), ("held_out", pa.bool_()), ("words", pa.binary()), ("counts", pa.binary()), ("word", pa.binary()), ("number", pa.int32()), ("seen", pa.list_(pa.int64()))])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names = count(TaskContext.get().partitionId() << 32)
        numbers: dict[bytes, int] = {}
        seen, chunk, held, id_type = np.zeros((1024, groups), np.int64), next(names), 0, None

        def batch_of(size: int, **columns: pa.Array) -> pa.RecordBatch:
            arrays = [columns.get(f.name, pa.nulls(size, id_type if f.name == "id" else f.type)) for f in kind]
            return pa.RecordBatch.from_arrays(arrays, kind.names)

        def words_of_chunk() -> Iterator[pa.RecordBatch]:
            words = list(numbers)
            for start in range(0, len(words), 1 << 16):
                part = words[start:start + (1 << 16)]
                counts = pa.ListArray.from_arrays(np.arange(0, len(part) * groups + 1, groups, np.int32), seen[start:start + len(part)].ravel())
                yield batch_of(len(part), chunk=pa.array([chunk] * len(part), pa.int64()), word=pa.array(part, pa.binary()),
                               number=pa.array(range(start, start + len(part)), pa.int32()), seen=counts)

        for batch in batches:
            id_type = batch.column(0).type
            rows, place = [], []
            for text, held_out, kind_of in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = text.as_py().lower().split()
                words.append(b"")
                found = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
                distinct, times = np.unique(found, return_counts=True)
                if len(numbers) > len(seen):
                    seen = np.r_[seen, np.zeros((max(len(seen), len(numbers) - len(seen)), groups), np.int64)]
                if not held_out:
                    seen[distinct, kind_of] += times
                rows.append((distinct.tobytes(), times.astype(np.int32).tobytes()))
                place.append(chunk)
                held += len(words)
                if held >= CHUNK_WORDS:
                    yield from words_of_chunk()
                    numbers, seen, chunk, held = {}, np.zeros((1024, groups), np.int64), next(names), 0
            yield batch_of(len(rows), chunk=pa.array(place, pa.int64()), id=batch.column(0), held_out=batch.column(2),
                           words=pa.array([r[0] for r in rows], pa.binary()), counts=pa.array([r[1] for r in rows], pa.binary()))
        if numbers:
            yield from words_of_chunk()

    return docs.mapInArrow(chunks, schema)


def score_texts(docs: DataFrame, pieces: dict[str, float], held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                group_col: str | None = None) -> DataFrame:
    """Scores every row of ``docs`` by a model that learns from those where ``held_out`` is false.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are the words
    and the end of each text, ``n_known`` of which the training texts have; ``base_score`` is the log10
    chance under add-one counts and ``score`` that under the lattice. With ``group_col``, such as the
    language, each group of training texts has word chances of its own, and a text's chance is added
    up over all groups, whatever its own is. ASCII letters are compared in lower case. A null text counts as
    empty, which is one end; a null ``held_out`` as false; a null group is a group; repeated rows are scored,
    and learned from, each. Without training texts only the vocabulary's chances count.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), (F.col(group_col) if group_col else F.lit(0)).alias("kind"))
    kind, texts_of = training_groups(rows)
    groups = range(len(texts_of))
    weights = np.log(np.array(texts_of) / sum(texts_of)) if sum(texts_of) else np.zeros(1)
    parts = stored(number_words(rows.withColumn("kind", kind), len(groups)), "lm-chunks")

    by_word = parts.where("word is not null").groupBy("word").agg(*(F.sum(F.col("seen")[i]).alias(f"seen{i}") for i in groups))
    words = stored(by_word.select("word", F.array(*(f"seen{i}" for i in groups)).alias("seen")), "lm-words")
    known = words.where(F.exists("seen", lambda n: n > 0))
    lattice = docs.sparkSession.sparkContext.broadcast(Lattice(learn_pieces(known.where("word != X''").select("word"), pieces)))
    sums = known.agg(F.count("*"), *(F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in groups), *(F.count_if(F.col("seen")[i] > 0) for i in groups)).first()
    distinct, totals, distincts = sums[0], sums[1:len(groups) + 1], sums[len(groups) + 1:]
    total = sum(totals)
    base_whole = math.log10(total + distinct + 1)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = lattice.value.log_chances(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())], ["word", "seen", "chance"])

    spelled = words.mapInArrow(spell, "word binary, seen array<long>, chance double")
    table = parts.where("word is not null").select(F.col("chunk").alias("word_chunk"), "number", "word").join(spelled, "word").drop("word")

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words["number"].to_numpy())
        by_group = words["seen"].combine_chunks().flatten().to_numpy().reshape(-1, len(groups))[order].T
        seen = by_group.sum(axis=0)
        base = np.log10(seen + 1) - base_whole
        overall = seen_chance(seen, total, distinct, words["chance"].to_numpy()[order])
        chance = np.stack([seen_chance(by_group[i], totals[i], distincts[i], overall) for i in groups])
        result = []
        for numbers, counts in zip(texts["words"].to_pylist(), texts["counts"].to_pylist()):
            at, times = np.frombuffer(numbers, np.int32), np.frombuffer(counts, np.int32)
            whole = np.logaddexp.reduce(weights + text_chance(chance[:, at], times))
            result.append((int(times.sum()), int(times[seen[at] > 0].sum()), float(times @ base[at]), float(whole) / math.log(10)))
        n, known, base_scores, scores = zip(*result) if result else ((), (), (), ())
        return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "train_tokens": pa.array([total] * len(n), pa.int64()), "base_score": pa.array(base_scores, pa.float64()), "score": pa.array(scores, pa.float64())})

    texts = parts.where("word is null").select("chunk", "id", "held_out", "words", "counts")
    scored = texts.groupBy("chunk").cogroup(table.groupBy("word_chunk")).applyInArrow(
        score, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
