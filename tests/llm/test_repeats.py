"""Repeated passages against a plain search for all of them. All texts are made up."""

import random

import numpy as np
import pytest

from tidewater.llm import repeats


def slow_removal(rows, size):
    first = {}
    for doc, text in rows:
        for i in range(len(text) - size + 1):
            first[text[i:i + size]] = min(first.get(text[i:i + size], doc), doc)
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text) + 2, int)
        for i in range(len(text) - size + 1):
            if first[text[i:i + size]] < doc:
                gone[i + 1:i + size + 1] = 1
        edges = np.flatnonzero(np.diff(gone))
        out.append((doc, bytes(b for b, g in zip(text, gone[1:]) if not g), tuple(map(tuple, edges.reshape(-1, 2).tolist()))))
    return sorted(out)


def made_up(rng):
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(6)]
    texts = [prose(rng.randint(0, 30)) + rng.choice(shared)[rng.randrange(40):] + prose(rng.randint(0, 20)) + rng.choice(shared) for _ in range(60)]
    texts += [texts[3]] * 20 + ["a" * 300, "a" * 70, "ba" * 90, "", "x" * 49, "x" * 50, "x" * 50, "\0" * 80, "\0" * 60 + "a" * 55]
    texts += [shared[0][-45:] + "é" + shared[1][:60], prose(2000) + shared[2] * 3]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    texts = made_up(rng)
    ids = rng.sample(range(-500, 500), len(texts))
    ids[7] = ids[8]
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string").repartition(7)
    got = [(r.doc_id, bytes(r.kept), tuple((s.start, s.end) for s in r.spans)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == slow_removal([(i, (t or "").encode()) for i, t, _ in rows], 50)


def test_runs_merge_in_order_with_shared_prefixes():
    rng = np.random.default_rng(3)
    rows = rng.integers(97, 99, (3000, 16), dtype=np.uint8)
    runs = [np.sort(part.copy().view("S16").ravel()).view(np.uint8).reshape(-1, 16) for part in np.split(rows, [10, 11, 900, 2000])]
    shared = np.concatenate([np.r_[np.int16(0), repeats._shared(r[1:], r[:-1])] for r in runs])
    joined = np.concatenate(runs)
    order, known = repeats._LoserTrees(joined, shared, np.cumsum([0, *map(len, runs)])).merged()
    merged = joined[order]
    assert merged.tobytes() == np.sort(rows.copy().view("S16").ravel()).tobytes()
    assert known[0] == 0 and (known[1:] == repeats._shared(merged[1:], merged[:-1])).all()


def test_only_rows_with_equal_next_words_are_compared_in_a_merge(monkeypatch):
    compared, shared = [], repeats._shared
    monkeypatch.setattr(repeats, "_shared", lambda a, b: compared.append(len(a)) or shared(a, b))
    rows = np.random.default_rng(5).permutation(3000).astype(">u4").view(np.uint8).reshape(-1, 4).repeat(4, axis=1)[:, :16].copy()
    runs = [np.sort(part.copy().view("S16").ravel()).view(np.uint8).reshape(-1, 16) for part in np.split(rows, 6)]
    known = np.concatenate([np.r_[np.int16(0), shared(r[1:], r[:-1])] for r in runs])
    order, _ = repeats._LoserTrees(np.concatenate(runs), known, np.arange(0, 3001, 500)).merged()
    assert sorted(order) == list(range(3000))
    assert sum(compared) < 2 * len(rows)  # the bytes shared in the result are one look at each row


def test_long_texts_are_searched_in_overlapping_pieces():
    rng = random.Random(1)
    text = bytes(rng.choice(b"abcd") for _ in range(5000))
    whole, cut = (repeats._Run(np.zeros(repeats.CLASSES, bool)) for _ in range(2))
    whole.add([(1, 1, 0, text)], 50)
    cut.add([(1, 1, at, text[at:at + 1000 + 49]) for at in range(0, 4951, 1000)], 50)
    covered = lambda run: {(p - o) for _, least, most, place, *_ in run.parts for lo, hi, p in zip(least, most, place) for o in range(lo, hi + 1)}
    assert covered(whole) == covered(cut) == set(range(4951))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
