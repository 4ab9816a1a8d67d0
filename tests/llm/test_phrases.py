"""Phrases against a plain count of all runs of words. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from tidewater.llm import phrases


def slow_collocations(rows, min_count, top):
    counts = Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    out = []
    for (lang, w), a in frequent.items():
        longer = [b for (other, v), b in frequent.items() if other == lang and len(v) > len(w)
                  and any(v[i:i + len(w)] == w for i in range(len(v)))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]], counts[lang, ()]))
    ranked = []
    for lang in sorted({r[0] for r in out}):
        rows = sorted(r[1:4] + r[4:] for r in out if r[0] == lang)[:top]
        ranked += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(rows)]
    return ranked


@pytest.mark.parametrize("bits,chunk,bitmap", [(64, 1 << 24, 1 << 27), (6, 200, 1 << 15)])
def test_phrases_match_a_plain_count(spark, monkeypatch, bits, chunk, bitmap):
    for name, value in (("PRINT_BITS", bits), ("CHUNK", chunk), ("BITMAP", bitmap)):  # few bits make many equal fingerprints
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(2)
    words = "the The of a new york times state of é New\x0bYork x, y. z! a;b a\tb".split(" ")
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "new york city hall " * 9)] * 3 + [("en", None), ("fr", ""), ("fr", " \t\n"), (None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, count int").repartition(5)
    got = phrases.collocations(docs, min_count=12, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 12, 40)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
