"""Every column of the text queries against plain Python, over small tables with nulls, ties and odd
values. All texts, addresses and credentials in here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from tidewater.llm import queries, secret_scan

PASSAGE = "this passage of more than fifty bytes stands in several of the documents"
TEXTS = [None, "", " \t\n", "Password: 'Ab3dEf9hK' é 😀 token=short", "😀 api_key = 0123456789abcdef0123456789abcdef0123", "AKIA" + "Z9" * 8 + " and AKIA12",
         PASSAGE, "before " + PASSAGE + " after", PASSAGE + " " + PASSAGE, "The cat, the CAT", "The cat, the CAT", "a " * 3000, "größer als ü"]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices("the cat sat on a mat with its hat".split(), k=rng.randint(0, 60))) for _ in range(150)]
    return [(3 * i, t, [None, "en", "de"][i % 3], [None, "web", "books", "news"][i % 4 if i % 3 else 1]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def dataset(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_shard_columns(spark, dataset, documents):
    got = {r.doc_id: r for r in queries.equal_shards(spark, dataset).collect()}
    assert len(got) == len(documents)
    for i, text, *_ in documents:
        raw = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(raw) + 16, zlib.crc32(raw), "bytes", None)
    for shard in {r.shard for r in got.values()}:
        slots = sorted(r.slot for r in got.values() if r.shard == shard)
        assert 0 <= shard < 40 and slots == list(range(len(slots)))


def test_likelihood_columns(spark, dataset, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of public vocabularies")
    got = {r.doc_id: r for r in queries.text_likelihood(spark, dataset).collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in documents}
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t, *_ in documents}
    train = [w for i, words in tokens.items() if not held_out[i] for w in words]
    counts = {w: train.count(w) for w in {w for words in tokens.values() for w in words}}
    whole = len(train) + len(set(train)) + 1
    for i, words in tokens.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held_out[i], len(words), sum(counts[w] > 0 for w in words), len(train))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in words))
        assert got[i].score < 0


def test_secret_columns(spark, dataset, documents):
    forms = [(kind, re.compile(pattern.replace("(?i:", "(?:"), re.A | (re.I if kind == "assign" else 0)), group, least)
             for kind, pattern, group, least in secret_scan.KNOWN_FORMS]
    got = {r.doc_id: r for r in queries.secret_spans(spark, dataset).collect()}
    assert len(got) == len(documents)
    for i, text, *_ in documents:
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, form, group, least) in enumerate(forms)
                 for m in form.finditer(text or "") if len(m[group]) >= least]
        base = [name for *_, name in sorted(found)]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(n == k for _, n, _ in found) for k in range(3)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("random")] == base


def test_mix_columns(spark, dataset, documents):
    got = {r.doc_id: r for r in queries.source_mix(spark, dataset).collect()}
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in documents}
    for i, _, _, source in documents:
        mine = [k for k, *_, s in documents if s == source]
        assert got[i]["size"] == sizes[i] and got[i].source_size == sum(sizes[k] for k in mine)
        assert got[i].taken in (0, sizes[i], 2 * sizes[i])
        assert abs(sum(got[k].taken for k in mine) - got[i].target) <= max(sizes[k] for k in mine)


def test_columns_of_texts_without_repeats(spark, dataset, documents):
    got = {r.doc_id: r for r in queries.unrepeated_texts(spark, dataset).collect()}
    earlier = set()
    for i, text, *_ in documents:
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        removed = np.zeros(len(raw) + 1, bool)
        for k, window in enumerate(windows):
            if window in earlier:
                removed[k:k + 50] = True
        earlier.update(windows)
        kept = bytes(b for b, gone in zip(raw, removed) if not gone)
        starts = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        assert tuple(got[i])[:5] == (i, len(raw), len(raw) - len(kept), starts, hashlib.sha256(kept).hexdigest())


def test_vector_columns(spark, tmp_path):
    rng = random.Random(6)
    vectors = {i: [rng.choice([-0.501, -0.25, 0.0, 0.1, 0.7]) for _ in range(4)] for i in range(0, 300, 2)}
    odd = {1: None, 3: [1.0, None, 0.0, 0.0], 5: [math.nan, 0.0, 0.0, 0.0], 7: [math.inf, 0.0, 0.0, 0.0], 350: [0.0, -math.inf, 0.0, 0.0]}
    spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r)[:4] for r in queries.nearest_vectors(spark, str(tmp_path)).collect())
    whole = {i: [math.floor(float(np.float32(x)) * 256) for x in v] for i, v in vectors.items()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert got == want


def test_page_columns(spark, tmp_path):
    article = "<html><body><nav><a href='/'>Home</a></nav><article><h1>Größe 😀</h1><p>This is the text of an article that we all have to read.</p></article></body></html>"
    pages = [(1, "http://a.example.net/en/x?y", article), (2, "HTTP://WWW.Example.COM/de/#a", None), (3, None, ""), (4, "x.org/fr/", "<p>"), (5, "http://b.org/fr/1", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    text = "Größe 😀\nThis is the text of an article that we all have to read."
    got = {r.page_id: tuple(r)[1:4] for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert got == {i: (url, text, len(text)) if i == 1 else (url, "", 0) for i, url, _ in pages}
    judged = {r.page_id: tuple(r)[1:5] for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert judged == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("www.example.com", "/de/", "example.com/de/", "block"),
                      3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("b.org", "/fr/1", "org/fr/", "allow")}
