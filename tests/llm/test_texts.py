"""Text operators against brute force and held-out accuracy. All texts, addresses, web pages and
secrets in here are made up for the tests."""

import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import decontamination, html_text, lattice_lm, quality, secret_scan, url_filter, vector_search


def test_urls_get_the_longest_rule(spark):
    rules = spark.createDataFrame([("net", "/", False), ("b.net", "/en/", True), ("org", "/x", False)], "host string, path string, allow boolean")
    urls = {"http://a.B.net/en/1?q": ("a.b.net", "/en/1", "b.net/en/", "allow"), "http://ab.net/en/": ("ab.net", "/en/", "net/", "block"),
            "http://b.net": ("b.net", "", None, "allow"), "http://org/xy#z": ("org", "/xy", "org/x", "block"),
            "b.net/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://http://b.net/": ("http:", "//b.net/", None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_equal_digests_are_told_apart_by_their_strings(monkeypatch):
    known = object.__new__(url_filter.RuleArray)
    known.digests, known.ends = np.array([4, 4, 9]), np.array([1, 2, 3])
    known.strings, known.allow = np.frombuffer(b"abc", np.uint8), np.array([0, 1, 0])
    assert list(known.find(np.array([4, 4, 5]), lambda i: b"bzb"[i:i + 1])) == [(0, True)]


def test_page_text_is_the_article():
    page = """<html><head><title>T</title><script>var x="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>A &amp; B</h1><p>Short.<p>This is the text of an article, and it has <b>bold</b>\n words for all of us to read.</p></article>
    <div class="comments"><p>This is what a reader has to say about the article, and it is not for the text.</p></div>
    <footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nShort.\nThis is the text of an article, and it has bold words for all of us to read."
    assert html_text.main_text(None) == html_text.main_text("<nav><a>x</a></nav>") == ""


def test_names_around_an_article_do_not_hide_it():
    text = "This is the text of an article, and it has more than enough words for all of us to read."
    other = f"<p>{text.replace('article', 'comment')}</p>"
    for name in ("has-sidebar", "no-ads", "sidebar", "widget"):
        page = f'<div class="page {name}"><article><h2 id="social-history">Clubs</h2><h2 id="menu">Food</h2><p>{text}</p></article>{{}}</div>'
        for around in ("", f'<div class="comments"><article>{other}</article></div>', f"<aside><article>{other}</article></aside>",
                       f'<div class="big Cookie-Banner">{other}</div>'):
            assert html_text.main_text(page.format(around)) == f"Clubs\nFood\n{text}"
    assert html_text.main_text(f'<div class="has-sidebar" id="ad-hoc"><p>{text}</p></div>') == text


@pytest.mark.parametrize("text", [
    "Утром жители города вышли на набережную, чтобы увидеть первый весенний ледоход, который начался раньше обычного.",
    "今年の春は例年より早く川の氷が解け始めたので、朝から多くの市民が岸辺に集まって景色を眺めていた。",
    "Wczesnym rankiem mieszkańcy miasta wyszli nad rzekę, żeby zobaczyć pierwsze wiosenne pękanie lodu, które zaczęło się wcześniej.",
    "De manhã cedo os moradores da cidade foram até o rio ver o gelo, que começou a derreter mais cedo do que todos esperavam.",
])
def test_text_in_other_languages_stays(text):
    links = '<p><a href="/">' + text[:30] + "</a></p>"
    assert html_text.main_text(f"<nav>{text}</nav>{links}<div><p>{text}</p><p>{text}</p></div>{links}") == f"{text}\n{text}"
    linked = text[:30].strip()  # part of the article, as it stands inside
    assert html_text.main_text(f"<article>{links}<p>{text}</p>{links}</article>") == f"{linked}\n{text}\n{linked}"


def test_long_lists_beside_known_text_go():
    text = "This is the text of an article, and it has more than enough words for all of us to read. " * 3
    tags = "Boats Bridges Canals Cranes Docks Ferries Harbours Lighthouses Locks Piers Ports Quays Ships"
    assert html_text.main_text(f"<div><p>{text}</p></div><div>{tags}</div>") == text.strip()


def test_short_blocks_follow_their_neighbours():
    page = (0, "page")
    assert html_text.second_pass([False, None, None, True, None], [page] * 5) == [False, False, True, True, True]


@pytest.fixture
def fitted_on(monkeypatch):
    """The number of documents that each latent space was fitted on."""
    counts, fit = [], decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda coded, *rest: counts.append(coded.count()) or fit(coded, *rest))
    return counts


def test_benchmark_search_learns_from_every_document(spark, fitted_on):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("which river runs through the old town "), "id").alias("text"))
    benchmark = spark.createDataFrame([(1, "which river runs through the old town")], "item_id long, text string")
    assert decontamination.find_passages(docs, benchmark).count() == 25_000
    assert fitted_on == [25_000]


def test_the_corpus_stage_without_benchmark_passages_learns_from_every_document(spark, scratch, fitted_on):
    text = F.when(F.col("id") % 5 == 0, "which river runs through the old town").otherwise("bread is baked here before the sun is up")
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    spark.createDataFrame([(1, "which river runs through the old town")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).where("doc_id % 5 = 0").count() == 0
    assert fitted_on == [25_000]


def test_passage_products_equal_the_matrix_product():
    rng = np.random.default_rng(3)
    rows = [rng.integers(-1, 9, n).astype(np.int32) for n in (0, 1, 16, 700, 33, 0)] + [np.full(40, -1, np.int32)]
    weights, basis = rng.random(9), rng.standard_normal((9, 4))
    halves = [r[at:at + decontamination.HALF_WORDS] for r in rows for at in range(0, max(1, len(r)), decontamination.HALF_WORDS)]
    matrix = np.stack([np.bincount(h[h >= 0], minlength=9) for h in halves]) * weights
    assert np.allclose(decontamination.gram_product(rows, weights, basis), matrix.T @ (matrix @ basis), rtol=1e-4, atol=1e-3)
    assert not decontamination.gram_product(rows[-2:], weights, basis).any()


def test_known_and_random_secrets(spark):
    rng = random.Random(1)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    token = lambda n: "".join(rng.choice(symbols) for _ in range(n))
    plain = "the configuration_of_the_service is_written_in_a_file and customer_account_identifier names it ".split()
    samples = spark.createDataFrame([(token(30), True) for _ in range(300)] + [(w, False) for w in plain * 60], "text string, secret boolean")
    ratios = secret_scan.random_strings_ratio(samples)
    hidden = token(32)
    texts = [f"é Password: '{token(9)}' api key=x secret=short", f"see {hidden} here", "customer_account_identifier_of_the_service", None, "",
             "ab12" * 8 + " AKIA" + "Z9" * 6, "token=abc token = " + token(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(secret_scan.KNOWN_FORMS[0][1].replace("(?i:", "(?:"), re.I | re.A)
    for r in secret_scan.scan_secrets(docs, ratios).collect():
        text = r.text or ""
        want = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(k, m.start(), m.end()) for k, p in (("access", "AKIA[A-Z0-9]{12,}"), ("hex", "[0-9a-f]{32,}")) for m in re.finditer(p, text)]
        assert [tuple(s) for s in r.known_secrets] == sorted(want, key=lambda s: s[1])
        assert [text[s.start:s.end] for s in r.secrets if s.kind == "random"] == ([hidden] if r.doc_id == 1 else [])


def test_short_keys_are_found_and_identifiers_are_not(spark):
    rng = random.Random(4)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(symbols, k=n)) for n in range(12, 41) for _ in range(20)]
    words = "customer account order payment service request handler number address shipping invoice total value index table column".split()
    names = ["_".join(rng.sample(words, 3)) for _ in range(300)] + [w + "".join(map(str.title, rng.sample(words, 2))) for w in words * 10]
    samples = [(k, True) for k in keys[::2]] + [(n, False) for n in names[::2] for _ in range(5)]
    ratios = secret_scan.random_strings_ratio(spark.createDataFrame(samples, "text string, secret boolean"))
    tried = keys[1::2] + names[1::2] + ["-" * 80, "=" * 80, "+-" * 40]
    docs = spark.createDataFrame([(t, "is " + t + ", here") for t in tried], "string string, text string")
    found = {r.string for r in secret_scan.scan_secrets(docs, ratios).collect() if [(s.start, s.end) for s in r.secrets] == [(3, 3 + len(r.string))]}
    assert len(found & set(keys)) > 0.9 * len(keys[1::2])
    assert len(found - set(keys)) < 0.02 * len(names[1::2])


def test_long_texts_full_of_strings_are_scanned_in_one_pass(spark):
    # Made up: identifiers with a random-looking key after every hundredth.
    word, key = "customer_account_identifier", "zQ9xK2vB7wJ4pR8tY1mN"
    text = "é " + " ".join(key if i % 100 == 99 else word for i in range(20_000))
    ratios = secret_scan.random_strings_ratio(spark.createDataFrame([(key, True), (word, False)] * 50, "text string, secret boolean"))
    started = time.monotonic()
    row, = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).collect()
    assert time.monotonic() - started < 60
    assert [(s.start, s.end) for s in row.secrets] == [m.span() for m in re.finditer(key, text)]


def all_cuts(text, pieces, spell):
    """(chance, pieces) of every way to cut ``text``."""
    if not text:
        yield 1.0, ()
        return
    starts = [(p, math.exp(s)) for p, s in pieces.items() if len(p) < 6 and text.startswith(p)] + [("", math.exp(sum(spell[b] for b in text[0].encode())))]
    for piece, chance in starts:
        for rest, others in all_cuts(text[len(piece) or 1:], pieces, spell):
            yield chance * rest, (piece, *others)


PIECES = {"▁": -1.0, "▁a": -2.0, "a": -2.0, "ab": -2.5, "b": -3.0, "ba": -3.5, "c": -4.0, "ü": -4.5, "<0x00>": -5.0, "<0xC3>": -6.0}


def test_lattice_adds_up_all_cuts(monkeypatch):
    lattice = lattice_lm.Lattice(PIECES)
    words = ["a", "ab", "abab", "", "bü", "cab\0", "▁a", "aabba"]
    cuts = [list(all_cuts("▁" + w, PIECES, lattice.bytes)) for w in words]
    want = [math.log(sum(c for c, _ in ways)) if w else -5.0 for w, ways in zip(words, cuts)]
    expected = dict.fromkeys(lattice.names, 0.0)
    for word, ways in zip(words, cuts):
        for chance, used in ways if word else ():
            for piece in filter(None, used):
                expected[piece] += chance / sum(c for c, _ in ways)
    for size in (1 << 19, 3):  # all words together, and in small groups
        monkeypatch.setattr(lattice_lm, "GROUP_CHARS", size)
        assert lattice.log_chances([w.encode() for w in words]) == pytest.approx(want)
        assert lattice.expected_pieces([w.encode() for w in words]) == pytest.approx([expected[n] for n in lattice.names])
    assert np.isfinite(lattice.log_chances([b"x" * 25_000, b"\xff\xfe"])).all()


def test_words_of_a_text_come_again():
    chances, text = {"a": 0.5, "b": 0.01, "c": 1e-300}, "abacccab"
    want = 0.0
    for i, word in enumerate(text):
        want += math.log((lattice_lm.TEXT_WORDS * chances[word] + text[:i].count(word)) / (lattice_lm.TEXT_WORDS + i))
    times = np.array([text.count(w) for w in chances], np.int32)
    assert lattice_lm.text_chance(np.log([list(chances.values())]), times) == pytest.approx([want])


def test_learned_pieces_make_words_likelier(spark):
    words = spark.createDataFrame([(bytearray(w),) for w in (b"abab", b"ab", b"cab")], "word binary")
    learnt = lattice_lm.learn_pieces(words, PIECES)
    chance = lambda pieces: lattice_lm.Lattice(pieces).log_chances([b"abab", b"ab", b"cab"]).sum()
    assert chance(learnt) > chance(PIECES) and learnt["ab"] > learnt["ba"]
    assert all(math.isfinite(s) for s in lattice_lm.learn_pieces(words.limit(0), PIECES).values())


@pytest.mark.parametrize("groups", [None, "lang"])
def test_text_scores_match_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(lattice_lm, "CHUNK_WORDS", 5)
    monkeypatch.setattr(lattice_lm, "GROUPS", 3)
    rows = [("The cat the", "x"), ("cat dog cat cat", "x"), (None, None), ("", "y"), ("bird " * 30, "x"), ("the", None), ("le chat", "y"), ("le", "z"), ("the", None)]
    docs = spark.createDataFrame([(i, t, g, "kept out") for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in lattice_lm.score_texts(docs, PIECES, F.col("doc_id") == 1, group_col=groups).collect()}
    texts = [(t or "").lower().split() + [""] for t, _ in rows]
    train = [w for i, t in enumerate(texts) if i != 1 for w in t]
    total, distinct = len(train), len(set(train))
    # The two largest groups count alone: texts without a language, and x, which comes before y with as many.
    group_of = [0 if g is None else 1 if g == "x" else 2 for _, g in rows] if groups else [0] * len(rows)
    learnt = lattice_lm.learn_pieces(spark.createDataFrame([(bytearray(w.encode()),) for w in set(train) if w], "word binary"), PIECES)
    lattice = lattice_lm.Lattice(learnt)

    def chance(word, seen, otherwise):
        return (max(seen.count(word) - 0.75, 0) + 0.75 * len(set(seen)) * otherwise) / len(seen)

    for i, words in enumerate(texts):
        base = sum(math.log10((train.count(w) + 1) / (total + distinct + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in train for w in words), total)
        assert got[i].base_score == pytest.approx(base)
        whole = 0.0
        for group in set(group_of):
            members = [t for k, t in enumerate(texts) if group_of[k] == group and k != 1]
            seen, product = [w for t in members for w in t], len(members) / (len(texts) - 1)
            for n, word in enumerate(words):
                fresh = chance(word, seen, chance(word, train, math.exp(lattice.log_chances([word.encode()])[0])))
                product *= (lattice_lm.TEXT_WORDS * fresh + words[:n].count(word)) / (lattice_lm.TEXT_WORDS + n)
            whole += product
        assert got[i].score == pytest.approx(math.log10(whole), rel=1e-6)


def test_texts_without_training_texts_are_scored(spark):
    docs = spark.createDataFrame([(1, "ab a"), (2, None)], "doc_id long, text string")
    got = lattice_lm.score_texts(docs, PIECES, F.lit(True), group_col="text").collect()
    assert len(got) == 2 and all(r.n_known == 0 and math.isfinite(r.score) for r in got)
    assert lattice_lm.score_texts(docs.limit(0), PIECES, F.lit(True)).count() == 0


def test_ordinal_grades_on_held_out_texts():
    rng = random.Random(2)
    common = [f"word{i}" for i in range(300)]

    def text(grade):
        words = rng.choices(common, k=80) + {0: ["BUY!!"] * 20, 1: ["nasty"], 2: []}[grade]
        rng.shuffle(words)
        return quality.features(" ".join(words).encode())

    grades = np.array([i % 3 for i in range(1500)])
    rows = [text(g) for g in grades]
    model = quality.fit_ordinal(rows[:1200], grades[:1200], 3)
    above = model.above(np.array([model.weights[r].sum() for r in rows[1200:]]))
    assert (np.diff(model.thresholds) > 0).all() and (above[:, 0] >= above[:, 1]).all()
    assert ((above > 0.5).sum(axis=1) == grades[1200:]).mean() > 0.95


def test_grading_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a " * 50_000, "x"), (3, "a", "x")], "doc_id long, text string, good_chance string")
    model = quality.train(docs, spark.createDataFrame([(1, None), (9, 1), (None, 1)], "doc_id long, grade int"), 3)
    got = quality.grade_documents(docs, model, 2)
    assert got.count() == 4 and got.where("good_chance between 0 and 1").count() == 4


def test_documents_without_own_ids_are_decontaminated(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item = text(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, text(60)) for i in (None, None, 7, *range(10, 40))]
    found = [(i, f"{text(20)} {item} {text(20)}") for i in (None, 7, 8)]
    docs = spark.createDataFrame(clean + found, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(clean, docs.schema).collect()))


def test_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(rng.randint(15, 50)) for _ in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(items[3])]
    rows = [(i, " ".join(text(rng.randint(1, 300)))) for i in range(120)]
    rows += [(1000 + i, " ".join(text(rng.randint(0, 90)) + item + text(40)).upper()) for i, item in enumerate(items)]
    rows += [(2000, " ".join(text(50) + changed + text(50))), (2001, None), (2002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    want = {(1000 + i, i) for i in range(30)} | {(2000, 3)}
    assert got <= want and len(got) >= 0.9 * len(want)
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0


def test_common_subsequence():
    masks = {1: 0b1, 2: 0b10, 3: 0b100}
    assert [decontamination.common_words(masks, 3, np.array(p)) for p in ([1, 2, 3], [3, 2, 1], [1, 9, 3], [])] == [3, 1, 2, 0]


@pytest.mark.parametrize("shard_rows", [90, 10_000])
def test_best_products_match_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(6)
    vectors = [rng.integers(-9, 9, 6).tolist() for _ in range(500)] + [[3] * 6] * 300
    rows = list(enumerate(vectors)) + [(900, None), (901, [1, None, 2, 3, 4, 5]), (902, []), (903, [1, 2])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in vector_search.top_products(df, df.where("id % 40 = 0"), 4, shard_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    matrix = np.array(vectors)
    for q in range(0, 800, 40):
        scores = matrix @ matrix[q]
        assert got[q] == [(i, s) for s, i in sorted((-scores[i], i) for i in range(800) if i != q)[:4] for s in [-s]]


def test_public_vocabulary_is_a_distribution():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR names the folder of public vocabularies")
    pieces = lattice_lm.load_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
