"""Finding secrets in text: known forms, and random-looking strings by Markov models.

Two character models, one of random strings and one of ordinary words and identifiers, say
how likely each character is after the one before it. A string is reported where the first
explains it far better. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, constant_array

#: Known forms of secrets: (kind, pattern, group that holds the secret, its least length).
KNOWN_FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that the character models look at.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: How much better the random model must explain a string: a factor of about 20,000.
LEAST_RATIO = 10.0
#: Documents that the character models are trained on at most, chosen by a hash of the id.
SAMPLE_DOCS = 20_000
ASCII = 128
#: Pairs that the frequency of a character alone counts as, after each first character.
PRIOR_PAIRS = 20


def spans(text: Column, pattern: str, keep: Callable[[Column], Column], group: int = 0) -> Column:
    """Matches of ``pattern``, leftmost first and not overlapping, as array<struct<start, end>>.

    ``keep(value)`` tells from the text of ``group`` whether a match counts. Positions are code points: the
    texts between the matches, which ``split`` gives, and the matches themselves add up to them. All of these
    are found before the positions are added up, as Spark repeats for each element what stands in a lambda.
    """
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    kept = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), keep)
    lengths = F.zip_with(between, found, lambda b, f: F.struct(F.char_length(b).alias("gap"), F.char_length(f).alias("length")))
    matches = F.zip_with(lengths, kept, lambda m, k: F.struct(m["gap"].alias("gap"), m["length"].alias("length"), k.alias("kept")))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["kept"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    return F.when(text.rlike(pattern), F.aggregate(matches, start, step)["spans"]).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def known_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    kept = spans(text, pattern, lambda value: F.char_length(value) >= least, group)
    return F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def character_pairs(text: Column) -> Column:
    """Each character of ``text`` with the one after it."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(..))"), F.lit(1))


def random_strings_ratio(samples: DataFrame) -> list[float]:
    """Trains both models on ``samples`` (text, secret boolean); returns the log-likelihood ratio
    of each character pair, by 128 times the first one's code plus the second's."""
    words = samples.groupBy("secret", "text").count()
    pairs = words.select("secret", "count", F.explode(character_pairs(F.col("text"))).alias("pair"))
    a, b = F.ascii("pair"), F.ascii(F.substring("pair", 2, 1))
    counted = pairs.where(F.col("pair").rlike(r"^[\x21-\x7E]{2}$")).groupBy("secret", a.alias("a"), b.alias("b")).agg(F.sum("count").alias("count")).collect()
    counts = {(r.secret, r.a, r.b): r["count"] for r in counted}
    firsts: Counter[tuple[bool, int]] = Counter()
    seconds: Counter[tuple[bool, int]] = Counter()
    for (secret, a, b), n in counts.items():
        firsts[secret, a] += n
        seconds[secret, b] += n
    totals = {secret: sum(n for (kind, _), n in seconds.items() if kind == secret) for secret in (True, False)}

    def log_chance(secret: bool, a: int, b: int) -> float:
        # Pairs seen seldom lean on how frequent the second character is at all.
        alone = (seconds[secret, b] + 0.5) / (totals[secret] + 0.5 * ASCII)
        return math.log((counts.get((secret, a, b), 0) + PRIOR_PAIRS * alone) / (firsts[secret, a] + PRIOR_PAIRS))

    return [round(log_chance(True, a, b) - log_chance(False, a, b), 4) for a in range(ASCII) for b in range(ASCII)]


def labelled_samples(docs: DataFrame, id_col: str, text_col: str, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(text, secret): what known forms find in a bounded sample of ``docs``, and the words around it."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))).select(F.col(text_col).alias("text"))
    forms = [F.filter(F.regexp_extract_all("text", F.lit(p), F.lit(group)), lambda v, n=n: F.char_length(v) >= n) for _, p, group, n in KNOWN_FORMS]
    any_form = "|".join(p for _, p, _, _ in KNOWN_FORMS)
    words = F.regexp_extract_all(F.regexp_replace("text", any_form, " "), F.lit(WORD), F.lit(0))
    return chosen.select(F.explode(F.concat(*forms)).alias("text"), F.lit(True).alias("secret")).union(
        chosen.select(F.explode(words), F.lit(False)))


def scan_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``known_secrets`` and ``secrets``: array<struct<kind, start, end>>, in code points.

    ``known_secrets`` has the known forms by start; ``secrets`` has these and, as kind 'random',
    other strings that the character models take for random. A null text counts as empty and has no
    secrets, repeated rows get the same ones, and columns named like the results are replaced.
    """
    new = ("known_secrets", "secrets")
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = [k for k, *_ in KNOWN_FORMS]

    def by_start(a: Column, b: Column) -> Column:
        place = [F.coalesce(F.array_position(F.array(*map(F.lit, order)), x["kind"]), F.lit(0)) for x in (a, b)]
        return (F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.when(place[0] < place[1], -1).when(place[0] > place[1], 1).otherwise(0)))

    table = constant_array(ratios, "double")

    def unlikely(string: Column) -> Column:
        # A pair that comes again says nothing new: ruled lines repeat one pair.
        code = lambda pair: F.ascii(pair) * ASCII + F.ascii(F.substring(pair, 2, 1))
        return F.aggregate(F.array_distinct(character_pairs(string)), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, code(pair))) > least_ratio

    known = docs.select(*(c for c in docs.columns if c not in new), F.array_sort(
        F.concat(*(known_spans(text, *form) for form in KNOWN_FORMS)), by_start).alias("known_secrets"),
        F.transform(spans(text, CANDIDATE, unlikely), lambda s: F.struct(F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("__random"))
    apart = F.filter("__random", lambda s: ~F.exists("known_secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return known.withColumn("secrets", F.array_sort(F.concat("known_secrets", apart), by_start)).drop("__random")
