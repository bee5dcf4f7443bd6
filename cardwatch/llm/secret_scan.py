"""Secrets in texts: known patterns, and other strings that look random to a character model.

Two first-order Markov models of characters, one of random strings and one of ordinary identifiers, are counted from
labelled samples. A candidate string is a secret if the mean log-likelihood ratio of its character steps
favours the random model by more than it does for nearly all ordinary strings that were held out of the counting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"\x20*"
ASSIGN = rf"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?{SPACES}[:=]{SPACES}["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: (pattern, group that holds the value, least length of the value)
PATTERNS = {"assign": (ASSIGN, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
#: The hex pattern with its least length, which lets the scan skip shorter runs.
LONG_HEX = "[0-9a-f]{16,}"
STRING, LEAST = "[A-Za-z0-9+/_=-]", 16
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-"
#: Long words, and identifiers and paths made of words.
WORDS = "^[+/_=-]*+(([A-Z]?[a-z]{3,}+|[A-Z]{3,}+(?![a-z]))[+/_=-]*+)++$"
SIZE = len(ALPHABET) + 1  # place 0 stands for any other character
#: The share of ordinary steps that go on to the next character, as placeholders like abcdef and 123456 do.
IN_ORDER = 0.05
#: The share that may go on to any character, so that names with pairs of letters unseen in the samples are no surprise.
RARE = 0.2
#: So many steps from each character are taken to follow how common the next one is in ordinary strings.
BACK_OFF = 20
#: The least mean log-likelihood ratio of a secret's steps.
LEAST_RATIO = 0.1
SPAN = "array<struct<start:int,rank:int,stop:int,kind:string,value:string>>"


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def spans(text: str, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """The leftmost matches of a pattern that do not overlap, in code points, without those whose value is shorter
    than `least`. The lengths of matches and of the gaps between them give their places."""
    p = _literal(pattern)
    found = f"""
        filter(aggregate(
            zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0), (gap, m) -> struct(gap, m)),
            struct(0 AS at, CAST(array() AS {SPAN}) AS spans),
            (a, x) -> struct(
                a.at + char_length(x.gap) + coalesce(char_length(x.m), 0) AS at,
                IF(x.m IS NULL, a.spans, concat(a.spans, array(struct(
                    a.at + char_length(x.gap) AS start, {rank} AS rank, a.at + char_length(x.gap) + char_length(x.m) AS stop,
                    '{kind}' AS kind, regexp_extract(x.m, {p}, {group}) AS value)))) AS spans),
            a -> a.spans), s -> char_length(s.value) >= {least})"""
    return F.expr(f"IF({text} RLIKE {p}, {found}, CAST(array() AS {SPAN}))")


def pattern_spans(text: str) -> list[Column]:
    """Matches of each of the known patterns."""
    return [spans(text, k, i, LONG_HEX if k == "hex" else p, g, n) for i, (k, (p, g, n)) in enumerate(PATTERNS.items())]


#: Three words each, joined as identifiers and paths are. Texts hold few of these, but logs and code hold many.
JOINED = ("concat_ws('_', transform(w, x -> lower(x)))", "concat(lower(w[0]), initcap(w[1]), initcap(w[2]))",
          "concat('/', concat_ws('/', transform(w, x -> lower(x))))", "concat(initcap(w[0]), initcap(w[1]), initcap(w[2]))",
          "concat_ws('-', transform(w, x -> lower(x)))", "concat_ws('_', transform(w, x -> upper(x)))")


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, random): the values of known patterns are random strings; strings too short to be secrets are
    ordinary, and so are longer ones that are made of words, and identifiers and paths joined from words that follow each other."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t"))
    values = rows.select(F.concat(*pattern_spans("t")).alias("s")).select(F.explode("s.value").alias("value"), F.lit(True).alias("random"))
    plain = F.filter(F.regexp_extract_all("t", F.lit(f"({STRING}{{5,}})"), 1), lambda s: (F.char_length(s) < LEAST) | s.rlike(WORDS))
    words = rows.select(F.regexp_extract_all("t", F.lit(r"\b([A-Za-z][a-z]{2,11})\b"), 1).alias("words")).where(F.size("words") >= 3)
    threes = words.select(F.posexplode(F.expr("transform(sequence(1, size(words) - 2, 3), i -> slice(words, i, 3))")).alias("i", "w"))
    joined = F.expr(f"CASE i % {len(JOINED)} {' '.join(f'WHEN {i} THEN {j}' for i, j in enumerate(JOINED))} END")
    ordinary = rows.select(F.explode(plain).alias("value")).unionByName(threes.select(joined.alias("value")))
    return values.unionByName(ordinary.withColumn("random", F.lit(False)))


def held_out(value: str = "value") -> Column:
    """A fifth of all strings, told by their hash, that the threshold is set on."""
    return F.pmod(F.xxhash64(value), F.lit(5)) == 0


def _mean_step(value: str) -> str:
    """The mean weight of a string's steps, given a column `weights`."""
    return f"""aggregate(sequence(1, char_length({value}) - 1), 0D, (a, i) -> a + weights[
        locate(substr({value}, i, 1), '{ALPHABET}') * {SIZE} + locate(substr({value}, i + 1, 1), '{ALPHABET}')])
        / (char_length({value}) - 1)"""


def _table(weights: list[float]) -> Column:
    """One constant holds all weights, so that a step's weight is read by its place."""
    return F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")


def fit(samples: DataFrame, false_alarms: float = 0.005) -> tuple[list[float], float]:
    """Step weights and the threshold that at most about `false_alarms` of the ordinary strings pass.

    The threshold comes from strings, long enough to be secrets, that the weights were not counted from. It is never below
    LEAST_RATIO, since texts also hold names of words that no sample has.
    """
    weights = step_weights(samples.where(~held_out()))
    ordinary = samples.where(held_out() & ~F.col("random") & (F.char_length("value") >= LEAST)).withColumn("weights", _table(weights))
    limit = ordinary.agg(F.percentile_approx(F.expr(_mean_step("value")), 1 - false_alarms, 10_000)).first()[0]
    return weights, max(LEAST_RATIO, limit or 0.0)


def step_weights(samples: DataFrame, value: str = "value", random: str = "random") -> list[float]:
    """The log-likelihood ratio of each step between two characters, from samples labelled as random strings
    (true) or ordinary identifiers (false). Steps are counted by Spark; at most twice SIZE squared counts come back."""
    place = "locate(substr(v, {}, 1), alphabet)"
    steps = (samples.where(F.col(random).isNotNull() & (F.char_length(value) > 1))
             .select(F.col(value).alias("v"), F.col(random).alias("random"), F.lit(ALPHABET).alias("alphabet"))
             .select("random", F.explode(F.expr(
                 f"transform(sequence(1, char_length(v) - 1), i -> {place.format('i')} * {SIZE} + {place.format('i + 1')})")).alias("step"))
             .groupBy("random", "step").count())
    counts = {(r.random, r.step): r["count"] for r in steps.collect()}
    ordinary = [sum(counts.get((False, a * SIZE + b), 0) for a in range(SIZE)) + 0.5 for b in range(SIZE)]
    out = []
    for a in range(SIZE):
        total = {k: sum(counts.get((k, a * SIZE + b), 0) for b in range(SIZE)) for k in (True, False)}
        for b in range(SIZE):
            p = (counts.get((True, a * SIZE + b), 0) + 0.5) / (total[True] + 0.5 * SIZE)
            q = (counts.get((False, a * SIZE + b), 0) + BACK_OFF * ordinary[b] / sum(ordinary)) / (total[False] + BACK_OFF)
            out.append(math.log(p / ((1 - IN_ORDER - RARE) * q + IN_ORDER * (b == a + 1) + RARE / SIZE)))
    return out


def find_secrets(docs: DataFrame, weights: list[float], threshold: float = LEAST_RATIO, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, patterns, random) of every document: spans of the known patterns in the order of their places, and spans of
    other strings that the model finds random by more than `threshold` a step.

    Spans have start, stop, kind and value, in code points. A null text is empty and has none; repeated rows are searched one by
    one, and long texts whole.
    """
    rows = (docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
            .select("doc_id", F.sort_array(F.concat(*pattern_spans("t"))).alias("patterns"),
                    spans("t", "random", len(PATTERNS), f"{STRING}{{{LEAST},}}", 0, LEAST).alias("strings")))
    other = F.filter("strings", lambda s: ~F.exists(
        "patterns", lambda p: (p["start"] < s["stop"]) & (s["start"] < p["stop"])))
    return (rows.select("doc_id", "patterns", other.alias("strings"))
            .withColumn("weights", F.when(F.size("strings") > 0, _table(weights)))
            .select("doc_id", "patterns", F.expr(f"filter(strings, s -> {_mean_step('s.value')} > {threshold})").alias("random")))
