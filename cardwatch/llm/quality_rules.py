"""Quality filtering by a decision list learned from labelled documents.

Sequential covering learns one rule at a time. A rule grows by the threshold condition that gains most information
on poor documents, is pruned on rows that it was not grown on, and then the rows it covers are set aside. The
result is a short, readable list of conditions, applied as one Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
Rule = tuple[tuple[str, str, float], ...]
#: Learned from; each is a share of the text and so independent of its length.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)", "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)", "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)", "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words": "CAST(n_words AS double)"}


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over every whole text. Words stand between ASCII white space; a null text has none.

    n_repeat_words counts the words that lie in a window of three words found at least twice. Windows are
    sorted as numbers that hold a hash in their upper bits and the place in the lower ones.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t")).select(
        "doc_id", F.expr(rf"filter(split(t, r'{SPACE}'), w -> w != '')").alias("w"),
        F.expr("filter(split(t, '\n'), l -> l RLIKE r'[^ \\t-\\r]')").alias("l"),
        F.expr("regexp_count(t, r'[#*$%&|<>]')").alias("n_symbols"), F.expr("regexp_count(t, '!')").alias("n_marks"),
        F.expr("regexp_count(t, '[A-Z]')").alias("n_capitals"))
    rows = rows.select(
        "doc_id", "n_symbols", "n_marks", "n_capitals", F.size("w").alias("n_words"), F.size("l").alias("n_lines"),
        F.char_length(F.array_join("w", "")).alias("word_chars"), "w",
        (F.size("l") - F.size(F.array_distinct("l"))).alias("n_dup_lines"),
        F.expr("int(ceil(log2(size(w) + 2)))").alias("bits"))
    windows = """IF(n_words < 4, CAST(array() AS array<bigint>), sort_array(transform(sequence(0, n_words - 3),
        i -> shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), bits) | CAST(i AS bigint))))"""
    rows = rows.withColumn("k", F.expr(windows)).drop("w")
    again = """sort_array(transform(filter(k, (x, i) ->
        shiftright(x, bits) = shiftright(k[greatest(i - 1, 0)], bits) AND i > 0
        OR i < size(k) - 1 AND shiftright(x, bits) = shiftright(k[least(i + 1, size(k) - 1)], bits)),
        x -> int(x & (shiftleft(1L, bits) - 1))))"""
    rows = rows.withColumn("p", F.expr(again)).drop("k")
    covered = "aggregate(p, struct(-3 AS last, 0 AS n), (a, x) -> struct(x AS last, a.n + least(3, x - a.last) AS n), a -> a.n)"
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines"]
    return rows.withColumn("n_repeat_words", F.expr(covered)).select("doc_id", *(F.col(c).cast("long").alias(c) for c in names))


def _matches(rule: Rule) -> Column:
    out = F.lit(True)
    for name, sign, bound in rule:
        value = F.expr(MEASURES[name])
        out = out & (value > bound if sign == ">" else value <= bound)
    return out


def verdict(rules: Sequence[Rule]) -> Column:
    """True for documents to keep: the first rule that matches rejects, and none keeps."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(_matches(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def _gain(poor: int, good: int, poor0: int, good0: int) -> float:
    """What a condition tells about poor documents: FOIL's information gain."""
    return poor * (math.log2(poor / (poor + good)) - math.log2(poor0 / (poor0 + good0))) if poor else 0.0


def learn_rules(statistics: DataFrame, label: str = "quality", max_rules: int = 8, max_conditions: int = 3,
                steps: int = 24, least_precision: float = 0.8) -> list[Rule]:
    """Learn rejecting rules from labelled statistics: text_statistics with a label, 1 good and 0 poor.

    Candidate thresholds are quantiles of each measure. Every growing step is one grouped count over the table, of which
    a few counts per threshold come back. Rows with a null label are skipped; without poor documents there are no rules.
    """
    names = list(MEASURES)
    rows = statistics.where(F.col(label).isNotNull()).select(
        (F.col(label) == 0).alias("poor"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        *(F.expr(MEASURES[n]).alias(n) for n in names)).checkpoint()
    # Poor documents are few, so thresholds are taken among them and among all.
    shares = [i / steps for i in range(steps + 1)]
    found = rows.groupBy("poor").agg(*(F.percentile_approx(n, shares, 1000).alias(n) for n in names)).collect()
    bounds = {n: sorted({v for r in found for v in r[n]}) for n in names}

    def place(name: str) -> Column:
        """How many of a measure's thresholds lie below its value."""
        return F.expr(" + ".join(["0", *(f"int({name} > {b!r}D)" for b in bounds[name])]))

    counts = rows.groupBy("poor", "held", *(place(n).alias(n) for n in names)).count().checkpoint()

    def covers(rule: list[tuple[str, str, int]]) -> Column:
        out = F.lit(True)
        for n, sign, i in rule:
            out = out & (F.col(n) > i if sign == ">" else F.col(n) <= i)
        return out

    def amount(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("count"))), F.lit(0))

    rules, left = [], counts
    while len(rules) < max_rules:
        rule: list[tuple[str, str, int]] = []
        while len(rule) < max_conditions:
            by = (left.where(~F.col("held") & covers(rule))
                  .select("poor", "count", F.posexplode(F.array(*names)).alias("measure", "place")).groupBy("measure", "place")
                  .agg(amount(F.col("poor")).alias("poor"), amount(~F.col("poor")).alias("good")).collect())
            poor0, good0 = (sum(r[k] for r in by if r["measure"] == 0) for k in ("poor", "good"))
            if not poor0 or not good0:
                break
            best = (0.0, None)
            for m, n in enumerate(names):
                own = {r["place"]: (r["poor"], r["good"]) for r in by if r["measure"] == m}
                poor = good = 0
                for i in range(len(bounds[n])):
                    poor, good = poor + own.get(i, (0, 0))[0], good + own.get(i, (0, 0))[1]
                    best = max(best, (_gain(poor, good, poor0, good0), (n, "<=", i)),
                               (_gain(poor0 - poor, good0 - good, poor0, good0), (n, ">", i)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        # Pruning: keep the first conditions that are most precise on rows that the rule was not grown on.
        sizes = range(1, len(rule) + 1)
        held = left.where("held").agg(*(amount(covers(rule[:k]) & (F.col("poor") == p)).alias(f"{k}{p}")
                                        for k in sizes for p in (True, False))).first()
        precision, k = max(((held[f"{k}True"] + 1) / (held[f"{k}True"] + held[f"{k}False"] + 2), -k) for k in sizes)
        if precision < least_precision:
            break
        rule = rule[:-k]
        rules.append(tuple((n, sign, float(bounds[n][i])) for n, sign, i in rule))
        left = left.where(~covers(rule))
    return rules
