"""Mixing documents so that each domain contributes a target share of the tokens.

A naive Bayes classifier, counted from labelled rows, gives every document a probability of belonging to each domain.
Document rates, how often a document is used, then solve a nonnegative least-squares problem by projected gradient:
the expected tokens of each domain should match its target. A step needs the domains' totals only, and a document's
rate follows from the steps so far, so each step is one aggregation over a narrow table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import encoder

#: Letters, letter pairs and short words whose frequencies tell languages apart.
FEATURES = ("th", "wh", "ed ", "ch", "qu", "z", "ñ", "ó", "í", "é", "è", "ê", "ä", "ö", "ü", "ß")


def _counts(text: Column) -> list[Column]:
    """How often each feature occurs, from the bytes that replacing it removes."""
    size = F.octet_length(text)
    return [((size - F.octet_length(F.replace(text, F.lit(f)))) / len(f.encode())).cast("long") for f in FEATURES]


def domain_model(labelled: DataFrame, text: str = "text", domain: str = "domain") -> dict[str, list[float]]:
    """For each domain its log prior and the log-probabilities of the features and of all other text.

    Rows with a null domain are skipped. Spark adds up the counts; one row per domain comes back.
    """
    rows = labelled.where(F.col(domain).isNotNull()).select(F.col(domain).alias("d"), F.coalesce(text, F.lit("")).alias("t"))
    sums = rows.groupBy("d").agg(F.count("*").alias("n"), F.sum(F.octet_length("t")).alias("all"), *(
        F.sum(c).alias(f"c{i}") for i, c in enumerate(_counts(F.col("t"))))).collect()
    total, out = sum(r["n"] for r in sums), {}
    for r in sorted(sums, key=lambda r: r["d"]):
        seen = [r[f"c{i}"] + 1 for i in range(len(FEATURES))]
        rest = max(1, r["all"] - sum(seen))
        out[r["d"]] = [math.log(r["n"] / total), *(math.log(x / (rest + sum(seen))) for x in [*seen, rest])]
    return out


def tokens_per_byte(labelled: DataFrame, tokenizer: str, text: str = "text", domain: str = "domain") -> dict[str, float]:
    """How many tokens a byte of each domain's text makes, counted over all texts with a domain.

    Tokenizers know the words of some languages better than others, so domains differ. Spark counts the distinct
    words of each domain first, so that tasks encode each of them once; one row per domain comes back.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            parts = batch.column(1).to_pylist()
            words.encode(" ".join(p for p in parts if p))  # learns all words of the batch at once
            tokens = [len(words.encode(p)) // words.dtype.itemsize for p in parts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], names=["d", "part", "n", "tokens"])

    texts = labelled.where(F.col(domain).isNotNull() & (F.octet_length(text) > 0))
    # A text has one space less than it has parts between spaces; the null after them takes it off.
    parts = texts.select(F.col(domain).alias("d"), F.explode(F.array_append(F.split(text, " "), F.lit(None))).alias("part"))
    counts = parts.groupBy("d", "part").agg(F.count("*").alias("n"))
    size = F.coalesce(F.octet_length("part") + 1, F.lit(-1))
    sums = counts.mapInArrow(encode, f"d {texts.schema[domain].dataType.simpleString()}, part string, n long, tokens long").groupBy("d").agg(
        (F.sum(F.col("n") * F.col("tokens")) / F.sum(F.col("n") * size)).alias("density"))
    return {r.d: r.density for r in sums.collect()}


def log_scores(model: dict[str, list[float]], counts: Column, size: Column) -> Column:
    """The log-likelihood of each domain, in the model's order, from feature counts and the text's bytes."""
    scores = []
    for prior, *weights in model.values():
        # The last weight is that of all other text, so the others count by how much they differ from it.
        pairs = F.zip_with(counts, F.array(*(F.lit(w - weights[-1]) for w in weights[:-1])), lambda n, w: n * w)
        scores.append(F.lit(prior) + size * F.lit(weights[-1]) + F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x))
    return F.array(*scores)


def document_rates(rows: DataFrame, targets: list[float], least: float = 0.0, steps: int = 12) -> Column:
    """A rate for each row of (tokens, p): how often to use it, at least `least`, so that the sum of
    rate * tokens * p[k] comes as close as it can to targets[k] for every domain k.

    Starting from equal rates, each step moves a document by its domains' relative shortfall. The returned
    expression repeats the steps on the columns `tokens` and `p`.
    """
    n = len(targets)
    moves: list[list[float]] = []

    def rate() -> Column:
        if not moves:
            return F.lit(1.0)
        table = F.array(*(F.array(*(F.lit(float(x)) for x in m)) for m in moves))
        return F.aggregate(table, F.lit(1.0), lambda r, move: F.greatest(F.lit(float(least)), r + F.aggregate(
            F.zip_with("p", move, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)))

    have: list[float] = []
    for _ in range(steps):
        now = rows.select((rate() * F.col("tokens")).alias("t"), "p").agg(
            *(F.coalesce(F.sum(F.col("t") * F.col("p")[k]), F.lit(0.0)) for k in range(n))).first()
        have = have or [max(x, 1.0) for x in now]
        move = [(targets[k] - now[k]) / have[k] for k in range(n)]
        if max(abs(targets[k] - now[k]) / max(targets[k], 1.0) for k in range(n)) < 0.001:
            break
        moves.append(move)
    return rate()


def mix(docs: DataFrame, model: dict[str, list[float]], weights: dict[str, float], least: float = 1.0,
        key: str = "doc_id", text: str = "text", per_byte: dict[str, float] | None = None) -> DataFrame:
    """docs with `mix_rate` and `mix_copies`: how often to use each document so that the domains' shares of all tokens
    approach `weights`.

    With `least` at 1 every document is used and domains that fall short are repeated; at 0 documents of domains in
    excess may be left out. Fractions are settled by a hash of key and text, the same way on every run. A text's
    tokens are its UTF-8 bytes times the tokens per byte of its domains, `per_byte`; without it, bytes are balanced. Null texts have no tokens, and are used like others; repeated rows are rated one by one. Columns of docs that are named like the new
    ones are replaced. An empty table stays empty.
    """
    docs = docs.drop("mix_rate", "mix_copies")
    if not model:
        return docs.select("*", F.lit(1.0).alias("mix_rate"), F.lit(1).alias("mix_copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(text, F.lit("")).alias("t"), F.xxhash64(key, text).alias("hash"))
    rows = rows.select("doc", "hash", F.octet_length("t").cast("double").alias("size"), F.array(*_counts(F.col("t"))).alias("counts"))
    rows = rows.select("doc", "hash", "size", log_scores(model, F.col("counts"), F.col("size")).alias("logs"))
    rows = rows.select("doc", "hash", "size", F.expr("transform(logs, x -> exp(x - array_max(logs)))").alias("odds"))
    rows = rows.select("doc", "hash", "size", F.expr(
        "transform(odds, x -> x / aggregate(odds, 0D, (a, y) -> a + y))").alias("p"))
    usual = sum(per_byte.values()) / len(per_byte) if per_byte else 1.0
    density = sum((F.col("p")[k] * (per_byte or {}).get(d, usual) for k, d in enumerate(model)), F.lit(0.0))
    # Rates are fitted on the narrow table. Documents are kept with their probabilities, as counting features costs more than writing them.
    rows = rows.select("doc", "hash", (F.col("size") * density).alias("tokens"), "p").checkpoint()
    narrow = rows.select("tokens", "p").checkpoint()
    names = list(model)
    have = narrow.agg(*(F.coalesce(F.sum(F.col("tokens") * F.col("p")[k]), F.lit(0.0)) for k in range(len(names)))).first()
    share = [weights.get(d, 0.0) / (sum(weights.values()) or 1.0) for d in names]
    # With a least rate, the total is that at which the domain in greatest excess is used that often.
    total = max((least * h / s for h, s in zip(have, share, strict=True) if s), default=0.0) or sum(have)
    rates = rows.select("doc", "hash", document_rates(narrow, [s * total for s in share], least).alias("rate"))
    fraction = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    copies = F.floor("rate") + (fraction < F.col("rate") - F.floor("rate")).cast("int")
    return rates.select("doc.*", F.col("rate").alias("mix_rate"), copies.cast("int").alias("mix_copies"))
