"""Corpus jobs over a folder of tables (`documents.parquet`, `labels.parquet`, `benchmark.parquet`, `embeddings.parquet`): each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    importance,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    simhash_dedup,
    suffix_dedup,
    token_files,
    toxicity,
    vector_codes as vector_quantiser,
)
from cardwatch.llm.tables import saved
from cardwatch.llm.words import tokenizer_file
from cardwatch.plans.workspace import fresh_folder

END_ID = 2
#: Labelled rows that a classifier is fitted on at most.
TRAINING_ROWS = 20_000
#: Documents whose strings the character models are counted from at most.
STRING_ROWS = 5_000
TOXIC = 0.7
#: Target shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also start elsewhere in the corpus."""
    kept = suffix_dedup.drop_repeated_strings(table(spark, folder, "documents"), 200, "doc_id", "text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known pattern and the places of all, random-looking strings included."""
    docs = table(spark, folder, "documents")
    chosen = docs.select(F.col("doc_id").alias("k")).orderBy(F.xxhash64("k"), "k").limit(STRING_ROWS)
    sample = docs.join(F.broadcast(chosen), docs.doc_id == F.col("k"), "left_semi")
    weights, threshold = secret_scan.fit(secret_scan.labelled_strings(sample))
    found = secret_scan.find_secrets(docs, weights, threshold)
    counts = [F.expr(f"CAST(size(filter(patterns, s -> s.kind = '{k}')) AS long) AS n_{k}") for k in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("patterns")), 256).alias("base_sha256"),
                        _joined(F.sort_array(F.concat("patterns", "random"))).alias("spans"))


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.char_length("text").alias("n_before"))
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "text", (F.col("n_before") - F.char_length("text")).cast("long").alias("n_removed"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash_dedup.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token-id files and reads every document back: its place, length and checksum."""
    shards = token_files.write_token_files(table(spark, folder, "documents"), fresh_folder(spark, "token-ids"),
                                           tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_languages(docs: DataFrame) -> DataFrame:
    """Mixes languages as domains, learned from all documents with a known language."""
    known = docs.where("lang IS NOT NULL")
    return mixing.mix(docs, mixing.domain_model(known, "text", "lang"), LANGUAGE_WEIGHTS,
                      per_byte=mixing.tokens_per_byte(known, tokenizer_file(), "text", "lang"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares of the tokens."""
    return mix_languages(table(spark, folder, "documents")).select("doc_id", "mix_rate", "mix_copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether fixed limits and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    labels = (table(spark, folder, "labels").where("quality IS NOT NULL").select(F.col("doc_id").alias("k"), "quality")
              .orderBy(F.xxhash64("k"), "k").limit(TRAINING_ROWS))
    labelled = docs.join(F.broadcast(labels), docs.doc_id == F.col("k")).select("doc_id", "text", "quality")
    statistics = quality_rules.text_statistics(labelled).join(F.broadcast(labels), F.col("doc_id") == F.col("k"))
    rules = quality_rules.learn_rules(statistics)
    counts = quality_rules.text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & quality_rules.verdict(rules)).alias("kept"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    known = labels.where(~held_out(F.col("doc_id")))
    return toxicity.train(toxicity.labelled_sample(docs, known, "toxic", TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic. A third of the documents is held out of the training."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file(), END_ID, 4096)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as 16 codebook indexes, with its squared error and that of all vectors with its label."""
    coded, books = vector_quantiser.encode(table(spark, folder, "embeddings"), keep=("vec_id", "label"))
    coded = saved(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
