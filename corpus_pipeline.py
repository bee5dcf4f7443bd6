"""The corpus pipeline: stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before kept, and is written as Parquet before the
next begins. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import line_dedup, packing, queries, simhash_dedup, toxicity
from cardwatch.llm.words import tokenizer_file
from cardwatch.plans.workspace import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects."""
    model = queries.toxicity_model(queries.table(spark, sf_dir, "documents"), queries.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(model, F.col("text")) < queries.TOXIC)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that stand earlier in the corpus from the texts, and updates their lengths."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = simhash_dedup.near_duplicates(docs, shingle=4, distance=4)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of languages that fall short of their share; each document is used at least once."""
    copies = queries.mix_languages(docs).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.greatest("mix_copies", F.lit(1)))).alias("mix_copy"))
    return copies.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return packing.pack(docs, tokenizer_file(), queries.END_ID, 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("simhash_dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus-pipeline")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}-{name}")
        docs = spark.read.parquet(f"{folder}/{i}-{name}")
    return docs
