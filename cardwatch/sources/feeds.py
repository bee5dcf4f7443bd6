"""Typed views of the three raw feeds and of the drop-folder listing.

Each function takes the raw rows as delivered (one row per file line or sheet row, with the file's
name) and returns typed rows. Nothing here collects to the driver; every step is a narrow projection
or a keyed aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import columns as C

TXN_RAW_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal", "file_name",
]
TXN_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "file_date"]
TERMINAL_ATTRS = ["terminal_type", "terminal_city", "terminal_address"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def check_transaction_feed(raw: DataFrame) -> DataFrame:
    """Raw transaction lines with their parsed `file_date`, `trans_date` and `amt`, and `reason`, the
    first validation failure (NULL for a valid line)."""
    parsed = F.struct(C.parse_file_date("file_name", "transactions").alias("file_date"),
                      C.parse_time("transaction_date").alias("trans_date"), C.parse_amount("amount").alias("amt"))
    # A generator keeps later filters on these columns from parsing every line again below it.
    return raw.select(*TXN_RAW_COLUMNS, F.inline(F.array(parsed))).withColumn(
        "reason",
        F.when(F.col("file_date").isNull(), F.lit("bad_file_name"))
        .when(F.col("trans_date").isNull(), F.lit("bad_date"))
        .when(F.col("amt").isNull(), F.lit("bad_amount")))


def valid_lines(checked: DataFrame) -> DataFrame:
    """The typed rows of checked lines that passed validation."""
    return checked.where(F.col("reason").isNull()).select(
        F.col("transaction_id").alias("trans_id"), "trans_date", "amt", "card_num",
        "oper_type", "oper_result", "terminal", "file_date")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The raw columns of checked lines that failed validation, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select(*TXN_RAW_COLUMNS, "reason")


def parse_transaction_feed(raw: DataFrame) -> DataFrame:
    """Valid transaction lines, typed and stamped with their file date; repeats are kept."""
    return valid_lines(check_transaction_feed(raw))


def quarantine_transaction_rows(raw: DataFrame) -> DataFrame:
    """Transaction lines that fail validation, unchanged, with the first reason found."""
    return rejected_lines(check_transaction_feed(raw))


def split_transaction_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) in one definition, so that every line lands in exactly one of them."""
    return parse_transaction_feed(raw), quarantine_transaction_rows(raw)


def parse_terminal_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_date, terminal_id). A terminal listed twice in one file keeps the listing
    greatest on (type, city, address), NULLs lowest."""
    best = F.max(F.struct(*TERMINAL_ATTRS)).alias("best")
    return (
        raw.withColumn("snapshot_date", C.parse_file_date("file_name", "terminals"))
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "terminal_id")
        .agg(best)
        .select("snapshot_date", "terminal_id", *[F.col(f"best.{a}").alias(a) for a in TERMINAL_ATTRS])
    )


def parse_blacklist_feed(raw: DataFrame) -> DataFrame:
    """One row per (file_date, passport) with the earliest non-NULL entry date of that pair."""
    return (
        raw.withColumn("file_date", C.parse_file_date("file_name", "passport_blacklist"))
        .where(F.col("file_date").isNotNull() & F.col("passport").isNotNull())
        .groupBy("file_date", "passport")
        .agg(F.min("entry_date").alias("entry_dt"))
    )


def classify_landing_files(listing: DataFrame) -> DataFrame:
    """Feed and batch date of each drop-folder file; only exact feed names with real dates are admitted."""
    feed, date = C.classify_file_name("file_name")
    return listing.select(
        "file_name", feed.alias("feed"), date.alias("file_date"), date.isNotNull().alias("admitted")
    )


def admitted_rows(feed_rows: DataFrame, listing: DataFrame | None) -> DataFrame:
    """Feed rows whose file is admitted by the drop-folder listing (all rows if there is no listing).
    The listing holds one row per file, so AQE sees a tiny build side and broadcasts it at runtime."""
    if listing is None:
        return feed_rows
    ok = classify_landing_files(listing).where("admitted").select("file_name")
    return feed_rows.join(ok, "file_name", "left_semi")


def late_files(listing: DataFrame, loadable: DataFrame, feed: str) -> DataFrame:
    """(file_name, file_date) of a feed's admitted files that a load skips when files are taken as they arrive.

    Files arrive by `modified_at`, then name. A file is skipped unless it is dated after every file before it that has a
    valid row; `loadable` names these (file_date). The listing has one row per file, so one task orders it.
    """
    files = classify_landing_files(listing).where(F.col("admitted") & (F.col("feed") == feed)).select("file_name", "file_date")
    files = files.join(listing.select("file_name", "modified_at"), "file_name").join(
        loadable.select(F.col("file_date").alias("_date")).distinct(), F.col("file_date") == F.col("_date"), "left")
    before = Window.orderBy("modified_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_mark", F.max("_date").over(before)).where("file_date <= _mark").select("file_name", "file_date")


def feed_batches(txn_raw: DataFrame, terminal_raw: DataFrame, blacklist_raw: DataFrame) -> DataFrame:
    """Distinct (feed, file_date) batches named by the three feeds' rows; undated names are ignored."""
    parts = []
    for feed, raw in (("transactions", txn_raw), ("terminals", terminal_raw), ("passport_blacklist", blacklist_raw)):
        parts.append(
            raw.select(F.lit(feed).alias("feed"), C.parse_file_date("file_name", feed).alias("file_date"))
            .where(F.col("file_date").isNotNull())
            .distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
