"""Loading the three feeds straight from the files of a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import columns as C
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources import feeds, text_files, workbooks


def ingest_folder(wh: Warehouse, folder: str, header_rows: int = 1) -> DataFrame:
    """Load all feed files of `folder` into the warehouse and return what each file brought.

    The result has a row per file: its feed and date, and the numbers of data lines read and set aside; both are NULL for
    files that belong to no feed, which are never opened. `header_rows` lines are skipped at the top of each file. The rows
    are landed once, and the loads and counts read that copy. Files dated not after their feed's watermark are counted but
    not loaded.
    """
    run = wh.begin()

    def land(feed: str, rows: DataFrame) -> DataFrame:
        return wh.write_parquet(rows, f"{wh.root}/landed/{feed}/{run.folder}", f"landed:{feed}")

    lines = text_files.read_transaction_files(wh.spark, folder, header_rows=header_rows)
    landed = {
        "transactions": land("transactions", lines.where(C.parse_file_date("file_name", "transactions").isNotNull())),
        "passport_blacklist": land("passport_blacklist", workbooks.read_blacklist_workbooks(wh.spark, folder, header_rows)),
        "terminals": land("terminals", workbooks.read_terminal_workbooks(wh.spark, folder, header_rows)),
    }
    run.load_transactions(landed["transactions"])
    run.load_blacklist(landed["passport_blacklist"])
    run.load_terminals(landed["terminals"])
    run.commit()

    quarantine = wh.spark.read.schema(T.StructType([T.StructField("reason", T.StringType()), T.StructField("file_name", T.StringType())])).parquet(
        f"{wh.root}/quarantine/transactions")
    aside = quarantine.select("file_name").unionByName(landed["passport_blacklist"].where("passport IS NULL").select("file_name"))
    read = landed["transactions"].select("file_name")
    for feed in ("passport_blacklist", "terminals"):
        read = read.unionByName(landed[feed].select("file_name"))
    counts = (read.withColumn("aside", F.lit(0)).unionByName(aside.withColumn("aside", F.lit(1))).groupBy("file_name")
              .agg(F.count_if(F.col("aside") == 0).alias("read"), F.count_if(F.col("aside") == 1).alias("rejected")))
    files = feeds.classify_landing_files(wh.spark.createDataFrame([(n,) for n in wh.list_files(folder)], "file_name string"))

    def known(count: str):
        return F.when(F.col("admitted"), F.coalesce(count, F.lit(0)))

    return files.join(counts, "file_name", "left").select(
        "file_name", "feed", "file_date", known("read").alias("lines_read"), known("rejected").alias("lines_rejected"))
