"""`;`-separated text files: the transaction feed as delivered, and the exported fraud report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import columns as C

# The seven positional columns of a transaction file, in file order.
TXN_FILE_COLUMNS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]
REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]


def read_transaction_files(spark: SparkSession, folder: str, glob: str = "transactions_*.txt", header_rows: int = 1) -> DataFrame:
    """Read every transaction file in `folder` with a fixed schema of seven strings.

    Columns are taken by position and the text of the `header_rows` lines above the data is ignored. Quotes are ordinary
    text. Empty fields read as NULL, and blank lines below the header are left out. `file_name` is each row's own file name, taken
    from the file metadata, so no per-file listing reaches the driver.
    """
    if header_rows != 1:
        fields = F.split("line", ";", -1)
        return lines_below(spark, folder, glob, header_rows).where(F.trim("line") != "").select(
            *(F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(TXN_FILE_COLUMNS)), "file_name")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in TXN_FILE_COLUMNS])
    df = (spark.read.schema(schema)
          .option("sep", ";").option("header", True).option("enforceSchema", True)
          .option("quote", "").option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("pathGlobFilter", glob)
          .csv(folder))
    return df.select(*TXN_FILE_COLUMNS, F.col("_metadata.file_name").alias("file_name"))


def lines_below(spark: SparkSession, folder: str, glob: str, skip: int) -> DataFrame:
    """(line, file_name) of text files without the first `skip` lines of each.

    Large files are read in parts by several tasks. A file's first lines are those that come first from the part that
    starts at its first byte, so every task finds them in passing. They must not reach beyond that part.
    """
    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dropped: dict[int, int] = {}  # per file whose first part this task reads
        for batch in batches:
            top = batch.column(2)
            keep = np.ones(batch.num_rows, bool)
            for file in top.unique().drop_null().to_pylist():
                left = skip - dropped.get(file, 0)
                if left > 0:
                    first = np.flatnonzero(pc.fill_null(pc.equal(top, file), False).to_numpy(zero_copy_only=False))[:left]
                    keep[first] = False
                    dropped[file] = dropped.get(file, 0) + len(first)
            yield batch.select([0, 1]).filter(pa.array(keep))

    lines = spark.read.option("pathGlobFilter", glob).text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).alias("top"))
    return lines.mapInArrow(below, "line string, file_name string")


def export_report(report: DataFrame, folder: str, day: _dt.datetime) -> None:
    """Write the report of one day as UTF-8 `;`-separated text with a header line, in a folder of its own
    (`report_day=yyyy-MM-dd`); rerunning a day replaces that folder, also by an empty report."""
    out = report.select(
        C.format_time("event_dt").alias("event_dt"), "passport", "fio", "phone", "event_type",
        C.format_time("report_dt").alias("report_dt"))
    (out.write.mode("overwrite")
     .option("sep", ";").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "").csv(f"{folder}/report_day={day:%Y-%m-%d}"))


def read_exported_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported report back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
                          + [T.StructField("report_day", T.StringType())])
    df = (spark.read.schema(schema).option("sep", ";").option("header", True).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(folder))
    return df.select(*REPORT_COLUMNS)
