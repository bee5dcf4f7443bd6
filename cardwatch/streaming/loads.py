"""Feed loads and alert rules as Structured Streaming queries.

Each query reads the raw feed rows arriving in a landing folder (one Parquet file per delivered feed
file), and applies every micro-batch to the warehouse with `foreachBatch`, through the same run steps
as the batch load: batch dates not after the feed's watermark are skipped, the changed tables are
written to fresh locations and the watermark is committed last. Spark's checkpoint records which
landing files each micro-batch took, so a restarted query resumes after the last committed
micro-batch; replaying a micro-batch that was applied but not yet recorded is a no-op, because its
dates are no longer after the watermark.

Alerts (city hops, reject runs) are recomputed after each micro-batch for the cards it touched only,
and are final once every later file is in: a partner or a correction may arrive in a later file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import columns as C
from cardwatch.operators import temporal
from cardwatch.plans import warehouse as W
from cardwatch.sources import feeds

TXN_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in feeds.TXN_RAW_COLUMNS])
TERMINAL_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                                    ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "file_name"]])
BLACKLIST_RAW_SCHEMA = T.StructType([T.StructField("entry_date", T.TimestampNTZType()),
                                     T.StructField("passport", T.StringType()),
                                     T.StructField("file_name", T.StringType())])


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of the Parquet files arriving in `folder`. All that wait are taken together, because files arrive in any
    order and a load applies them by date; a file split off into a later batch would come after newer dates."""
    return spark.readStream.schema(schema).parquet(folder)


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, in micro-batches, then stop (`availableNow`)."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _checkpoint(wh: W.Warehouse, name: str) -> str:
    return f"{wh.root}/_streams/{name}"


def stream_transaction_load(spark: SparkSession, landing: str, wh: W.Warehouse) -> DataFrame:
    """Validate, quarantine and upsert arriving transaction files; returns the final transaction table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        run = wh.begin()
        run.load_transactions(batch)
        run.commit()

    run_until_caught_up(landing_stream(spark, landing, TXN_RAW_SCHEMA), apply,
                        _checkpoint(wh, "transactions"))
    return wh.table("transactions")


def stream_blacklist_load(spark: SparkSession, landing: str, wh: W.Warehouse) -> DataFrame:
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = wh.begin()
        run.load_blacklist(batch)
        run.commit()

    run_until_caught_up(landing_stream(spark, landing, BLACKLIST_RAW_SCHEMA), apply,
                        _checkpoint(wh, "passport_blacklist"))
    return wh.table("passport_blacklist")


def stream_terminal_history(spark: SparkSession, landing: str, wh: W.Warehouse) -> DataFrame:
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = wh.begin()
        run.load_terminals(batch)
        run.commit()

    run_until_caught_up(landing_stream(spark, landing, TERMINAL_RAW_SCHEMA), apply,
                        _checkpoint(wh, "terminals"))
    return wh.table("terminals_hist")


def _touched_cards(batch_valid: DataFrame, previous: DataFrame) -> DataFrame:
    """Cards whose transactions a batch changes: the cards it names, and the old card of any
    transaction it corrects."""
    old = previous.join(batch_valid.select("trans_id").distinct(), "trans_id", "left_semi").select("card_num")
    return batch_valid.select("card_num").unionByName(old).where(F.col("card_num").isNotNull()).distinct()


def _stream_alerts(spark, landing, wh, name, flag_fn, columns):
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = wh.begin()
        previous, old = run._table("transactions"), run._table(name)
        wm = run.watermarks.get("transactions", C.LOAD_EVERYTHING)
        scope = run.load_transactions(batch)
        # The first batch brings all cards there are.
        touched = None
        if previous is not None:
            valid = feeds.parse_transaction_feed(batch)
            touched = _touched_cards(valid.where(F.col("file_date") > C.ts(wm)), previous)
            scope = scope.join(touched, "card_num", "left_semi")
        alerts = flag_fn(scope).where(F.col("_alert")).select(*columns)
        if old is not None:
            alerts = (old if touched is None else old.join(touched, "card_num", "left_anti")).select(*columns).unionByName(alerts)
        run._write_table(name, alerts)
        run.commit()

    run_until_caught_up(landing_stream(spark, landing, TXN_RAW_SCHEMA), apply,
                        _checkpoint(wh, name))
    out = wh.table(name)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'timestamp_ntz' if c == 'trans_date' else 'string'}" for c in columns))
    return out.select(*columns)


def stream_city_hop_alerts(spark: SparkSession, landing: str, wh: W.Warehouse, terminals: DataFrame,
                           seconds: int = 3600) -> DataFrame:
    """Transactions on a card used in another city less than `seconds` away, before client matching."""

    def flag(tx: DataFrame) -> DataFrame:
        with_city = temporal.with_terminal_city(tx, terminals)
        return temporal.hop_and_run_flags(with_city, hop_seconds=seconds, hop_flag="_alert")

    return _stream_alerts(spark, landing, wh, "city_hop_alerts", flag,
                          ["trans_id", "card_num", "trans_date", "terminal_city"])


def stream_reject_run_alerts(spark: SparkSession, landing: str, wh: W.Warehouse, seconds: int = 1200) -> DataFrame:
    """Successes right after three rejections on the card within `seconds`, before client matching."""

    def flag(tx: DataFrame) -> DataFrame:
        return temporal.reject_run_flag(tx, seconds=seconds, flag="_alert")

    return _stream_alerts(spark, landing, wh, "reject_run_alerts", flag,
                          ["trans_id", "card_num", "trans_date"])
