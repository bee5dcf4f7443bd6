"""Data-quality audits of the feeds and histories, and point-in-time directories.

Every audit is a keyed aggregate or a per-key window over a key's few versions or sightings.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import columns as C
from cardwatch.operators import scd, temporal
from cardwatch.sources import feeds


# -- feed audits ---------------------------------------------------------------------------------

def repeated_lines(raw: DataFrame, columns: Sequence[str] = feeds.TXN_RAW_COLUMNS) -> DataFrame:
    """Lines delivered more than once, identical in every column (NULLs equal), with their count.

    Few lines repeat, so they are dealt out first: counting before that would hold whole input splits in memory for nothing."""
    return raw.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def transaction_corrections(valid: DataFrame) -> DataFrame:
    """Transactions delivered in two or more file dates, with the number of distinct versions."""
    tuple_cols = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
    dates = valid.groupBy("trans_id").agg(
        F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
        F.countDistinct("file_date").alias("file_dates"))
    versions = (valid.select("trans_id", *tuple_cols).distinct()
                .groupBy("trans_id").agg(F.count(F.lit(1)).alias("versions")))
    return (dates.where(F.col("file_dates") >= 2).join(versions, "trans_id")
            .select("trans_id", "first_file_date", "last_file_date", "file_dates", "versions",
                    (F.col("versions") > 1).alias("changed")))


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Distinct (trans_id, trans_date, file_date) filed after the transaction's own day."""
    day = C.day_start("trans_date")
    return (valid.select("trans_id", "trans_date", "file_date").distinct()
            .where(F.col("file_date") > day)
            .select("trans_id", "trans_date", "file_date",
                    F.datediff(F.col("file_date"), F.to_date("trans_date")).cast("int").alias("days_late")))


def conflicting_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Terminals listed more than once in one snapshot file, and whether the listings disagree."""
    snap = raw.withColumn("snapshot_date", C.parse_file_date("file_name", "terminals")).where(
        F.col("snapshot_date").isNotNull())
    listings = snap.groupBy("snapshot_date", "terminal_id").agg(F.count(F.lit(1)).alias("listings"))
    variants = (snap.select("snapshot_date", "terminal_id", *feeds.TERMINAL_ATTRS).distinct()
                .groupBy("snapshot_date", "terminal_id").agg(F.count(F.lit(1)).alias("variants")))
    return (listings.where(F.col("listings") >= 2).join(variants, ["snapshot_date", "terminal_id"])
            .select("snapshot_date", "terminal_id", "listings", "variants",
                    (F.col("variants") > 1).alias("conflicting")))


def _sightings(rows: DataFrame, date_col: str, key: str, attrs: Sequence[str]) -> DataFrame:
    """Each (date, key) sighting with the calendar's previous/next date and the key's own previous
    and next sighting; the calendar has one row per file, so it is broadcast."""
    cal = scd.snapshot_calendar(rows.select(F.col(date_col).alias("snapshot_date"))).withColumnRenamed(
        "snapshot_date", date_col)
    r = rows.join(F.broadcast(cal), date_col)
    w = Window.partitionBy(key).orderBy(date_col)
    r = r.withColumn("_prev_seen", F.lag(date_col).over(w)).withColumn("_next_seen", F.lead(date_col).over(w))
    for a in attrs:
        r = r.withColumn(f"_prev_{a}", F.lag(a).over(w))
    return r


def terminal_snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date, terminals that are new, returned, changed or deleted against the previous
    snapshot date that has a file."""
    attrs = feeds.TERMINAL_ATTRS
    r = _sightings(snapshots, "snapshot_date", "terminal_id", attrs)
    consecutive = F.col("_prev_seen").isNotNull() & (F.col("_prev_seen") == F.col("_prev_date"))
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    kind = (F.when(F.col("_prev_seen").isNull(), F.lit("new"))
            .when(~consecutive, F.lit("returned"))
            .when(differs, F.lit("changed")))
    present = r.select("snapshot_date", "terminal_id", kind.alias("change_kind")).where(F.col("change_kind").isNotNull())
    gone = r.where(F.col("_next_date").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_date"))))
    deleted = gone.select(F.col("_next_date").alias("snapshot_date"), "terminal_id", F.lit("deleted").alias("change_kind"))
    return present.unionByName(deleted)


def blacklist_file_diff(parsed: DataFrame) -> DataFrame:
    """Per blacklist file date, passports added to or removed from the previous file."""
    r = _sightings(parsed.select("file_date", "passport"), "file_date", "passport", [])
    added = r.where(F.col("_prev_seen").isNull() | (F.col("_prev_seen") != F.col("_prev_date")) | F.col("_prev_date").isNull())
    added = added.select("file_date", "passport", F.lit("added").alias("change"))
    gone = r.where(F.col("_next_date").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_date"))))
    removed = gone.select(F.col("_next_date").alias("file_date"), "passport", F.lit("removed").alias("change"))
    return added.unionByName(removed)


# -- history audits ------------------------------------------------------------------------------

def history_integrity(hist: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: keys, versions, and the number of keys with overlapping versions, gaps between
    consecutive versions, or not exactly one open version."""
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    h = (hist.select(key, "effective_from", "effective_to")
         .withColumn("_max_prev_to", F.max("effective_to").over(before))
         .withColumn("_next_from", F.lead("effective_from").over(w)))
    per_key = h.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.coalesce(F.col("_max_prev_to") >= F.col("effective_from"), F.lit(False)).cast("int")).alias("_overlap"),
        F.max(F.coalesce(C.just_before(F.col("_next_from")) != F.col("effective_to"), F.lit(False)).cast("int")).alias("_gap"),
        F.sum((F.col("effective_to") == C.open_end()).cast("int")).alias("_open"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"), F.sum("_versions").alias("versions"),
        F.sum("_overlap").alias("overlaps"), F.sum("_gap").alias("gaps"),
        F.sum((F.col("_open") != 1).cast("int")).alias("bad_open"),
    ).select(F.lit(table_name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("keys", "versions", "overlaps", "gaps", "bad_open")])


def orphan_transactions(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Transactions with no client chain at their time, with the first missing link."""
    alone = temporal.first_missing_link(tx.select("trans_id", "trans_date", "card_num"), cards, accounts, clients)
    reason = F.when(~F.col("has_card"), "no_card").when(~F.col("has_account"), "no_account").otherwise("no_client")
    return alone.select("trans_id", "trans_date", "card_num", reason.alias("reason"))


# -- directories ---------------------------------------------------------------------------------

def open_versions(hist: DataFrame, live_only: bool = False) -> DataFrame:
    out = hist.where(F.col("effective_to") == C.open_end())
    return out.where(F.col("deleted_flg") == "N") if live_only else out


def versions_at(hist: DataFrame, at: _dt.datetime, live_only: bool = False) -> DataFrame:
    t = C.ts(at)
    out = hist.where((F.col("effective_from") <= t) & (t <= F.col("effective_to")))
    return out.where(F.col("deleted_flg") == "N") if live_only else out


def card_owner_as_of(cards: DataFrame, accounts: DataFrame, clients: DataFrame, at: _dt.datetime) -> DataFrame:
    """For each card version valid at `at`, its account and client versions valid at `at`."""
    c = versions_at(cards, at).select(F.trim("card_num").alias("card_num"), "account")
    a = versions_at(accounts, at).select("account", "valid_to", "client")
    k = versions_at(clients, at).select("client_id", C.full_name().alias("fio"), "passport_num", "phone")
    return (c.join(a, "account").join(k, F.col("client") == F.col("client_id"))
            .select("card_num", "account", "valid_to", "client_id", "fio", "passport_num", "phone"))
