"""Runnable jobs over a folder of raw tables (`<data_dir>/<table>.parquet`).

Each job takes a SparkSession and the folder and returns a DataFrame. Load jobs write a fresh
warehouse under the session's shared checkpoint folder and return what they wrote; analysis jobs
derive the warehouse tables from the raw inputs in one plan (equal to a full load from empty) and
run their operator on them.

The report day and the example parameters below are this deployment's standard settings.
"""

from __future__ import annotations

import datetime as _dt
import functools
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import columns as C
from cardwatch.operators import audit, fraud, scd, temporal
from cardwatch.plans import warehouse as W
from cardwatch.plans.workspace import fresh_folder
from cardwatch.sources import feeds

log = logging.getLogger(__name__)

AS_OF = _dt.datetime(2025, 4, 1)
RAW_TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "src_cards", "src_accounts", "src_clients"]


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_table(spark, data_dir, name)


def inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: raw(spark, data_dir, name) for name in RAW_TABLES}


# ---------------------------------------------------------------------------------------------
# Warehouse tables derived from the raw inputs (equal to a full load from empty)
# ---------------------------------------------------------------------------------------------
# Each is written once as Parquet (under spark.checkpoint.dir), so that operators using a table in several
# branches read the columns they need instead of re-deriving it, and so that a lost executor costs a
# re-read rather than a replay of the whole derivation. Spark knows the size of such files and joins small tables
# without moving the transactions.

def _materialise(df: DataFrame) -> DataFrame:
    path = fresh_folder(df.sparkSession, "derived")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def transactions_table(spark, data_dir) -> DataFrame:
    valid = feeds.parse_transaction_feed(raw(spark, data_dir, "txn_feed"))
    return _materialise(scd.scd1_upsert(None, valid, "trans_id", W.TXN_ATTRS).select(
        "trans_id", *W.TXN_ATTRS, "create_dt", "update_dt"))


def blacklist_table(spark, data_dir) -> DataFrame:
    parsed = feeds.parse_blacklist_feed(raw(spark, data_dir, "blacklist_feed")).select(
        F.col("passport").alias("passport_num"), "entry_dt", "file_date")
    return _materialise(scd.insert_or_touch(None, parsed, "passport_num", ["entry_dt"]).select(
        "passport_num", "entry_dt", "create_dt", "update_dt"))


def terminal_history(spark, data_dir, mode: str = "any") -> DataFrame:
    snaps = feeds.parse_terminal_snapshots(raw(spark, data_dir, "terminal_feed"))
    return _materialise(scd.scd2_from_snapshots(None, snaps, "terminal_id", W.TERMINAL_ATTRS, mode=mode).select(
        "terminal_id", *W.TERMINAL_ATTRS, *scd.VERSION_COLUMNS))


def source_history(spark, data_dir, name: str) -> DataFrame:
    key, attrs, _ = W.SOURCES[name]
    changes = scd.extract_changes(raw(spark, data_dir, f"src_{name}"), C.LOAD_EVERYTHING)
    return _materialise(scd.scd2_from_changes(None, changes, key, attrs).select(key, *attrs, *scd.VERSION_COLUMNS))


def _dims(spark, data_dir):
    return (source_history(spark, data_dir, "cards"), source_history(spark, data_dir, "accounts"),
            source_history(spark, data_dir, "clients"))


# ---------------------------------------------------------------------------------------------
# Feeds and files
# ---------------------------------------------------------------------------------------------

def classify_landing_files(spark, data_dir):
    return feeds.classify_landing_files(raw(spark, data_dir, "landing_files"))


def parse_transaction_feed(spark, data_dir):
    """Valid rows written partitioned by file date, rejects to a quarantine table; returns the valid rows."""
    root = fresh_folder(spark, "parsed-transactions")
    valid, rejected = feeds.split_transaction_feed(raw(spark, data_dir, "txn_feed"))
    wh = W.Warehouse(spark, root)
    W.stage_batches(wh, valid)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/transactions")
    return W.read_staging(wh).select(*feeds.TXN_COLUMNS)


def quarantine_transaction_rows(spark, data_dir):
    return feeds.quarantine_transaction_rows(raw(spark, data_dir, "txn_feed"))


def parse_terminal_snapshots(spark, data_dir):
    return feeds.parse_terminal_snapshots(raw(spark, data_dir, "terminal_feed"))


def parse_blacklist_feed(spark, data_dir):
    return feeds.parse_blacklist_feed(raw(spark, data_dir, "blacklist_feed"))


def admit_batches(spark, data_dir, watermarks=None):
    """Which feed batches a run may load given stored watermarks (missing feeds count as 1900)."""
    if watermarks is None:
        watermarks = {"transactions": _dt.datetime(2025, 3, 10), "terminals": _dt.datetime(2025, 3, 20)}
    batches = feeds.feed_batches(raw(spark, data_dir, "txn_feed"), raw(spark, data_dir, "terminal_feed"),
                                 raw(spark, data_dir, "blacklist_feed"))
    return _admission(spark, batches, watermarks)


def _admission(spark, batches: DataFrame, watermarks: dict) -> DataFrame:
    wm = spark.createDataFrame(
        [(f, watermarks.get(f, C.LOAD_EVERYTHING).strftime("%Y-%m-%d %H:%M:%S")) for f in W.FEEDS],
        "feed string, last_update string").select("feed", F.col("last_update").cast("timestamp_ntz").alias("wm"))
    return batches.join(F.broadcast(wm), "feed", "left").select(
        "feed", "file_date", (F.col("file_date") > F.coalesce("wm", C.ts(C.LOAD_EVERYTHING))).alias("admitted"))


def stage_transaction_batch(spark, data_dir, day: _dt.datetime = _dt.datetime(2025, 3, 12)):
    """Stage one file date's valid rows, replacing only that date's staging partition."""
    wh = W.Warehouse(spark, fresh_folder(spark, "staging"))
    valid = feeds.parse_transaction_feed(raw(spark, data_dir, "txn_feed"))
    W.stage_batches(wh, valid.where(F.col("file_date") == C.ts(day)))
    return W.read_staging(wh).where(F.col("batch_day") == day.strftime("%Y-%m-%d")).select(*feeds.TXN_COLUMNS)


def _extract(spark, data_dir, name, watermark):
    changed = scd.extract_changes(raw(spark, data_dir, f"src_{name}"), watermark)
    path = f"{fresh_folder(spark, 'extract')}/{name}"
    changed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_changed_cards(spark, data_dir, watermark=_dt.datetime(2025, 3, 15)):
    return _extract(spark, data_dir, "cards", watermark)


def extract_changed_accounts(spark, data_dir, watermark=_dt.datetime(2025, 3, 15)):
    return _extract(spark, data_dir, "accounts", watermark)


def extract_changed_clients(spark, data_dir, watermark=_dt.datetime(2025, 3, 15)):
    return _extract(spark, data_dir, "clients", watermark)


# ---------------------------------------------------------------------------------------------
# Loads into a fresh warehouse
# ---------------------------------------------------------------------------------------------

def _fresh_run(spark, purpose):
    wh = W.Warehouse(spark, fresh_folder(spark, purpose))
    return wh, wh.begin()


def load_transactions_scd1(spark, data_dir):
    wh, run = _fresh_run(spark, "load-transactions")
    run.load_transactions(raw(spark, data_dir, "txn_feed"))
    run.commit()
    return wh.table("transactions")


def recover_late_batches(spark, data_dir, warehouse_root: str | None = None):
    """Load the transaction files as they arrived, which skips late ones, then repair the table with these. Returns the rows
    that the repair added or changed.

    All files that are loaded in turn go into one run, which gives the same table as a run for each.
    """
    wh = W.Warehouse(spark, warehouse_root or fresh_folder(spark, "late-batches"))
    listing, feed = raw(spark, data_dir, "landing_files"), raw(spark, data_dir, "txn_feed")
    late = _materialise(feeds.late_files(listing, feeds.parse_transaction_feed(feed), "transactions"))
    for name, date in sorted(tuple(r) for r in late.collect()):  # one row per late file
        log.info("skipping %s: dated %s, not after the watermark", name, date)
    run = wh.begin()
    run.load_transactions(feed.join(late, "file_name", "left_anti"), listing)
    run.commit()
    run = wh.begin()
    changed = run.repair_transactions(feed.join(late, "file_name", "left_semi"), listing)
    run.commit()
    return changed


def load_passport_blacklist(spark, data_dir):
    wh, run = _fresh_run(spark, "load-blacklist")
    run.load_blacklist(raw(spark, data_dir, "blacklist_feed"))
    run.commit()
    return wh.table("passport_blacklist")


def load_terminal_history(spark, data_dir, mode: str = "any"):
    wh, run = _fresh_run(spark, "load-terminals")
    run.load_terminals(raw(spark, data_dir, "terminal_feed"), mode=mode)
    run.commit()
    return wh.table("terminals_hist")


def load_terminal_history_all_differ(spark, data_dir):
    """Terminal history under the strict test: a new version only when type, city and address all differ."""
    return terminal_history(spark, data_dir, mode="all")


def _load_source(spark, data_dir, name):
    wh, run = _fresh_run(spark, f"load-{name}")
    run.load_source(name, raw(spark, data_dir, f"src_{name}"))
    run.commit()
    return wh.table(W.SOURCES[name][2])


def load_card_history(spark, data_dir):
    return _load_source(spark, data_dir, "cards")


def load_account_history(spark, data_dir):
    return _load_source(spark, data_dir, "accounts")


def load_client_history(spark, data_dir):
    return _load_source(spark, data_dir, "clients")


def run_daily_load(spark, data_dir, warehouse_root: str | None = None):
    """The whole daily run into a warehouse (a fresh one unless given); returns the report rows."""
    wh = W.Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    return W.run_daily(wh, inputs(spark, data_dir), AS_OF, listing=raw(spark, data_dir, "landing_files"))


def feed_watermarks(spark, data_dir):
    """Each feed's watermark after a full load."""
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    return wh.watermarks(W.run_loads(wh, inputs(spark, data_dir)))


def replay_loaded_files(spark, data_dir):
    """Run the daily load twice; the second run skips every batch. Returns its admission decisions."""
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    listing = raw(spark, data_dir, "landing_files")
    W.run_daily(wh, inputs(spark, data_dir), AS_OF, listing=listing)
    commit = wh.commit_state()
    W.run_daily(wh, inputs(spark, data_dir), AS_OF, listing=listing)
    batches = feeds.feed_batches(raw(spark, data_dir, "txn_feed"), raw(spark, data_dir, "terminal_feed"),
                                 raw(spark, data_dir, "blacklist_feed"))
    return _admission(spark, batches, commit.watermarks)


def resume_after_stop(spark, data_dir, stop_after: int = 3):
    """Stop a daily run right after its `stop_after`-th write, run it again, and return the report."""
    root = fresh_folder(spark, "warehouse")
    count = {"n": 0}

    def stop(kind, path):
        count["n"] += 1
        if count["n"] == stop_after:
            raise W.StopRun(f"stopped after writing {kind} at {path}")

    listing = raw(spark, data_dir, "landing_files")
    try:
        W.run_daily(W.Warehouse(spark, root, on_write=stop), inputs(spark, data_dir), AS_OF, listing=listing)
    except W.StopRun:
        pass
    return W.run_daily(W.Warehouse(spark, root), inputs(spark, data_dir), AS_OF, listing=listing)


# ---------------------------------------------------------------------------------------------
# Directories and joins
# ---------------------------------------------------------------------------------------------

def current_terminals(spark, data_dir):
    return audit.open_versions(terminal_history(spark, data_dir), live_only=True).select(
        "terminal_id", *W.TERMINAL_ATTRS, "effective_from")


def terminals_as_of(spark, data_dir, at=_dt.datetime(2025, 3, 15, 12)):
    return audit.versions_at(terminal_history(spark, data_dir), at, live_only=True).select(
        "terminal_id", *W.TERMINAL_ATTRS, "effective_from")


def current_clients(spark, data_dir):
    return audit.open_versions(source_history(spark, data_dir, "clients")).select(
        "client_id", C.full_name().alias("fio"), "date_of_birth", "passport_num", "passport_valid_to", "phone",
        "effective_from")


def card_owner_as_of(spark, data_dir, at=_dt.datetime(2025, 3, 20, 12)):
    return audit.card_owner_as_of(*_dims(spark, data_dir), at)


def blacklisted_clients(spark, data_dir):
    cur = audit.open_versions(source_history(spark, data_dir, "clients"))
    bl = blacklist_table(spark, data_dir)
    return cur.join(bl, "passport_num").select(
        "client_id", C.full_name().alias("fio"), "passport_num", "entry_dt", "create_dt")


def enriched_transactions(spark, data_dir):
    return fraud.enriched_transactions(transactions_table(spark, data_dir), *_dims(spark, data_dir))


def transactions_with_terminal_city(spark, data_dir):
    tx = transactions_table(spark, data_dir).select("trans_id", "trans_date", "card_num", "terminal")
    return temporal.with_terminal_city(tx, terminal_history(spark, data_dir)).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_city", "deleted_flg")


def orphan_transactions(spark, data_dir):
    return audit.orphan_transactions(transactions_table(spark, data_dir), *_dims(spark, data_dir))


def history_integrity_check(spark, data_dir):
    parts = [audit.history_integrity(terminal_history(spark, data_dir), "terminal_id", "terminals")]
    for name in ("cards", "accounts", "clients"):
        parts.append(audit.history_integrity(source_history(spark, data_dir, name), W.SOURCES[name][0], name))
    return functools.reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------------------
# Fraud rules
# ---------------------------------------------------------------------------------------------

def _report(spark, data_dir, rules, **options):
    cards, accounts, clients = _dims(spark, data_dir)
    terminals = terminal_history(spark, data_dir) if "3" in rules else None
    blacklist = blacklist_table(spark, data_dir) if "1" in rules else None
    return fraud.fraud_report(transactions_table(spark, data_dir), terminals, cards, accounts, clients, blacklist,
                              AS_OF, rules=rules, **options)


def fraud_bad_passport(spark, data_dir):
    return _report(spark, data_dir, ("1",))


def fraud_bad_passport_after_listing(spark, data_dir):
    return _report(spark, data_dir, ("1",), respect_entry_dt=True)


def fraud_expired_account(spark, data_dir):
    return _report(spark, data_dir, ("2",))


def fraud_city_hop(spark, data_dir):
    return _report(spark, data_dir, ("3",))


def fraud_city_hop_live_terminals(spark, data_dir):
    return _report(spark, data_dir, ("3",), include_deleted=False)


def quarantine_summary(spark, data_dir):
    """Rejected lines per transaction file and reason, with the file's number of lines, to chase the feed's suppliers."""
    counts = feeds.check_transaction_feed(raw(spark, data_dir, "txn_feed")).groupBy("file_name", "reason").count()
    # At most four rows per file are left, so the window is small for any file.
    lines = F.sum("count").over(Window.partitionBy("file_name"))
    return counts.withColumn("file_lines", lines).where("reason IS NOT NULL").select(
        "file_name", "reason", F.col("count").alias("rejected_lines"), "file_lines")


def fraud_reject_run(spark, data_dir):
    return _report(spark, data_dir, ("4",))


def fraud_reject_run_decreasing(spark, data_dir):
    return _report(spark, data_dir, ("4",), decreasing=True)


def fraud_report(spark, data_dir):
    """The combined report, written as the partition of its report day and read back."""
    report = _report(spark, data_dir, fraud.ALL_RULES)
    wh = W.Warehouse(spark, fresh_folder(spark, "report"))
    return wh.store_report(report, AS_OF)


def export_fraud_report_files(spark, data_dir):
    from cardwatch.sources import text_files
    folder = fresh_folder(spark, "export")
    text_files.export_report(_report(spark, data_dir, fraud.ALL_RULES), folder, AS_OF)
    return text_files.read_exported_report(spark, folder)


# ---------------------------------------------------------------------------------------------
# Feed audits and card sequences
# ---------------------------------------------------------------------------------------------

def transaction_corrections(spark, data_dir):
    return audit.transaction_corrections(feeds.parse_transaction_feed(raw(spark, data_dir, "txn_feed")))


def late_arriving_transactions(spark, data_dir):
    return audit.late_arrivals(feeds.parse_transaction_feed(raw(spark, data_dir, "txn_feed")))


def repeated_transaction_lines(spark, data_dir):
    return audit.repeated_lines(raw(spark, data_dir, "txn_feed"))


def conflicting_snapshot_rows(spark, data_dir):
    return audit.conflicting_snapshot_rows(raw(spark, data_dir, "terminal_feed"))


def blacklist_file_diff(spark, data_dir):
    return audit.blacklist_file_diff(feeds.parse_blacklist_feed(raw(spark, data_dir, "blacklist_feed")))


def terminal_snapshot_diff(spark, data_dir):
    return audit.terminal_snapshot_diff(feeds.parse_terminal_snapshots(raw(spark, data_dir, "terminal_feed")))


def card_next_transactions(spark, data_dir):
    tx = transactions_table(spark, data_dir).select("trans_id", "card_num", "trans_date", "oper_result")
    nb = temporal.neighbours(tx, "card_num", "trans_date", "trans_id", ["trans_id", "oper_result", "trans_date"],
                             n=3, direction="next", prefix="next")
    cols = []
    for k in (1, 2, 3):
        cols += [F.col(f"next{k}_trans_id").alias(f"next{k}_id"), F.col(f"next{k}_oper_result").alias(f"next{k}_result"),
                 F.col(f"next{k}_trans_date").alias(f"next{k}_date")]
    return nb.select("trans_id", "card_num", "trans_date", *cols)


def city_hop_transitions(spark, data_dir, seconds: int = 3600):
    tx = transactions_table(spark, data_dir).select("trans_id", "card_num", "trans_date", "terminal")
    tx = temporal.with_terminal_city(tx, terminal_history(spark, data_dir))
    nb = temporal.neighbours(tx, "card_num", "trans_date", "trans_id", ["trans_id", "terminal_city", "trans_date"],
                             n=1, direction="next", prefix="to")
    gap = C.epoch_seconds("to1_trans_date") - C.epoch_seconds("trans_date")
    return nb.where(F.col("terminal_city").isNotNull() & F.col("to1_terminal_city").isNotNull()
                    & (F.col("terminal_city") != F.col("to1_terminal_city")) & (gap < seconds)).select(
        "card_num", F.col("trans_id").alias("from_trans_id"), F.col("to1_trans_id").alias("to_trans_id"),
        F.col("terminal_city").alias("from_city"), F.col("to1_terminal_city").alias("to_city"),
        gap.cast("long").alias("seconds_apart"))


# ---------------------------------------------------------------------------------------------
# Day-by-day replays
# ---------------------------------------------------------------------------------------------

MONTH = [_dt.datetime(2025, 3, 1) + _dt.timedelta(days=i) for i in range(31)]


DATED_FEEDS = {"txn_feed": "transactions", "terminal_feed": "terminals", "blacklist_feed": "passport_blacklist"}


def _feeds_by_day(spark, data_dir) -> dict[str, DataFrame]:
    """The three feeds landed with a partition per file date, `file_day`, so that a day's load reads that day's lines only."""
    folder, out = fresh_folder(spark, "feeds-by-day"), {}
    for name, feed in DATED_FEEDS.items():
        rows = raw(spark, data_dir, name).withColumn("_date", C.parse_file_date("file_name", feed)).where("_date IS NOT NULL")
        landed = W.by_day(rows, "file_day", "_date").drop("_date")
        landed.write.partitionBy("file_day").parquet(f"{folder}/{name}")
        out[name] = spark.read.schema(landed.schema).parquet(f"{folder}/{name}")
    return out


def _as_known_on(spark, data_dir, day: _dt.datetime, by_day: dict[str, DataFrame], delivered=None) -> dict[str, DataFrame]:
    """The inputs as they stood on the evening of `day`: feed files dated `day`, taken from `by_day`, and source rows
    changed before the next midnight. With `delivered`, a set of (feed, date) pairs, a feed with no
    file that day is given as None."""
    nxt = C.ts(day + _dt.timedelta(days=1))
    out = {}
    for name, feed in DATED_FEEDS.items():
        if delivered is not None and (feed, day) not in delivered:
            out[name] = None
            continue
        out[name] = by_day[name].where(F.col("file_day") == f"{day:%Y-%m-%d}").drop("file_day")
    for name in ("src_cards", "src_accounts", "src_clients"):
        out[name] = raw(spark, data_dir, name).where(C.change_time() < nxt)
    return out


def daily_report_backfill(spark, data_dir, days=None, warehouse_root: str | None = None):
    """Replay the month one day at a time: each day loads that day's files and the source changes
    known by then, commits, and writes the next morning's report partition. Returns every day's report.

    Tables of a commit never change, so a day's report is made while the next days are being loaded."""
    wh = W.Warehouse(spark, warehouse_root or fresh_folder(spark, "backfill"))
    listing = raw(spark, data_dir, "landing_files")
    # The drop-folder listing holds one row per delivered file, so it is safe to read on the driver.
    delivered = {(r["feed"], r["file_date"]) for r in
                 feeds.classify_landing_files(listing).where("admitted").select("feed", "file_date").collect()}
    by_day = _feeds_by_day(spark, data_dir)
    with ThreadPoolExecutor(3) as pool:
        reports = []
        for day in days or MONTH:
            commit = W.run_loads(wh, _as_known_on(spark, data_dir, day, by_day, delivered), threads=6)
            reports.append(pool.submit(wh.write_report, day + _dt.timedelta(days=1), commit))
        for report in reports:
            report.result()
    return wh.read_report()


def incremental_client_history(spark, data_dir, days=None):
    """Run the client extract and history load once a day; returns the history after the last day."""
    wh = W.Warehouse(spark, fresh_folder(spark, "client-history"))
    src = raw(spark, data_dir, "src_clients")
    for day in days or MONTH:
        run = wh.begin()
        run.load_source("clients", src.where(C.change_time() < C.ts(day + _dt.timedelta(days=1))))
        run.commit()
    return wh.table("clients_hist")


# ---------------------------------------------------------------------------------------------
# Migration reconciliation
# ---------------------------------------------------------------------------------------------

def legacy_compatible_report(spark, data_dir):
    """The report as the legacy warehouse computed it after one first load, with some of its defects, to reconcile
    against during migration. It differs from `fraud_report` in how the dimensions were kept:

    - terminals get a new version only when type, city and address all differ, and closing a
      version overwrites its attributes with its successor's, so history shows later values;
    - cards, accounts and clients hold only their latest source row, so a key's first version starts
      at its latest change and earlier transactions find no owner;
    - transaction amounts keep only the first space-separated token.
    Feed files are admitted as the new warehouse admits them; the fraud rules are unchanged.

    Defects that only show over repeated loads are left out, so hits of a month of daily loads differ: a terminal that
    returned unchanged stayed deleted (here it reopens); later loads moved the end of all 'N' versions of a deleted
    terminal; an empty extract reset the watermark, and the next load duplicated versions; cards, accounts and clients
    gained a version with each day's changes.
    """
    feed = raw(spark, data_dir, "txn_feed")
    feed = feeds.admitted_rows(feed, raw(spark, data_dir, "landing_files"))
    legacy = feed.withColumn("amount", F.split(F.col("amount"), " ").getItem(0))
    valid = feeds.parse_transaction_feed(legacy)
    tx = scd.scd1_upsert(None, valid, "trans_id", W.TXN_ATTRS)
    term = terminal_history(spark, data_dir, mode="all")
    nxt = F.lead(F.struct(*W.TERMINAL_ATTRS, "deleted_flg")).over(
        Window.partitionBy("terminal_id").orderBy("effective_from"))
    term = term.withColumn("_next", nxt).select(
        "terminal_id",
        *[F.when(F.col("_next.deleted_flg") == "N", F.col(f"_next.{a}")).otherwise(F.col(a)).alias(a)
          for a in W.TERMINAL_ATTRS],
        *scd.VERSION_COLUMNS)
    dims = []
    for name in ("cards", "accounts", "clients"):
        key, attrs, _ = W.SOURCES[name]
        src = scd.extract_changes(raw(spark, data_dir, f"src_{name}"), C.LOAD_EVERYTHING)
        latest = src.groupBy(key).agg(F.max(F.struct("change_dt", *attrs)).alias("_l")).select(
            key, *[F.col(f"_l.{a}").alias(a) for a in attrs], F.col("_l.change_dt").alias("change_dt"))
        dims.append(scd.scd2_from_changes(None, latest, key, attrs))
    return fraud.fraud_report(tx, term, *dims, blacklist_table(spark, data_dir), AS_OF)
