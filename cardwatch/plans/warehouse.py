"""The warehouse: persisted tables, load watermarks and the commit protocol.

Layout under one root folder (a shared, cluster-visible path):

    tables/<table>/run=<n>-<id>/     new state of a table written by an attempt at run n
    extracts/<source>/run=<n>-<id>/  the landed source extract that it loaded
    events/terminals/run=<n>-<id>/   version starts found in the snapshots of a run
    landed/<feed>/run=<n>-<id>/      rows of the files of a drop folder, as delivered
    resolved/transactions/run=<n>-…/ the batch with one row per key, as it was merged into a table
    staging/transactions/batch_day=  one partition per staged transaction batch date
    quarantine/transactions/file_name=  rejected feed lines, one partition per file
    commits/run=<n>/                 the commit record of run n: watermarks and table locations
    report/report_day=<yyyy-MM-dd>/  one fraud-report partition per report day

A run writes every table it changes to a fresh folder, then writes its commit record last. Readers
and the next run only follow the latest commit record, so a run stopped after any write leaves the
previous state in force, and rerunning it yields exactly the uninterrupted result. Each write is
read back from storage, which also cuts lineage between steps.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import columns as C
from cardwatch.operators import fraud, scd
from cardwatch.sources import feeds

log = logging.getLogger(__name__)

TXN_ATTRS = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
TERMINAL_ATTRS = feeds.TERMINAL_ATTRS
SOURCES = {
    # source name -> (key, attributes, history table)
    "cards": ("card_num", ["account"], "cards_hist"),
    "accounts": ("account", ["valid_to", "client"], "accounts_hist"),
    "clients": ("client_id", ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                              "passport_valid_to", "phone"], "clients_hist"),
}
FEEDS = ["transactions", "passport_blacklist", "terminals", "cards", "accounts", "clients"]
TABLES = ["transactions", "passport_blacklist", "terminals_hist", "cards_hist", "accounts_hist", "clients_hist"]

TXN_TABLE_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()), T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("card_num", T.StringType()), T.StructField("oper_type", T.StringType()),
    T.StructField("amt", T.DecimalType(18, 2)), T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()), T.StructField("create_dt", T.TimestampNTZType()),
    T.StructField("update_dt", T.TimestampNTZType()),
])
PART_SCHEMAS = {"transactions": TXN_TABLE_SCHEMA}
_TIMES = {"entry_dt", "create_dt", "update_dt", "valid_to", "date_of_birth", "passport_valid_to", "effective_from", "effective_to"}
_COLUMNS = {"passport_blacklist": ["passport_num", "entry_dt", "create_dt", "update_dt"],
            "terminals_hist": ["terminal_id", *TERMINAL_ATTRS, *scd.VERSION_COLUMNS]} | {
    table: [key, *attrs, *scd.VERSION_COLUMNS] for key, attrs, table in SOURCES.values()}


def table_schema(name: str) -> T.StructType:
    """The columns of a warehouse table, which it also has before its first load."""
    if name in PART_SCHEMAS:
        return PART_SCHEMAS[name]
    return T.StructType([T.StructField(c, T.TimestampNTZType() if c in _TIMES else T.StringType()) for c in _COLUMNS[name]])


COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
])


@dataclass
class Commit:
    run: int = 0
    watermarks: dict[str, _dt.datetime] = field(default_factory=dict)
    locations: dict[str, str] = field(default_factory=dict)
    # Tables kept as one folder per partition value: table -> {partition value -> folder}.
    parts: dict[str, dict[str, str]] = field(default_factory=dict)

    def watermark(self, feed: str) -> _dt.datetime:
        return self.watermarks.get(feed, C.LOAD_EVERYTHING)


class StopRun(RuntimeError):
    """Raised by a write hook to stop a run at a chosen point."""


class Warehouse:
    """Committed warehouse state under `root`, and the runs that change it."""

    def __init__(self, spark: SparkSession, root: str, on_write: Callable[[str, str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write

    # -- storage helpers -----------------------------------------------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def _written(self, kind: str, path: str) -> None:
        if self.on_write is not None:
            self.on_write(kind, path)

    def write_parquet(self, df: DataFrame, path: str, kind: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        self._written(kind, path)
        return self.spark.read.parquet(path)

    # -- committed state -----------------------------------------------------------------------
    def commit_state(self) -> Commit:
        """The latest commit record; an empty warehouse has run 0 and every watermark at 1900."""
        path = f"{self.root}/commits"
        rows, latest = [], 0
        for latest in sorted(map(int, self.list_partitions(path, "run")), reverse=True):
            # The record holds a row per feed, table and day of transactions. A stopped write leaves none.
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/run={latest}").collect()
            if rows:
                break
        if not rows:
            return Commit()
        c = Commit(run=latest)
        for r in rows:
            if r["kind"] == "watermark":
                c.watermarks[r["name"]] = r["last_update"]
            elif r["kind"] == "table":
                c.locations[r["name"]] = r["location"]
            else:
                table, value = r["name"].split("/", 1)
                c.parts.setdefault(table, {})[value] = r["location"]
        return c

    def list_partitions(self, path: str, column: str) -> list[str]:
        """Values of `column` among the `column=value` folders directly under `path`."""
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not fs.exists(p):
            return []
        prefix = f"{column}="
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                out.append(jvm.org.apache.hadoop.fs.Path(name).getName()[len(prefix):])
        return sorted(_unescape(v) for v in out)

    def list_files(self, folder: str) -> list[str]:
        """Names of all files in a folder, hidden ones included."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in fs.listStatus(path) if f.isFile())

    def table(self, name: str, commit: Commit | None = None) -> DataFrame | None:
        commit = commit or self.commit_state()
        if name in commit.parts:
            return read_parts(self.spark, commit.parts[name].values(), PART_SCHEMAS[name])
        if name in commit.locations:
            return self.spark.read.parquet(commit.locations[name])
        return self.spark.createDataFrame([], table_schema(name)) if name in TABLES else None

    def watermarks(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.commit_state()
        rows = [(f, commit.watermark(f)) for f in FEEDS]
        return self.spark.createDataFrame(rows, "feed string, last_update timestamp_ntz")

    def begin(self) -> "Run":
        return Run(self, self.commit_state())

    # -- report --------------------------------------------------------------------------------
    def report_path(self) -> str:
        return f"{self.root}/report"

    def write_report(self, as_of: _dt.datetime, commit: Commit | None = None, **options) -> DataFrame:
        """Compute the fraud report from the committed tables and replace report day `as_of`. Tables whose feed
        has not arrived yet are empty."""
        commit = commit or self.commit_state()
        t = {name: self.table(name, commit) for name in TABLES}
        return self.store_report(fraud.fraud_report(
            t["transactions"], t["terminals_hist"], t["cards_hist"], t["accounts_hist"], t["clients_hist"],
            t["passport_blacklist"], as_of, **options), as_of)

    def store_report(self, report: DataFrame, as_of: _dt.datetime) -> DataFrame:
        """Replace the report of day `as_of`, also by an empty one, and read it back."""
        path = f"{self.report_path()}/report_day={as_of:%Y-%m-%d}"
        report.write.mode("overwrite").parquet(path)
        self._written("report", path)
        return self.read_report(as_of)

    def read_report(self, as_of: _dt.datetime | None = None) -> DataFrame:
        df = self.spark.read.schema(report_schema().add("report_day", T.StringType())).parquet(self.report_path())
        if as_of is not None:
            df = df.where(F.col("report_day") == as_of.strftime("%Y-%m-%d"))
        return df.select(*fraud.REPORT_COLUMNS)


def report_schema() -> T.StructType:
    return T.StructType([
        T.StructField("event_dt", T.TimestampNTZType()), T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()), T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()), T.StructField("report_dt", T.TimestampNTZType()),
    ])


class Run:
    """One load run: collects new table locations and watermarks, then commits them together."""

    def __init__(self, wh: Warehouse, base: Commit):
        self.wh = wh
        self.base = base
        self.number = base.run + 1
        # A run that was stopped and starts again writes to other folders.
        self.folder = f"run={self.number}-{uuid.uuid4().hex[:8]}"
        self.watermarks = dict(base.watermarks)
        self.locations = dict(base.locations)
        self.parts = {t: dict(p) for t, p in base.parts.items()}
        self.skipped: list[tuple[str, _dt.datetime]] = []

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def _table(self, name: str) -> DataFrame | None:
        if name in self.parts:
            return read_parts(self.spark, self.parts[name].values(), PART_SCHEMAS[name])
        loc = self.locations.get(name)
        return None if loc is None else self.spark.read.parquet(loc)

    def _current(self, name: str) -> DataFrame:
        """The table as it stands in this run, empty before its first load."""
        table = self._table(name)
        return self.spark.createDataFrame([], table_schema(name)) if table is None else table

    def _write_table(self, name: str, df: DataFrame, step: str = "load") -> DataFrame:
        path = f"{self.wh.root}/tables/{name}/{self.folder}-{step}"  # a later step of the run reads an earlier one's
        out = self.wh.write_parquet(df, path, f"table:{name}")
        self.locations[name] = path
        return out

    def _admit(self, feed: str, dated: DataFrame, date_col: str) -> tuple[DataFrame, list]:
        """Rows of batches dated after the feed's watermark, and the dates to apply, oldest first.
        The list of batch dates is one entry per file, so it is safe to bring to the driver for logging."""
        wm = self.watermarks.get(feed, C.LOAD_EVERYTHING)
        dates = sorted(r[0] for r in dated.select(date_col).distinct().collect())
        for d in dates:
            if d <= wm:
                self.skipped.append((feed, d))
                log.info("skipping %s batch %s: not after watermark %s", feed, d, wm)
        admitted = [d for d in dates if d > wm]
        return dated.where(F.col(date_col) > C.ts(wm)), admitted

    # -- transactions: SCD1 ----------------------------------------------------------------------
    def load_transactions(self, raw: DataFrame, listing: DataFrame | None = None) -> DataFrame | None:
        """Validate, stage and upsert the transaction batches dated after the watermark.

        Lines are parsed once: the checked lines of new batches (and lines with no valid file name)
        are persisted for the run, and both the staged batch and the quarantine are taken from them.
        Only the batch dates of these lines are loaded: staging may also hold dates of a run that was stopped.
        """
        raw = feeds.admitted_rows(raw, listing)
        wm = self.watermarks.get("transactions", C.LOAD_EVERYTHING)
        self._log_skipped("transactions", raw)
        checked = feeds.check_transaction_feed(raw).where(
            F.col("file_date").isNull() | (F.col("file_date") > C.ts(wm)))
        batch, days = self._stage_lines(checked)
        if not days:
            return self._current("transactions")
        out = self._upsert_transactions(batch)
        self.watermarks["transactions"] = max(days)
        return out

    def _stage_lines(self, checked: DataFrame) -> tuple[DataFrame, list[_dt.datetime]]:
        """Write checked lines to staging or quarantine; returns the staged rows and their batch dates, oldest first."""
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = feeds.valid_lines(checked)
            # One row per batch date: bounded by days, not rows.
            days = sorted(r[0] for r in valid.select("file_date").distinct().collect())
            staged = stage_batches(self.wh, valid)
            self.wh._written("staging:transactions", staging_path(self.wh))
            qpath = f"{self.wh.root}/quarantine/transactions"
            (feeds.rejected_lines(checked).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_name").parquet(qpath))
            self.wh._written("quarantine:transactions", qpath)
        finally:
            checked.unpersist()
        return staged.where(F.col("batch_day").isin(*(f"{d:%Y-%m-%d}" for d in days))).select(*feeds.TXN_COLUMNS), days

    def _log_skipped(self, feed: str, raw: DataFrame) -> None:
        """Log the batches that are not after the watermark, found from file names alone."""
        wm = self.watermarks.get(feed, C.LOAD_EVERYTHING)
        dates = (raw.select(C.parse_file_date("file_name", feed).alias("d")).distinct()
                 .where(F.col("d").isNotNull() & (F.col("d") <= C.ts(wm))).collect())
        for r in sorted(dates):
            self.skipped.append((feed, r[0]))
            log.info("skipping %s batch %s: not after watermark %s", feed, r[0], wm)

    def _upsert_transactions(self, batch: DataFrame) -> DataFrame:
        """Type-1 upsert that rewrites only what changes.

        The table is kept as one folder per first-load day (`create_day`). Keys of the batch that are
        already in the table name the days to rewrite; new keys start new days. Every other day keeps
        its folder, so a daily run writes the new day plus the few days its corrections touch. The batch is reduced
        to one row per key once. Merging into a table reads that several times, so it is written; a first load reads it once.
        """
        parts = dict(self.parts.get("transactions", {}))
        resolved = scd.resolve_batch(batch, "trans_id", TXN_ATTRS, "file_date")
        target = None
        if parts:
            resolved = self.wh.write_parquet(resolved, f"{self.wh.root}/resolved/transactions/{self.folder}-{uuid.uuid4().hex[:8]}", "resolved:transactions")
            current = read_parts(self.spark, parts.values(), TXN_TABLE_SCHEMA)
            # Any stored row matching a batch key has an id at least the batch's smallest id. Ids grow
            # with time, so this implied filter lets Parquet statistics skip all older row groups.
            lowest, earliest, latest = resolved.agg(F.min("trans_id"), F.min("_first"), F.max("_first")).first()
            hit = (current.select("trans_id", "create_dt").where(F.col("trans_id") >= F.lit(lowest))
                   .join(resolved.select("trans_id"), "trans_id", "left_semi"))
            # One row per touched day: bounded by days, not rows.
            touched = {r[0] for r in hit.select(F.date_format("create_dt", "yyyy-MM-dd")).distinct().collect()}
            # A late batch also adds rows to days that are there already.
            touched |= {d for d in parts if earliest and f"{earliest:%Y-%m-%d}" <= d <= f"{latest:%Y-%m-%d}"}
            if touched:
                # A late batch can move the first day of all rows of a day, which is then gone.
                target = read_parts(self.spark, [parts.pop(d) for d in sorted(touched)], TXN_TABLE_SCHEMA)
        new = scd.merge_resolved(target, resolved, "trans_id", TXN_ATTRS).select(*TXN_TABLE_SCHEMA.fieldNames())
        path = f"{self.wh.root}/tables/transactions/{self.folder}-{uuid.uuid4().hex[:8]}"
        (by_day(new, "create_day", "create_dt")
         .write.mode("overwrite").partitionBy("create_day").parquet(path))
        self.wh._written("table:transactions", path)
        for day in self.wh.list_partitions(path, "create_day"):
            parts[day] = f"{path}/create_day={day}"
        self.parts["transactions"] = parts
        return read_parts(self.spark, parts.values(), TXN_TABLE_SCHEMA)

    def repair_transactions(self, raw: DataFrame, listing: DataFrame | None = None) -> DataFrame:
        """Merge the transaction files that came late and were skipped, and return the rows that this added or changed.

        Each row keeps the values of its latest file date, and its audit dates become those of a load in date order. The
        watermark stays. Every row of the result is as repaired, with `action` 'inserted' or 'updated'; repairing again
        returns none. Lines that fail validation are quarantined as in a load.
        """
        before = dict(self.parts.get("transactions", {}))
        batch, days = self._stage_lines(feeds.check_transaction_feed(feeds.admitted_rows(raw, listing)))
        for day in days:
            log.info("repairing with the late transactions batch %s", day)
        if not days:
            return self._current("transactions").select("trans_id", F.lit("updated").alias("action"), *TXN_TABLE_SCHEMA.fieldNames()[1:]).where("false")
        self._upsert_transactions(batch)
        after = self.parts["transactions"]
        # Days that keep their folder hold no row of the batch, and rows that are the same in both drop out.
        gone, new = ([a[day] for day in a if a[day] != b.get(day)] for a, b in ((before, after), (after, before)))
        return scd.changed_rows(*(read_parts(self.spark, folders, TXN_TABLE_SCHEMA) for folders in (gone, new)), "trans_id")

    # -- blacklist: insert or touch ----------------------------------------------------------------
    def load_blacklist(self, raw: DataFrame, listing: DataFrame | None = None) -> DataFrame | None:
        raw = feeds.admitted_rows(raw, listing)
        parsed = feeds.parse_blacklist_feed(raw).select(
            F.col("passport").alias("passport_num"), "entry_dt", "file_date")
        batch, dates = self._admit("passport_blacklist", parsed, "file_date")
        if not dates:
            return self._current("passport_blacklist")
        new = scd.insert_or_touch(self._table("passport_blacklist"), batch, "passport_num", ["entry_dt"])
        out = self._write_table("passport_blacklist", new.select("passport_num", "entry_dt", "create_dt", "update_dt"))
        self.watermarks["passport_blacklist"] = max(dates)
        return out

    # -- terminals: SCD2 from snapshots ------------------------------------------------------------
    def load_terminals(self, raw: DataFrame, listing: DataFrame | None = None, mode: str = "any") -> DataFrame | None:
        raw = feeds.admitted_rows(raw, listing)
        snaps = feeds.parse_terminal_snapshots(raw)
        batch, dates = self._admit("terminals", snaps, "snapshot_date")
        if not dates:
            return self._current("terminals_hist")
        hist = self._table("terminals_hist")
        last = self.watermarks.get("terminals") if hist is not None else None
        # Merging reads the version starts several times, so they are derived once and written.
        events = self.wh.write_parquet(scd.snapshot_changes(hist, batch, "terminal_id", TERMINAL_ATTRS, last, mode),
                                       f"{self.wh.root}/events/terminals/{self.folder}", "events:terminals")
        new = scd.merge_events(hist, events, "terminal_id", TERMINAL_ATTRS)
        out = self._write_table("terminals_hist", new.select("terminal_id", *TERMINAL_ATTRS, *scd.VERSION_COLUMNS))
        self.watermarks["terminals"] = max(dates)
        return out

    # -- source tables: extract, land, SCD2 from changes -------------------------------------------
    def load_source(self, name: str, source: DataFrame) -> DataFrame | None:
        """Extract rows changed after the watermark, land them once, then load that landed copy, so the
        history and the new watermark are computed from the same rows."""
        key, attrs, table = SOURCES[name]
        wm = self.watermarks.get(name, C.LOAD_EVERYTHING)
        extract = scd.extract_changes(source, wm)
        path = f"{self.wh.root}/extracts/{name}/{self.folder}"
        landed = self.wh.write_parquet(extract, path, f"extract:{name}")
        top = landed.agg(F.max("change_dt")).first()[0]
        if top is None:
            return self._current(table)
        new = scd.scd2_from_changes(self._table(table), landed, key, attrs)
        out = self._write_table(table, new.select(key, *attrs, *scd.VERSION_COLUMNS))
        self.watermarks[name] = max(top, wm)
        return out

    def close_deleted(self, name: str, present: DataFrame, at: _dt.datetime) -> DataFrame:
        """Close the history of a source table's keys that are not in `present`, its key list at time `at`."""
        key, attrs, table = SOURCES[name]
        return self._write_table(table, scd.close_missing(self._current(table), present, key, attrs, at).select(key, *attrs, *scd.VERSION_COLUMNS),
                                 "deletes")

    # -- commit ------------------------------------------------------------------------------------
    def commit(self) -> Commit:
        """Write the commit record last: from here on readers see this run's tables and watermarks."""
        rows = [("watermark", f, self.watermarks.get(f, C.LOAD_EVERYTHING), None) for f in FEEDS]
        rows += [("table", t, None, loc) for t, loc in sorted(self.locations.items())]
        rows += [("part", f"{t}/{v}", None, loc) for t, p in sorted(self.parts.items()) for v, loc in sorted(p.items())]
        df = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        path = f"{self.wh.root}/commits/run={self.number}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        self.wh._written("commit", path)
        return Commit(self.number, dict(self.watermarks), dict(self.locations),
                      {t: dict(p) for t, p in self.parts.items()})


def read_parts(spark: SparkSession, folders, schema: T.StructType) -> DataFrame:
    """The union of a partitioned table's current folders (each folder is one partition value)."""
    folders = list(folders)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _unescape(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)


def by_day(rows: DataFrame, name: str, time: str) -> DataFrame:
    """Rows with their day, gathered by it for writing: a few files per day, and a large day still goes to several tasks."""
    return rows.withColumn(name, F.date_format(time, "yyyy-MM-dd")).hint("rebalance", F.col(name))


def staging_path(wh: Warehouse) -> str:
    return f"{wh.root}/staging/transactions"


def stage_batches(wh: Warehouse, valid: DataFrame) -> DataFrame:
    """Replace the staging partitions (`batch_day=yyyy-MM-dd`) of the batch dates present in `valid`,
    and no others; returns the whole staging table with its `batch_day` partition column."""
    path = staging_path(wh)
    (by_day(valid, "batch_day", "file_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_day").parquet(path))
    return read_staging(wh)


def read_staging(wh: Warehouse) -> DataFrame:
    schema = T.StructType([
        T.StructField("trans_id", T.StringType()), T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("amt", T.DecimalType(18, 2)), T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()), T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()), T.StructField("file_date", T.TimestampNTZType()),
        T.StructField("batch_day", T.StringType()),
    ])
    return wh.spark.read.schema(schema).parquet(staging_path(wh))


def run_loads(wh: Warehouse, inputs: dict[str, DataFrame], listing: DataFrame | None = None,
              terminal_mode: str = "any", threads: int = 1) -> Commit:
    """Load the three feeds and three source tables, then commit tables and watermarks together.

    Loads touch different tables, so several may run at once. A feed given as None has no file in this run.
    """
    run = wh.begin()
    loads = [lambda n=name: run.load_source(n, inputs[f"src_{n}"]) for name in SOURCES]
    for name, load, options in (("terminal_feed", run.load_terminals, {"mode": terminal_mode}),
                                ("blacklist_feed", run.load_blacklist, {}), ("txn_feed", run.load_transactions, {})):
        if inputs.get(name) is not None:
            loads.insert(0, lambda n=name, f=load, o=options: f(inputs[n], listing, **o))
    with ThreadPoolExecutor(threads) as pool:
        started = []
        for load in loads:
            started.append(pool.submit(load))
            if threads == 1:
                started[-1].result()
        for load in started:
            load.result()
    return run.commit()


def run_daily(wh: Warehouse, inputs: dict[str, DataFrame], as_of: _dt.datetime, listing: DataFrame | None = None,
              terminal_mode: str = "any", **report_options) -> DataFrame:
    """The daily run: load and commit everything, then write the report of day `as_of` from the committed state."""
    return wh.write_report(as_of, run_loads(wh, inputs, listing, terminal_mode), **report_options)
