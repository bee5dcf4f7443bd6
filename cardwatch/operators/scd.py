"""Slowly changing dimensions as pure functions from (old state, batch) to new state.

Parquet tables cannot be updated in place, so every operator returns the whole new state; the caller
writes it to a fresh location (see `cardwatch.plans.warehouse`). A batch may span several batch
dates: each operator resolves them in date order in one pass, which gives the same rows as applying
the dates one at a time.

Work is keyed: batches are reduced per key with map-side combine before any join, type-2 windows
run per key (a key's versions are few), and keys a batch does not touch pass through untouched.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import columns as C

VERSION_COLUMNS = ["effective_from", "effective_to", "deleted_flg"]


# ---------------------------------------------------------------------------------------------
# Type 1
# ---------------------------------------------------------------------------------------------

def resolve_batch(batch: DataFrame, key: str, attrs: Sequence[str], date_col: str) -> DataFrame:
    """Per key: attributes of the latest batch date (greatest attributes, NULLs lowest, within one
    date), plus the first and last batch dates the key was seen in.

    Most keys come once, so rows are dealt out by key first: reducing them before that would sort whole input splits for nothing."""
    latest = F.max(F.struct(F.col(date_col), *[F.col(a) for a in attrs])).alias("_latest")
    return (
        batch.repartition(key).groupBy(key)
        .agg(latest, F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
        .select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "_first", "_last")
    )


def scd1_upsert(target: DataFrame | None, batch: DataFrame, key: str, attrs: Sequence[str],
                date_col: str = "file_date") -> DataFrame:
    """Type-1 upsert with batch-date audit columns; see `merge_resolved`."""
    return merge_resolved(target, resolve_batch(batch, key, attrs, date_col), key, attrs)


def merge_resolved(target: DataFrame | None, new: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Merge a resolved batch into a type-1 table, whatever the order in which batches arrive.

    A key takes all attributes from its latest batch date, a NULL of that date included, so a late batch with older values
    changes none of them. `create_dt` is the first batch date that carried the key; `update_dt` is the last one if the key was
    seen on two or more dates, else NULL. Merging a batch again changes nothing.
    """
    fresh = new.select(
        key, *attrs,
        F.col("_first").alias("create_dt"),
        F.when(F.col("_first") != F.col("_last"), F.col("_last")).alias("update_dt"),
    )
    if target is None:
        return fresh

    def dated(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key), F.col("create_dt").alias("first"),
                           F.struct(F.coalesce("update_dt", "create_dt").alias("date"), *attrs).alias("row"))

    t, n = dated(target).alias("t"), dated(fresh).alias("n")
    first, row = F.least("t.first", "n.first"), F.greatest("t.row", "n.row")  # NULL only if both are
    return (t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
            .select(F.coalesce(f"n.{key}", f"t.{key}").alias(key), first.alias("create_dt"), row.alias("row"))
            .select(key, *[F.col(f"row.{a}").alias(a) for a in attrs], "create_dt",
                    F.when(F.col("row.date") != F.col("create_dt"), F.col("row.date")).alias("update_dt")))


def state_versions(batch: DataFrame, key: str, attrs: Sequence[str], date_col: str = "file_date") -> DataFrame:
    """What was known of each key from which batch date on: (key, attributes, known_from, known_to).

    A batch date opens a version if the key is new or differs from the date that listed it before (two NULLs are equal), so a
    return to older values does too. Within one date the greatest attributes count, as in `resolve_batch`. The versions known on
    any date are the rows of an upsert of all batches up to it.
    """
    by_key = Window.partitionBy(key).orderBy(date_col)
    states = batch.groupBy(key, date_col).agg(F.max(F.struct(*attrs)).alias("_state"))
    opened = states.withColumn("_before", F.lag("_state").over(by_key)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    until = F.coalesce(C.just_before(F.lead(date_col).over(by_key)), C.open_end())
    return opened.select(key, *[F.col(f"_state.{a}").alias(a) for a in attrs], F.col(date_col).alias("known_from"), until.alias("known_to"))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of `after` that `before` lacks or has with another value in any column (two NULLs are equal), with `action`
    'inserted' or 'updated'. Keys are unique in both."""
    others = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("_key"), F.struct(*others).alias("_old"))
    joined = after.join(old, F.col(key) == F.col("_key"), "left")
    return joined.where(~F.struct(*others).eqNullSafe(F.col("_old"))).select(
        key, F.when(F.col("_key").isNull(), "inserted").otherwise("updated").alias("action"), *others)


def insert_or_touch(target: DataFrame | None, batch: DataFrame, key: str, attrs: Sequence[str],
                    date_col: str = "file_date") -> DataFrame:
    """Insert new keys with their first batch's attributes; a later sighting only moves `update_dt`.
    Nothing is ever deleted and the first attributes win."""
    first = F.min(F.struct(F.col(date_col), *[F.col(a) for a in attrs])).alias("_first_row")
    new = (
        batch.groupBy(key)
        .agg(first, F.max(date_col).alias("_last"))
        .select(key, *[F.col(f"_first_row.{a}").alias(a) for a in attrs],
                F.col(f"_first_row.{date_col}").alias("_first"), "_last")
    )
    fresh = new.select(
        key, *attrs, F.col("_first").alias("create_dt"),
        F.when(F.col("_first") != F.col("_last"), F.col("_last")).alias("update_dt"),
    )
    if target is None:
        return fresh
    t = target.select(key, *attrs, "create_dt", "update_dt").alias("t")
    n = new.alias("n")
    joined = t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
    in_batch = F.col(f"n.{key}").isNotNull()
    in_target = F.col(f"t.{key}").isNotNull()
    return joined.select(
        F.coalesce(F.col(f"t.{key}"), F.col(f"n.{key}")).alias(key),
        *[F.when(in_target, F.col(f"t.{a}")).otherwise(F.col(f"n.{a}")).alias(a) for a in attrs],
        F.when(in_target, F.col("t.create_dt")).otherwise(F.col("n._first")).alias("create_dt"),
        F.when(in_batch & in_target, F.col("n._last"))
        .when(in_batch, F.when(F.col("n._first") != F.col("n._last"), F.col("n._last")))
        .otherwise(F.col("t.update_dt"))
        .alias("update_dt"),
    )


# ---------------------------------------------------------------------------------------------
# Type 2
# ---------------------------------------------------------------------------------------------

def close_versions(versions: DataFrame, key: str) -> DataFrame:
    """Set each version's `effective_to` to one second before the key's next version, or the open end."""
    w = Window.partitionBy(key).orderBy("effective_from")
    nxt = F.lead("effective_from").over(w)
    return versions.withColumn("effective_to", F.coalesce(C.just_before(nxt), C.open_end()))


def merge_events(hist: DataFrame | None, events: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Union new version starts with the touched keys' history, keep one row per (key, effective_from)
    (greatest on attributes, NULLs lowest) and recompute the version ends. Untouched keys pass through."""
    cols = [key, *attrs, "effective_from", "deleted_flg"]
    if hist is None:
        combined = events.select(*cols)
        untouched = None
    else:
        touched = events.select(key).distinct()
        old = hist.select(*cols)
        combined = old.join(touched, key, "left_semi").unionByName(events.select(*cols))
        untouched = hist.join(touched, key, "left_anti").select(*cols, "effective_to")
    best = F.max(F.struct(*[F.col(a) for a in attrs], F.col("deleted_flg"))).alias("_v")
    dedup = (
        combined.groupBy(key, "effective_from").agg(best)
        .select(key, *[F.col(f"_v.{a}").alias(a) for a in attrs], "effective_from", F.col("_v.deleted_flg").alias("deleted_flg"))
    )
    closed = close_versions(dedup, key)
    out = closed.select(key, *attrs, *VERSION_COLUMNS)
    if untouched is not None:
        out = untouched.select(key, *attrs, *VERSION_COLUMNS).unionByName(out)
    return out


def scd2_from_changes(hist: DataFrame | None, changes: DataFrame, key: str, attrs: Sequence[str],
                      change_col: str = "change_dt") -> DataFrame:
    """Type-2 history from changed source rows: every distinct (key, change time) opens a version at
    that time, whether or not anything changed, and closes the key's previous version one second
    earlier. Exact repeats and re-applied rows change nothing."""
    events = changes.select(key, *attrs, F.col(change_col).alias("effective_from"), F.lit("N").alias("deleted_flg"))
    return merge_events(hist, events, key, attrs)


def close_missing(hist: DataFrame, present: DataFrame, key: str, attrs: Sequence[str], at) -> DataFrame:
    """Close the keys of a type-2 history that its source no longer holds: `present` lists those that it still has at `at`.

    An open version of another key ends one second earlier, and a 'Y' version with the same attributes follows. Keys closed
    before stay as they are, so the same list can be applied again.
    """
    gone = (hist.where((F.col("effective_to") == C.open_end()) & (F.col("deleted_flg") == "N"))
            .join(present.select(key).distinct(), key, "left_anti"))
    events = gone.select(key, *attrs, C.ts(at).alias("effective_from"), F.lit("Y").alias("deleted_flg"))
    return merge_events(hist, events, key, attrs)


def snapshot_calendar(dates: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Distinct snapshot dates with their previous and next snapshot date.

    One row per delivered snapshot file, so the frame is bounded by the number of days, not by the
    data; the global window over it runs on a handful of rows.
    """
    d = dates.select(date_col).distinct()
    w = Window.orderBy(date_col)
    return d.select(date_col, F.lag(date_col).over(w).alias("_prev_date"), F.lead(date_col).over(w).alias("_next_date"))


def _snapshot_rows(hist: DataFrame | None, snapshots: DataFrame, key: str, attrs: Sequence[str],
                   last_applied) -> DataFrame:
    """Snapshot rows, seeded with the keys present at the last applied snapshot (the open 'N'
    versions), each with its calendar neighbours and its own previous and next sighting."""
    rows = snapshots.select("snapshot_date", key, *attrs, F.lit(False).alias("_seed"))
    if hist is not None and last_applied is not None:
        seed = (
            hist.where((F.col("effective_to") == C.open_end()) & (F.col("deleted_flg") == "N"))
            .select(C.ts(last_applied).alias("snapshot_date"), key, *attrs, F.lit(True).alias("_seed"))
        )
        rows = seed.unionByName(rows)
    cal = snapshot_calendar(rows)
    rows = rows.join(F.broadcast(cal), "snapshot_date")
    w = Window.partitionBy(key).orderBy("snapshot_date")
    rows = rows.withColumn("_prev_seen", F.lag("snapshot_date").over(w)).withColumn(
        "_next_seen", F.lead("snapshot_date").over(w))
    for a in attrs:
        rows = rows.withColumn(f"_prev_{a}", F.lag(a).over(w))
    return rows


def snapshot_events(hist: DataFrame | None, snapshots: DataFrame, key: str, attrs: Sequence[str],
                    last_applied=None) -> DataFrame:
    """Version starts implied by a run of snapshots, under the any-attribute change test.

    A key opens an 'N' version at a date where it is present and was absent from the previous
    snapshot, or differs from it (NULL-safe, exact). A key present in one snapshot and absent from the
    next opens one 'Y' tombstone at that next date with its last attributes.
    """
    rows = _snapshot_rows(hist, snapshots, key, attrs, last_applied)
    absent_before = F.col("_prev_seen").isNull() | (F.col("_prev_seen") != F.col("_prev_date")) | F.col("_prev_date").isNull()
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    opens = F.when(~F.col("_seed") & (absent_before | differs), _start("snapshot_date", "N"))
    # Both kinds come out of one pass over the rows.
    return rows.select(key, *attrs, F.inline(F.array_compact(F.array(opens, F.when(_leaves(), _start("_next_date", "Y"))))))


def _start(at: str, flag: str) -> Column:
    return F.struct(F.col(at).alias("effective_from"), F.lit(flag).alias("deleted_flg"))


def _leaves() -> Column:
    """The key is missing from the snapshot after this one."""
    return F.col("_next_date").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_date")))


def scd2_from_snapshots(hist: DataFrame | None, snapshots: DataFrame, key: str, attrs: Sequence[str],
                        last_applied=None, mode: str = "any") -> DataFrame:
    """Type-2 history from full snapshots, with tombstones for keys that leave and new versions for
    keys that come back. `last_applied` is the date of the last snapshot already in `hist`.

    mode='any' opens a version when any attribute differs from the previous snapshot. mode='all'
    keeps the strict test: a key present in consecutive snapshots opens a version only when every
    attribute differs from its current version, a NULL on either side counting as equal.
    """
    return merge_events(hist, snapshot_changes(hist, snapshots, key, attrs, last_applied, mode), key, attrs)


def snapshot_changes(hist: DataFrame | None, snapshots: DataFrame, key: str, attrs: Sequence[str], last_applied=None,
                     mode: str = "any") -> DataFrame:
    """The version starts that `scd2_from_snapshots` merges into the history."""
    events = {"any": snapshot_events, "all": _all_differ_events}.get(mode)
    if events is None:
        raise ValueError(f"unknown change test {mode!r}")
    return events(hist, snapshots, key, attrs, last_applied)


def _all_differ_events(hist, snapshots, key, attrs, last_applied) -> DataFrame:
    """Under the strict test a key's next version depends on its current version, not on the previous snapshot, so its
    sightings are folded in order. A key has one sighting per snapshot file at most, which bounds the arrays."""
    rows = _snapshot_rows(hist, snapshots, key, attrs, last_applied)
    seen = F.struct("snapshot_date", F.struct(*attrs).alias("now"), "_seed", _leaves().alias("leaves"), "_next_date",
                    F.coalesce(F.col("_prev_seen") == F.col("_prev_date"), F.lit(False)).alias("stayed"))
    values = ", ".join(f"{a}: string" for a in attrs)
    nothing = F.lit(None).cast(f"struct<current: struct<{values}>, starts: array<struct<v: struct<{values}>, effective_from: timestamp_ntz, deleted_flg: string>>>")

    def step(state: Column, row: Column) -> Column:
        differs = functools.reduce(Column.__and__, [F.coalesce(row["now"][a] != state["current"][a], F.lit(False)) for a in attrs])
        opens = ~row["_seed"] & (~row["stayed"] | state.isNull() | differs)
        current = F.when(row["_seed"] | opens, row["now"]).otherwise(state["current"])

        def start(at: Column, flag: str) -> Column:
            return F.struct(current.alias("v"), at.alias("effective_from"), F.lit(flag).alias("deleted_flg"))

        new = F.array_compact(F.array(F.when(opens, start(row["snapshot_date"], "N")), F.when(row["leaves"], start(row["_next_date"], "Y"))))
        return F.struct(current.alias("current"), F.concat(F.coalesce(state["starts"], F.array()), new).alias("starts"))

    folded = rows.groupBy(key).agg(F.aggregate(F.sort_array(F.collect_list(seen)), nothing, step)["starts"].alias("starts"))
    return folded.select(key, F.inline("starts")).select(key, "v.*", "effective_from", "deleted_flg")


# ---------------------------------------------------------------------------------------------
# Incremental extract
# ---------------------------------------------------------------------------------------------

def changed_after(update_dt: str, create_dt: str, watermark) -> "F.Column":
    """`coalesce(update_dt, create_dt) > watermark`, written so that a JDBC or Parquet scan can push it
    down: `update_dt > w OR (update_dt IS NULL AND create_dt > w)`."""
    w = C.ts(watermark)
    return (F.col(update_dt) > w) | (F.col(update_dt).isNull() & (F.col(create_dt) > w))


def extract_changes(source: DataFrame, watermark, update_dt: str = "update_dt", create_dt: str = "create_dt") -> DataFrame:
    """Source rows changed strictly after the watermark, repeats kept, with their change time."""
    out = source if watermark is None or watermark <= C.LOAD_EVERYTHING else source.where(
        changed_after(update_dt, create_dt, watermark))
    return out.withColumn("change_dt", C.change_time(update_dt, create_dt))
