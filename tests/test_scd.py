import datetime as dt

from cardwatch.functions import columns as C
from cardwatch.operators import scd
from helpers import reduces_before_shuffle, rows, schema, ts

ATTRS = ["terminal_type", "terminal_city", "terminal_address"]
SNAP = "snapshot_date:t,terminal_id:s,terminal_type:s,terminal_city:s,terminal_address:s"
OPEN = C.OPEN_END


def snaps(spark, data):
    return spark.createDataFrame([(ts(d), k, *a) for d, k, *a in data], schema(SNAP))


def hist_rows(h):
    """History rows ordered by key, then version start."""
    got = rows(h, "terminal_id", *ATTRS, "effective_from", "effective_to", "deleted_flg")
    return sorted(got, key=lambda r: (r[0], r[4]))


def test_scd1_latest_wins_and_null_overwrites(spark):
    batch = spark.createDataFrame(
        [("1", "T1", ts("2025-03-01")), ("1", None, ts("2025-03-02")), ("2", "T2", ts("2025-03-02"))],
        schema("id:s,terminal:s,file_date:t"))
    out = scd.scd1_upsert(None, batch, "id", ["terminal"])
    assert rows(out, "id", "terminal", "create_dt", "update_dt") == [
        ("1", None, ts("2025-03-01"), ts("2025-03-02")), ("2", "T2", ts("2025-03-02"), None)]


def test_scd1_incremental_equals_backlog(spark):
    data = [("1", "a", ts("2025-03-01")), ("1", "b", ts("2025-03-02")), ("2", "c", ts("2025-03-02")),
            ("3", "d", ts("2025-03-03")), ("1", "e", ts("2025-03-03")), ("3", "a", ts("2025-03-03"))]
    batch = spark.createDataFrame(data, schema("id:s,v:s,file_date:t"))
    once = scd.scd1_upsert(None, batch, "id", ["v"])
    state = None
    for d in ("2025-03-01", "2025-03-02", "2025-03-03"):
        state = scd.scd1_upsert(state, batch.where(batch.file_date == ts(d)), "id", ["v"])
    assert rows(state, "id", "v", "create_dt", "update_dt") == rows(once, "id", "v", "create_dt", "update_dt")
    # Within one date the greatest attributes win.
    assert ("3", "d", ts("2025-03-03"), None) in rows(once, "id", "v", "create_dt", "update_dt")


def test_insert_or_touch_first_entry_wins(spark):
    batch = spark.createDataFrame(
        [("P1", ts("2025-01-01"), ts("2025-03-01")), ("P1", ts("2025-02-01"), ts("2025-03-02"))],
        schema("passport_num:s,entry_dt:t,file_date:t"))
    out = scd.insert_or_touch(None, batch, "passport_num", ["entry_dt"])
    assert rows(out) == [("P1", ts("2025-01-01"), ts("2025-03-01"), ts("2025-03-02"))]
    later = spark.createDataFrame([("P2", ts("2025-03-03"), ts("2025-03-04"))], batch.schema)
    out2 = scd.insert_or_touch(out, later, "passport_num", ["entry_dt"])
    assert rows(out2) == [("P1", ts("2025-01-01"), ts("2025-03-01"), ts("2025-03-02")),
                          ("P2", ts("2025-03-03"), ts("2025-03-04"), None)]


def test_snapshots_city_a_b_a(spark):
    s = snaps(spark, [("2025-03-01", "T", "ATM", "A", "x"), ("2025-03-02", "T", "ATM", "B", "x"),
                      ("2025-03-03", "T", "ATM", "A", "x")])
    h = scd.scd2_from_snapshots(None, s, "terminal_id", ATTRS)
    assert hist_rows(h) == [
        ("T", "ATM", "A", "x", ts("2025-03-01"), ts("2025-03-01 23:59:59"), "N"),
        ("T", "ATM", "B", "x", ts("2025-03-02"), ts("2025-03-02 23:59:59"), "N"),
        ("T", "ATM", "A", "x", ts("2025-03-03"), OPEN, "N")]
    strict = scd.scd2_from_snapshots(None, s, "terminal_id", ATTRS, mode="all")
    assert hist_rows(strict) == [("T", "ATM", "A", "x", ts("2025-03-01"), OPEN, "N")]


def test_snapshots_null_then_value_is_a_change(spark):
    s = snaps(spark, [("2025-03-01", "T", "ATM", "A", None), ("2025-03-02", "T", "ATM", "A", "x")])
    assert len(hist_rows(scd.scd2_from_snapshots(None, s, "terminal_id", ATTRS))) == 2


def test_tombstone_and_return(spark):
    s = snaps(spark, [("2025-03-01", "T", "ATM", "A", "x"), ("2025-03-01", "U", "POS", "B", "y"),
                      ("2025-03-02", "U", "POS", "B", "y"), ("2025-03-03", "U", "POS", "B", "y"),
                      ("2025-03-04", "T", "ATM", "A", "x"), ("2025-03-04", "U", "POS", "B", "y")])
    h = scd.scd2_from_snapshots(None, s, "terminal_id", ATTRS)
    assert [r for r in hist_rows(h) if r[0] == "T"] == [
        ("T", "ATM", "A", "x", ts("2025-03-01"), ts("2025-03-01 23:59:59"), "N"),
        ("T", "ATM", "A", "x", ts("2025-03-02"), ts("2025-03-03 23:59:59"), "Y"),
        ("T", "ATM", "A", "x", ts("2025-03-04"), OPEN, "N")]


def test_snapshots_one_date_at_a_time_equals_all_at_once(spark):
    data = [("2025-03-01", "T", "ATM", "A", "x"), ("2025-03-01", "U", "POS", "B", "y"),
            ("2025-03-02", "U", "POS", "C", "y"), ("2025-03-03", "T", "ATM", "A", "x"),
            ("2025-03-04", "T", "ATM", "A", None), ("2025-03-04", "V", "ATM", "D", "z"),
            ("2025-03-05", "U", "POS", "C", "y")]
    s = snaps(spark, data)
    for mode in ("any", "all"):
        once = scd.scd2_from_snapshots(None, s, "terminal_id", ATTRS, mode=mode)
        h, last = None, None
        for d in sorted({x[0] for x in data}):
            h = scd.scd2_from_snapshots(h, s.where(s.snapshot_date == ts(d)), "terminal_id", ATTRS,
                                        last_applied=last, mode=mode)
            h = spark.createDataFrame(h.collect(), h.schema)
            last = ts(d)
        assert hist_rows(h) == hist_rows(once), mode


def test_changes_are_idempotent_and_recreated_keys_close(spark):
    src = spark.createDataFrame(
        [("C1", "a", ts("2020-01-01"), None), ("C1", "b", ts("2020-01-01"), ts("2025-03-10 12:00:00")),
         ("C1", "b", ts("2020-01-01"), ts("2025-03-10 12:00:00")), ("C2", "c", ts("2021-01-01"), None),
         ("C2", "d", ts("2025-03-05"), None)],
        schema("k:s,v:s,create_dt:t,update_dt:t"))
    changes = scd.extract_changes(src, C.LOAD_EVERYTHING)
    h = scd.scd2_from_changes(None, changes, "k", ["v"])
    expect = [("C1", "a", ts("2020-01-01"), ts("2025-03-10 11:59:59"), "N"),
              ("C1", "b", ts("2025-03-10 12:00:00"), OPEN, "N"),
              ("C2", "c", ts("2021-01-01"), ts("2025-03-04 23:59:59"), "N"),
              ("C2", "d", ts("2025-03-05"), OPEN, "N")]
    assert rows(h) == expect
    again = scd.scd2_from_changes(h, changes, "k", ["v"])
    assert rows(again) == expect


def test_extract_is_strictly_after_watermark(spark):
    src = spark.createDataFrame([("a", ts("2025-03-15"), None), ("b", ts("2025-03-15 00:00:01"), None),
                                 ("c", ts("2020-01-01"), ts("2025-03-16"))], schema("k:s,create_dt:t,update_dt:t"))
    got = rows(scd.extract_changes(src, dt.datetime(2025, 3, 15)), "k")
    assert got == [("b",), ("c",)]


def test_a_batch_is_dealt_out_by_key_before_it_is_reduced(spark):
    batch = spark.createDataFrame([("1", "a", ts("2025-03-01")), ("1", None, ts("2025-03-02")), ("2", "b", ts("2025-03-02"))], schema("id:s,v:s,file_date:t"))
    found = scd.resolve_batch(batch, "id", ["v"], "file_date")
    assert not reduces_before_shuffle(found)
    assert rows(found, "id", "v", "_first", "_last") == [("1", None, ts("2025-03-01"), ts("2025-03-02")), ("2", "b", ts("2025-03-02"), ts("2025-03-02"))]
