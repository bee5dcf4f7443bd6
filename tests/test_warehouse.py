import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.plans import warehouse as W
from cardwatch.plans.workspace import fresh_folder
from helpers import bag, rows

AS_OF = dt.datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def snapshot(wh):
    commit = wh.commit_state()
    tables = {name: bag(wh.table(name, commit)) for name in W.TABLES}
    return commit.watermarks, tables


def test_rerun_skips_everything_and_changes_nothing(spark, small):
    wh = W.Warehouse(spark, fresh_folder(spark, "test-replay"))
    listing = jobs.raw(spark, small, "landing_files")
    first = bag(W.run_daily(wh, jobs.inputs(spark, small), AS_OF, listing=listing))
    state = snapshot(wh)
    second = bag(W.run_daily(wh, jobs.inputs(spark, small), AS_OF, listing=listing))
    assert second == first
    assert snapshot(wh) == state
    assert all(wm > dt.datetime(1900, 1, 1) for wm in state[0].values())


@pytest.mark.parametrize("stop_after", [1, 4, 8, 11, 12])
def test_resume_after_any_write_equals_uninterrupted(spark, small, stop_after):
    listing = jobs.raw(spark, small, "landing_files")
    clean = W.Warehouse(spark, fresh_folder(spark, "test-clean"))
    expect = bag(W.run_daily(clean, jobs.inputs(spark, small), AS_OF, listing=listing))
    root = fresh_folder(spark, "test-resume")
    count = {"n": 0}

    def stop(kind, path):
        count["n"] += 1
        if count["n"] == stop_after:
            raise W.StopRun(kind)

    with pytest.raises(W.StopRun):
        W.run_daily(W.Warehouse(spark, root, on_write=stop), jobs.inputs(spark, small), AS_OF, listing=listing)
    resumed = W.Warehouse(spark, root)
    assert bag(W.run_daily(resumed, jobs.inputs(spark, small), AS_OF, listing=listing)) == expect
    assert snapshot(resumed) == snapshot(clean)


def test_daily_batches_equal_one_backlog_load(spark, small):
    days = [dt.datetime(2025, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    wh = W.Warehouse(spark, fresh_folder(spark, "test-daily"))
    raw_txn = jobs.raw(spark, small, "txn_feed")
    from cardwatch.functions import columns as C
    for week in range(0, 31, 7):
        run = wh.begin()
        chunk = [d for d in days[week:week + 7]]
        run.load_transactions(raw_txn.where(C.parse_file_date("file_name", "transactions").isin(*[C.ts(d) for d in chunk])))
        run.load_terminals(jobs.raw(spark, small, "terminal_feed").where(
            C.parse_file_date("file_name", "terminals").isin(*[C.ts(d) for d in chunk])))
        before = wh.commit_state().watermarks
        run.commit()
        after = wh.commit_state().watermarks
        assert all(after[k] >= before.get(k, dt.datetime(1900, 1, 1)) for k in after)
    assert bag(wh.table("transactions")) == bag(jobs.transactions_table(spark, small))
    assert bag(wh.table("terminals_hist")) == bag(jobs.terminal_history(spark, small))


def test_empty_batch_keeps_watermark(spark, small):
    wh = W.Warehouse(spark, fresh_folder(spark, "test-empty"))
    run = wh.begin()
    run.load_source("cards", jobs.raw(spark, small, "src_cards"))
    run.commit()
    wm = wh.commit_state().watermark("cards")
    run = wh.begin()
    run.load_source("cards", jobs.raw(spark, small, "src_cards").limit(0))
    run.commit()
    assert wh.commit_state().watermark("cards") == wm


def _feed(spark, lines):
    from helpers import strings
    cols = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal",
            "file_name"]
    return spark.createDataFrame(lines, strings(*cols))


def test_correction_rewrites_only_the_touched_day(spark):
    # Made-up feed lines for three delivery days; the third corrects a transaction first seen on day one.
    day1 = [("1", "2025-03-01 10:00:00", "10,00", "c1", "PAYMENT", "SUCCESS", "T1", "transactions_01032025.txt")]
    day2 = [("2", "2025-03-02 10:00:00", "20,00", "c1", "PAYMENT", "SUCCESS", "T1", "transactions_02032025.txt")]
    day3 = [("1", "2025-03-01 10:00:00", "11,00", "c1", "PAYMENT", "REJECT", None, "transactions_03032025.txt"),
            ("3", "2025-03-03 10:00:00", "30,00", "c2", "PAYMENT", "SUCCESS", "T2", "transactions_03032025.txt")]
    wh = W.Warehouse(spark, fresh_folder(spark, "test-parts"))
    for lines in (day1 + day2, day3):
        run = wh.begin()
        run.load_transactions(_feed(spark, lines))
        run.commit()
    commit = wh.commit_state()
    parts = commit.parts["transactions"]
    assert sorted(parts) == ["2025-03-01", "2025-03-02", "2025-03-03"]
    assert "run=1" in parts["2025-03-02"] and "run=2" in parts["2025-03-01"] and "run=2" in parts["2025-03-03"]
    got = rows(wh.table("transactions", commit), "trans_id", "amt", "oper_result", "terminal", "create_dt", "update_dt")
    from decimal import Decimal
    assert got == [("1", Decimal("11.00"), "REJECT", None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3)),
                   ("2", Decimal("20.00"), "SUCCESS", "T1", dt.datetime(2025, 3, 2), None),
                   ("3", Decimal("30.00"), "SUCCESS", "T2", dt.datetime(2025, 3, 3), None)]


def test_only_a_merge_into_a_table_writes_the_reduced_batch(spark):
    written = []
    wh = W.Warehouse(spark, fresh_folder(spark, "test-writes"), on_write=lambda kind, path: written.append(kind))
    for day in ("01", "02"):  # made-up feed lines
        run = wh.begin()
        run.load_transactions(_feed(spark, [(day, f"2025-03-{day} 10:00:00", "10,00", "c1", "PAYMENT", "SUCCESS", "T1", f"transactions_{day}032025.txt")]))
        run.commit()
        assert written.count("resolved:transactions") == int(day) - 1
    assert wh.table("transactions").count() == 2


def test_a_replayed_day_reads_only_its_own_lines(spark, small):
    from cardwatch.functions import columns as C
    day, by_day = dt.datetime(2025, 3, 5), jobs._feeds_by_day(spark, small)
    found = jobs._as_known_on(spark, small, day, by_day)
    for name, feed in jobs.DATED_FEEDS.items():
        assert bag(found[name]) == bag(jobs.raw(spark, small, name).where(C.parse_file_date("file_name", feed) == C.ts(day)))
        plan = found[name]._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(file_day" in plan
