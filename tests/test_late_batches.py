"""Transaction files that arrive late. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from cardwatch import jobs
from cardwatch.operators import scd
from cardwatch.plans import warehouse as W
from cardwatch.plans.workspace import fresh_folder
from helpers import bag, schema

TXN = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"


def line(i, day, amount, terminal="T"):
    return (i, "2025-03-01 10:00:00", amount, "c", "PAYMENT", "SUCCESS", terminal, f"transactions_{day:02d}032025.txt")


# Day 3 comes last: `old` has newer values by then, `both` lost its terminal later, `first` is seen earlier than known.
LINES = [line("old", 1, "1,00"), line("old", 3, "3,00"), line("old", 4, "4,00"), line("first", 3, "3,00"), line("first", 5, "5,00"),
         line("new", 3, "3,00"), line("newer", 1, "1,00"), line("newer", 3, "3,00"), line("both", 3, "3,00"), line("both", 4, "4,00", None),
         line("calm", 2, "2,00"), line("bad", 3, "none")]


def test_an_old_file_that_arrives_last_overwrites_nothing_newer(spark):
    feed = spark.createDataFrame(LINES, TXN)
    wh = W.Warehouse(spark, fresh_folder(spark, "test-late"))
    run = wh.begin()
    run.load_transactions(feed.where("file_name NOT LIKE 'transactions_03%'"))
    mark = run.commit().watermark("transactions")
    late = feed.where("file_name LIKE 'transactions_03%'")
    run = wh.begin()
    run.load_transactions(late)
    assert run.skipped == [("transactions", dt.datetime(2025, 3, 3))]
    changed = run.repair_transactions(late)
    assert run.commit().watermark("transactions") == mark == dt.datetime(2025, 3, 5)

    def day(d):
        return dt.datetime(2025, 3, d)

    found = {r.trans_id: (r.action, str(r.amt), r.terminal, r.create_dt, r.update_dt) for r in changed.collect()}
    assert found == {"first": ("updated", "5.00", "T", day(3), day(5)), "new": ("inserted", "3.00", "T", day(3), None),
                     "newer": ("updated", "3.00", "T", day(1), day(3)), "both": ("updated", "4.00", None, day(3), day(4))}
    assert "2025-03-05" not in wh.commit_state().parts["transactions"]  # its only row is now first seen on the 3rd

    in_order = W.Warehouse(spark, fresh_folder(spark, "test-order"))
    run = in_order.begin()
    run.load_transactions(feed)
    run.commit()
    assert bag(wh.table("transactions")) == bag(in_order.table("transactions"))
    run = wh.begin()
    assert run.repair_transactions(late).count() == 0
    run.commit()
    assert bag(wh.table("transactions")) == bag(in_order.table("transactions"))


def test_batches_may_be_merged_in_any_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abcdef"), rnd.choice(["x", "y", None]), dt.datetime(2025, 3, d)) for d in (1, 2, 3) for _ in range(6)]
    batch = spark.createDataFrame(rows, schema("k:s,v:s,file_date:t"))
    expect = bag(scd.scd1_upsert(None, batch, "k", ["v"]))
    for order in itertools.permutations([1, 2, 3]):
        table = None
        for d in (*order, order[0]):
            table = scd.scd1_upsert(table, batch.where(f"day(file_date) = {d}"), "k", ["v"])
        assert bag(table) == expect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_repaired_table_equals_a_load_in_date_order(spark, data_root, folder):
    root = fresh_folder(spark, "test-recover")
    changed = jobs.recover_late_batches(spark, f"{data_root}/{folder}", root)
    assert changed.count() > 0
    wh = W.Warehouse(spark, fresh_folder(spark, "test-recover-order"))
    run = wh.begin()
    run.load_transactions(jobs.raw(spark, f"{data_root}/{folder}", "txn_feed"), jobs.raw(spark, f"{data_root}/{folder}", "landing_files"))
    run.commit()
    assert bag(W.Warehouse(spark, root).table("transactions")) == bag(wh.table("transactions"))


def test_a_repair_compares_only_the_days_that_it_rewrites(spark):
    wh = W.Warehouse(spark, fresh_folder(spark, "test-late-days"))
    run = wh.begin()
    run.load_transactions(spark.createDataFrame([line("a", 1, "1,00"), line("b", 2, "2,00"), line("c", 4, "4,00")], TXN))
    kept = run.commit().parts["transactions"]["2025-03-01"]
    run = wh.begin()
    changed = run.repair_transactions(spark.createDataFrame([line("b", 3, "3,00"), line("d", 3, "3,00")], TXN))
    assert bag(changed, "trans_id", "action") == {("b", "updated"): 1, ("d", "inserted"): 1}
    assert not [f for f in changed.inputFiles() if kept in f]
