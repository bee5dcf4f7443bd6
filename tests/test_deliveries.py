"""Loads of deliveries that arrive late, damaged, in part or not at all. All rows are made up for the tests."""

import datetime as dt
import os
import time
import zipfile

import pytest

from cardwatch.plans import warehouse as W
from cardwatch.plans.workspace import fresh_folder
from cardwatch.sources import feeds, text_files, workbooks
from cardwatch.streaming import loads

TXN = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"
DAY = dt.datetime(2025, 3, 1)


def lines(spark, *days, amount="10,00"):
    return spark.createDataFrame([(f"{d:012d}", f"2025-03-{d:02d} 10:00:00", amount, "1", "PAYMENT", "SUCCESS", "A1",
                                   f"transactions_{d:02d}032025.txt") for d in days], TXN)


def sources(spark):
    """A client whose contract ended before March, so that each transaction is a hit."""
    old = dt.datetime(2020, 1, 1)
    return {
        "src_cards": spark.createDataFrame([("1", "a", old, None)], "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
        "src_accounts": spark.createDataFrame([("a", dt.datetime(2021, 1, 1), "c", old, None)], "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
        "src_clients": spark.createDataFrame([("c", "L", "F", None, old, "p", None, None, old, None)],
                                             "client_id string, last_name string, first_name string, patronymic string, date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    }


@pytest.mark.parametrize(("text", "value"), [
    ("1  046,40", "1046.40"), ("0000000000000000000012,50", "12.50"), ("12,5 RUB", "12.50"), ("12,345", None), ("", None)])
def test_amounts(spark, text, value):
    found = feeds.check_transaction_feed(lines(spark, 1, amount=text)).first()
    assert (None if found.amt is None else str(found.amt)) == value
    assert found.reason == (None if value else "bad_amount")


def test_each_pattern_runs_once_per_line(spark):
    plan = feeds.parse_transaction_feed(lines(spark, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1 and plan.count("RLIKE") == 1 and plan.count("regexp_extract") == 2


def test_a_quote_is_ordinary_text_in_transaction_files(spark, tmp_path):
    (tmp_path / "transactions_01032025.txt").write_text('id;date;amount;card;type;result;terminal\n1;"2;3;4;5;6;7\n')
    row = text_files.read_transaction_files(spark, str(tmp_path)).first()
    assert tuple(row) == ("1", '"2', "3", "4", "5", "6", "7", "transactions_01032025.txt")


def test_lines_above_the_data_are_skipped_once_per_file(spark, tmp_path):
    above = "a;b;c;d;e;f;g\n"
    for d in (1, 2, 3):
        body = "".join(f"{d}-{i};2;;4;5;6;7\n" for i in range(3000 * (d - 1)))
        (tmp_path / f"transactions_{d:02d}032025.txt").write_text(above * 2 + body.replace(f"{d}-7;", "a;") + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # each file is read in several parts
    try:
        found = text_files.read_transaction_files(spark, str(tmp_path), header_rows=2)
        assert found.rdd.getNumPartitions() > 3
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name[13:15], r.transaction_id) for r in rows) == sorted(
        (f"{d:02d}", "a" if i == 7 else f"{d}-{i}") for d in (2, 3) for i in range(3000 * (d - 1)))
    assert {tuple(r)[1:7] for r in rows} == {("2", None, "4", "5", "6", "7")}


def test_a_damaged_workbook_fails_with_its_name(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "whole.zip", "w") as z:
        z.writestr("xl/workbook.xml", "<workbook/>" * 50)
    whole = (tmp_path / "whole.zip").read_bytes()
    (tmp_path / "terminals_01032025.xlsx").write_bytes(whole[:len(whole) // 2])
    (tmp_path / "~$terminals_01032025.xlsx").write_bytes(b"lock file")
    with pytest.raises(Exception, match="cannot read workbook .*/terminals_01032025.xlsx"):
        workbooks.read_terminal_workbooks(spark, str(tmp_path)).collect()


def test_stream_takes_all_waiting_files_by_date(spark, tmp_path):
    order = [2, 3, 4, 5, 6, 7, 8, 9, 10, 1]
    for i, d in enumerate(order):
        lines(spark, d).coalesce(1).write.parquet(str(tmp_path / "new" / str(d)))
        part = next((tmp_path / "new" / str(d)).glob("*.parquet"))
        os.makedirs(tmp_path / "landing", exist_ok=True)
        part.rename(tmp_path / "landing" / f"{d}.parquet")
        at = time.time() - 1000 + i
        os.utime(tmp_path / "landing" / f"{d}.parquet", (at, at))
    wh = W.Warehouse(spark, fresh_folder(spark, "test-stream"))
    loaded = loads.stream_transaction_load(spark, str(tmp_path / "landing"), wh)
    assert sorted(r.trans_id for r in loaded.collect()) == [f"{d:012d}" for d in range(1, 11)]


def test_a_rerun_with_fewer_files_loads_only_those(spark):
    root = fresh_folder(spark, "test-fewer")

    def stop(kind, path):
        if kind.startswith("quarantine"):
            raise W.StopRun(kind)

    run = W.Warehouse(spark, root, on_write=stop).begin()
    with pytest.raises(W.StopRun):
        run.load_transactions(lines(spark, 1, 2, 3))
    run = W.Warehouse(spark, root).begin()
    assert [r.trans_id for r in run.load_transactions(lines(spark, 1)).collect()] == [f"{1:012d}"]
    assert run.commit().watermark("transactions") == DAY


def test_feeds_that_have_not_arrived_are_empty_and_a_report_without_hits_replaces_the_old_one(spark):
    wh = W.Warehouse(spark, fresh_folder(spark, "test-missing"))
    report = W.run_daily(wh, {"txn_feed": lines(spark, 1), **sources(spark)}, DAY)
    assert [r.event_type for r in report.collect()] == ["2"]
    assert wh.table("terminals_hist").count() == 0 == wh.table("passport_blacklist").count()
    assert wh.store_report(report.where("false"), DAY).count() == 0
    assert wh.read_report().count() == 0
