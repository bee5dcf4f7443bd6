"""The fraud rules on hand-made rows. All people, cards and transactions are made up for the tests."""

import datetime as dt

import pytest

from cardwatch.functions import columns as C
from cardwatch.operators import fraud, temporal
from helpers import rows, schema, ts

OLD, DAY = ts("2020-01-01"), ts("2025-03-10")
NOON, SWITCH = ts("2025-03-10 12:00:00"), ts("2025-03-10 15:00:00")


@pytest.fixture(scope="module")
def tables(spark):
    """Card 1 (padded in its history) moves from Ann to Bob at 15:00:00 exactly; card 2 is Eve's, whose passport never expires."""
    before = SWITCH - dt.timedelta(seconds=1)
    return {
        "cards": spark.createDataFrame([("1   ", "a", OLD, before), ("1   ", "b", SWITCH, C.OPEN_END), ("2", "e", OLD, C.OPEN_END)],
                                       schema("card_num:s,account:s,effective_from:t,effective_to:t")),
        "accounts": spark.createDataFrame([("a", DAY, "ann", OLD, C.OPEN_END), ("b", ts("2026-01-01"), "bob", OLD, C.OPEN_END),
                                           ("e", ts("2026-01-01"), "eve", OLD, C.OPEN_END)],
                                          schema("account:s,valid_to:t,client:s,effective_from:t,effective_to:t")),
        "clients": spark.createDataFrame([("ann", "Ann", "A", None, "pa", DAY, "1", OLD, C.OPEN_END), ("bob", "Bob", "B", "C", "pb", ts("2026-01-01"), None, OLD, C.OPEN_END),
                                          ("eve", "Eve", "E", None, "pe", None, "3", OLD, C.OPEN_END)],
                                         schema("client_id:s,last_name:s,first_name:s,patronymic:s,passport_num:s,passport_valid_to:t,phone:s,effective_from:t,effective_to:t")),
    }


def tx(spark, *times, card="1"):
    return spark.createDataFrame([(f"t{i}", t, card, "REJECT", None, None) for i, t in enumerate(times)],
                                 schema("trans_id:s,trans_date:t,card_num:s,oper_result:s,amt:d,terminal:s"))


def report(spark, tables, moves, rules, listed=(), **options):
    blacklist = spark.createDataFrame([(p, t) for p, t in listed], schema("passport_num:s,entry_dt:t"))
    return rows(fraud.fraud_report(moves, None, tables["cards"], tables["accounts"], tables["clients"], blacklist, OLD, rules, **options),
                "event_dt", "fio", "event_type")


def test_the_owner_changes_at_the_exact_second(spark, tables):
    moves = tx(spark, SWITCH - dt.timedelta(seconds=1), SWITCH, ts("2019-12-31 23:59:59"))
    found = temporal.attach_client(moves, tables["cards"], tables["accounts"], tables["clients"])
    assert rows(found, "trans_id", "client_id") == [("t0", "ann"), ("t1", "bob")]


def test_an_expiry_at_midnight_flags_the_day_itself_but_not_that_second(spark, tables):
    moves = tx(spark, DAY, DAY + dt.timedelta(seconds=1))
    assert report(spark, tables, moves, "12") == [(DAY + dt.timedelta(seconds=1), "Ann A ", "1"), (DAY + dt.timedelta(seconds=1), "Ann A ", "2")]


def test_two_hits_in_one_second_are_one_passport_row_and_two_account_rows(spark, tables):
    assert report(spark, tables, tx(spark, NOON, NOON), "12") == [(NOON, "Ann A ", "1"), (NOON, "Ann A ", "2"), (NOON, "Ann A ", "2")]


def test_a_passport_without_expiry_counts_only_if_listed(spark, tables):
    moves = tx(spark, NOON, card="2")
    assert report(spark, tables, moves, "12") == []
    assert report(spark, tables, moves, "12", [("pe", SWITCH), ("px", OLD)]) == [(NOON, "Eve E ", "1")]
    assert report(spark, tables, moves, "1", [("pe", SWITCH)], respect_entry_dt=True) == []
    assert report(spark, tables, moves, "1", [("pe", NOON)], respect_entry_dt=True) == [(NOON, "Eve E ", "1")]


def test_rows_without_a_card_share_no_window_group(spark):
    moves = tx(spark, *[NOON] * 50, card=None)
    found = temporal.neighbours(moves, "card_num", "trans_date", "trans_id", ["trans_id"], n=1)
    assert {r.next1_trans_id for r in found.collect()} == {None}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(card_num" in plan and "xxhash64(trans_id" in plan


def test_transactions_stream_past_the_owners_of_their_card(spark, tables):
    moves, dims = tx(spark, ts("2019-12-31"), SWITCH), (tables["cards"], tables["accounts"], tables["clients"])
    plan = temporal.attach_client(moves, *dims)._jdf.queryExecution().sparkPlan().toString()
    assert plan.lstrip("+- ").count("ShuffledHashJoin [card_num") == 1
    unknown = tables["clients"].where("client_id != 'bob'")
    missing = temporal.first_missing_link(moves.select("trans_id", "trans_date", "card_num"), dims[0], dims[1], unknown)
    assert rows(missing, "trans_id", "has_card", "has_account") == [("t0", False, False), ("t1", True, True)]
