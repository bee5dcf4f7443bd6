"""Alerts from arriving transaction files. All feed lines are made up for the tests."""

import pytest

from cardwatch.plans import warehouse as W
from cardwatch.plans.workspace import fresh_folder
from cardwatch.streaming import loads
from helpers import rows, schema, ts


def deliver(spark, folder, day, lines):
    """Lines of (id, time, card, result, terminal) as the file of one day of March."""
    data = [(i, t, "10,00", card, "PAYMENT", result, terminal, f"transactions_{day}032025.txt") for i, t, card, result, terminal in lines]
    spark.createDataFrame(data, loads.TXN_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("rule", ["hop", "run"])
def test_only_later_batches_look_for_the_cards_they_touch(spark, monkeypatch, rule):
    looked, find = [], loads._touched_cards
    monkeypatch.setattr(loads, "_touched_cards", lambda *a: looked.append(1) or find(*a))
    terminals = spark.createDataFrame([(t, t, "N", ts("2020-01-01"), ts("2999-12-31")) for t in "AB"],
                                      schema("terminal_id:s,terminal_city:s,deleted_flg:s,effective_from:t,effective_to:t"))
    landing, wh = fresh_folder(spark, "test-landing"), W.Warehouse(spark, fresh_folder(spark, "test-alerts"))

    def alerts():
        found = loads.stream_city_hop_alerts(spark, landing, wh, terminals) if rule == "hop" else loads.stream_reject_run_alerts(spark, landing, wh)
        return [r[0] for r in rows(found, "trans_id")]

    def attempts(card, start, last):
        return [(f"{card}{k}", f"{start}:0{k}", card, "REJECT", "A") for k in range(3)] + ([(f"{card}3", last, card, "SUCCESS", "B")] if last else [])

    deliver(spark, landing, "01", attempts("x", "2025-03-01 10:00", "2025-03-01 10:01:00") + attempts("y", "2025-03-01 23:55", None))
    first = ["x0", "x1", "x2", "x3"] if rule == "hop" else ["x3"]
    assert alerts() == first and not looked
    deliver(spark, landing, "02", [("y3", "2025-03-02 00:01:00", "y", "SUCCESS", "B")])
    assert alerts() == first + (["y0", "y1", "y2", "y3"] if rule == "hop" else ["y3"]) and looked
