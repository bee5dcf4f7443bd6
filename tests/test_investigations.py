"""Investigators' operators against brute force. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cardwatch import jobs
from cardwatch.functions import columns as C
from cardwatch.operators import audit, fraud, scd, temporal
from helpers import bag, reduces_before_shuffle, rows, schema

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("seconds", [60, 3600])
def test_sliding_counts_of_a_busy_card(spark, seconds):
    rnd = random.Random(seconds)
    tx = [("busy", START + dt.timedelta(seconds=rnd.choice([rnd.randrange(9000), 3600, 3599, 7199]))) for _ in range(600)]
    tx += [("c", START + dt.timedelta(seconds=s)) for s in (0, 3599, 3600, 7199, 7199, 20000)] + [(None, START)] * 3
    found = temporal.sliding_count(spark.createDataFrame(tx, schema("card:s,at:t")), "card", "at", seconds)
    expect = {(c, t): sum(c == d and 0 <= (t - u).total_seconds() < seconds for d, u in tx) for c, t in tx if c}
    assert {(r.card, r.at): r.n for r in found.collect()} == expect and found.count() == len(expect)


def test_linked_clients_equal_a_walk_over_all_pairs(spark):
    rnd = random.Random(8)
    n = 120
    clients = [(f"{i}", rnd.choice(["hot", "hot", None, "", "  ", *map(str, range(200))]), f"p{rnd.randrange(300)}") for i in range(n)]
    clients += [("7", "old phone", "p7"), ("99", "old phone", "p99")]
    accounts = [(f"a{rnd.randrange(400)}", f"{rnd.randrange(n + 10)}") for _ in range(60)] + [(" ", "1"), (" ", "2")]
    cards = [(f" {rnd.randrange(80)} ", f"a{rnd.randrange(450)}") for _ in range(90)]
    ties = defaultdict(set)  # shared value: clients
    for c, phone, passport in clients:
        ties["phone", phone if (phone or "").strip() else c].add(c)
        ties["passport", passport].add(c)
    owners = defaultdict(set)
    for a, c in accounts:
        if a.strip():
            ties["account", a].add(c)
            owners[a].add(c)
    for number, a in cards:
        ties["card", number.strip()] |= owners[a]
    group = {c: {c} for c in {c for c, *_ in clients} | {c for _, c in accounts}}
    for members in ties.values():
        joined = set().union(*(group[m] for m in members)) if members else set()
        for m in joined:
            group[m] = joined
    expect = Counter((c, min(g), len(g)) for c, g in group.items() if len(g) > 1)
    found = fraud.linked_clients(spark.createDataFrame(cards, "card_num string, account string"),
                                 spark.createDataFrame(accounts, "account string, client string"),
                                 spark.createDataFrame(clients, "client_id string, phone string, passport_num string"))
    assert bag(found) == expect and len(expect) > 20


def test_report_changes_replay_every_report(spark):
    rnd = random.Random(2)
    days = [START + dt.timedelta(days=d) for d in range(5)]
    reports = {d: Counter((START, rnd.choice("ab"), None, rnd.choice(["1", None]), rnd.choice("12")) for _ in range(rnd.randrange(12))) for d in days}
    reports[days[2]] = Counter()  # a day without hits: all vanish, and come back
    lines = [(*row, d) for d, report in reports.items() for row in report.elements()]
    found = fraud.report_changes(spark.createDataFrame(lines, schema("event_dt:t,passport:s,fio:s,phone:s,event_type:s,report_dt:t")), days)
    changes = defaultdict(Counter)
    for day, *row, change, copies in found.collect():
        assert copies > 0
        changes[day][tuple(row)] += copies if change == "added" else -copies
    now = Counter()
    for d in days:
        for row, n in changes[d].items():
            now[row] += n
        assert +now == reports[d] and min(now.values(), default=0) >= 0


def test_cases_count_each_transaction_once(spark):
    hits = [("k", "t1", "1", "SUCCESS", 5, START), ("k", "t1", "3", "SUCCESS", 5, START), ("k", "t1", "3", "SUCCESS", 5, START),
            ("k", "t2", "4", "REJECT", 7, START + dt.timedelta(1)), ("k", "t3", "2", None, 9, START), ("other", "t9", "2", "REJECT", 1, START)]
    hits = spark.createDataFrame(hits, "client_id string, trans_id string, event_type string, oper_result string, amt int, trans_date timestamp_ntz")
    people = spark.createDataFrame([("k", "K", "p", None), ("other", "O", "q", "1"), ("calm", "C", "r", "2")],
                                   "client_id string, fio string, passport_num string, phone string")
    found = {r[0]: tuple(r)[4:] for r in fraud.client_cases(hits.withColumn("amt", hits.amt.cast("decimal(18,2)")), people).collect()}
    assert found == {"k": (1, 1, 1, 1, 3, 5, START, START + dt.timedelta(1)), "other": (0, 1, 0, 0, 1, 0, START, START)}


def test_keys_missing_from_the_source_are_closed_once(spark):
    end, at = C.OPEN_END, START + dt.timedelta(days=9)
    hist = spark.createDataFrame(
        [("gone", "x", START, START + dt.timedelta(days=1, seconds=-1), "N"), ("gone", None, START + dt.timedelta(days=1), end, "N"),
         ("kept", "y", START, end, "N"), ("before", "z", START, end, "Y")], schema("k:s,v:s,effective_from:t,effective_to:t,deleted_flg:s"))
    keys = spark.createDataFrame([("kept",), ("kept",), ("new",)], "k string")
    once = scd.close_missing(hist, keys, "k", ["v"], at)
    assert rows(once.where("k = 'gone' AND v IS NULL"), "effective_from", "effective_to", "deleted_flg") == [
        (START + dt.timedelta(days=1), at - dt.timedelta(seconds=1), "N"), (at, end, "Y")]
    assert once.where("v = 'x'").collect() == hist.where("v = 'x'").collect()
    assert bag(once.where("k != 'gone'")) == bag(hist.where("k != 'gone'"))
    assert bag(scd.close_missing(once, keys, "k", ["v"], at)) == bag(once)


@pytest.mark.parametrize("seconds", [60, 3600])
def test_nearest_other_city_of_a_busy_card(spark, seconds):
    rnd = random.Random(seconds)
    tx = [(rnd.choice(["busy", "busy", "b", None]), START + dt.timedelta(seconds=rnd.choice([rnd.randrange(9000), 3600, 3599, 3601, 7200])), f"{i}",
           rnd.choice(["x", "x", "x", "y", "z", None])) for i in range(500)]
    tx += [("far", START + dt.timedelta(seconds=s), f"f{s}", c) for s, c in ((0, "x"), (seconds, "y"), (2 * seconds - 1, "x"))]
    found = temporal.nearest_other_city(spark.createDataFrame(tx, schema("card_num:s,trans_date:t,trans_id:s,terminal_city:s")), seconds=seconds)
    expect = {}
    for card, at, _, city in tx:
        near = [(abs((at - u).total_seconds()), i) for d, u, i, c in tx if card and city and c and d == card and c != city]
        near = [n for n in near if n[0] < seconds]
        if near:
            expect[card, at, city] = min(near)[1]
    assert {tuple(r)[:3]: r.partner for r in found.collect()} == expect and found.count() == len(expect)


def test_versions_known_on_each_day_equal_a_load_up_to_it(spark):
    rnd = random.Random(5)
    days = [START + dt.timedelta(days=d) for d in range(6)]
    batch = spark.createDataFrame([(f"{rnd.randrange(30)}", rnd.choice(["a", "b", None]), rnd.choice(["x", None]), rnd.choice(days)) for _ in range(200)],
                                  schema("id:s,u:s,v:s,file_date:t"))
    versions = scd.state_versions(batch, "id", ["u", "v"]).cache()
    for day in days:
        known = versions.where((versions.known_from <= C.ts(day)) & (versions.known_to >= C.ts(day)))
        assert bag(known, "id", "u", "v") == bag(scd.scd1_upsert(None, batch.where(batch.file_date <= C.ts(day)), "id", ["u", "v"]), "id", "u", "v")
    starts = {(r.id, r.known_from): (r.u, r.v) for r in versions.collect()}
    for (key, at), state in starts.items():
        before = [t for k, t in starts if k == key and t < at]
        assert not before or starts[key, max(before)] != state


def test_lines_are_dealt_out_before_repeats_are_counted(spark):
    lines = spark.createDataFrame([("1", None), ("1", None), ("1", "a"), ("2", "a")], "x string, y string")
    found = audit.repeated_lines(lines, ["x", "y"])
    assert not reduces_before_shuffle(found)
    assert [tuple(r) for r in found.collect()] == [("1", None, 2)]


def test_derived_tables_are_read_from_files_of_known_size(spark):
    kept = jobs._materialise(spark.createDataFrame([("a", None)], "id string, city string"))
    assert kept.inputFiles() and kept.collect() == [("a", None)]
