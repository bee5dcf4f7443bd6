import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.functions import columns as C
from cardwatch.operators import temporal
from helpers import bag, rows, schema, ts

TX = "trans_id:s,card_num:s,trans_date:t,oper_result:s,amt:d,terminal_city:s"


def tx(spark, data):
    from decimal import Decimal
    return spark.createDataFrame(
        [(i, c, ts(t), r, Decimal(str(a)) if a is not None else None, city) for i, c, t, r, a, city in data], schema(TX))


def brute_neighbours(df, n, direction):
    w = Window.partitionBy("card_num").orderBy("trans_date", "trans_id")
    fn = F.lead if direction == "next" else F.lag
    cols = []
    for k in range(1, n + 1):
        for c in ("trans_id", "oper_result"):
            cols.append(F.when(F.col("card_num").isNotNull(), fn(c, k).over(w)).alias(f"{direction}{k}_{c}"))
    return df.select(*df.columns, *cols)


def random_tx(seed, n=150, span=20000):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    out = []
    for i in range(n):
        card = rnd.choice(["c1", "c1", "c1", "c2", "c3", None])
        t = base + dt.timedelta(seconds=rnd.randrange(span))
        out.append((f"{i:05d}", card, t.strftime("%Y-%m-%d %H:%M:%S"), rnd.choice(["REJECT", "SUCCESS", None]),
                    rnd.randrange(1, 50), rnd.choice(["A", "B", "C", None])))
    # Ties on time, broken by trans_id.
    out.append(("99998", "c1", out[0][2], "REJECT", 5, "A"))
    out.append(("99999", "c1", out[0][2], "SUCCESS", 4, "B"))
    return out


def test_point_in_time_join_boundaries(spark):
    facts = spark.createDataFrame([("e1", "k", ts("2025-03-01 11:59:59")), ("e2", "k", ts("2025-03-01 12:00:00")),
                                   ("e3", "k", ts("2025-02-01 00:00:00"))], schema("id:s,key:s,at:t"))
    hist = spark.createDataFrame(
        [("k", "old", ts("2025-03-01"), ts("2025-03-01 11:59:59")), ("k", "new", ts("2025-03-01 12:00:00"), C.OPEN_END)],
        schema("key:s,v:s,effective_from:t,effective_to:t"))
    got = rows(temporal.point_in_time_join(facts, hist, "key", "key", "at"), "id", "v_v")
    assert got == [("e1", "old"), ("e2", "new")]


def test_neighbours_match_plain_windows_across_buckets(spark):
    df = tx(spark, random_tx(1))
    for direction in ("next", "prev"):
        for bucket in (60, 600, 3600):
            got = temporal.neighbours(df, "card_num", "trans_date", "trans_id", ["trans_id", "oper_result"], n=3,
                                      direction=direction, bucket_seconds=bucket)
            assert bag(got) == bag(brute_neighbours(df, 3, direction)), (direction, bucket)


def brute_city_hop(data, seconds):
    hits = set()
    for a in data:
        for b in data:
            if a[1] is not None and a[1] == b[1] and a[5] is not None and b[5] is not None and a[5] != b[5]:
                if abs((ts(a[2]) - ts(b[2])).total_seconds()) < seconds:
                    hits.add(a[0])
    return hits


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([300, 3600]))
def test_city_hop_matches_all_pairs(spark, seed, seconds):
    data = random_tx(seed, n=80, span=6 * seconds)
    got = temporal.city_hop_flag(tx(spark, data), seconds=seconds).where("city_hop")
    assert {r[0] for r in got.select("trans_id").collect()} == brute_city_hop(data, seconds)


def test_city_hop_golden(spark):
    cases = [
        ([("1", "c", "2025-03-01 10:00:00", "A"), ("2", "c", "2025-03-01 10:59:59", "B")], {"1", "2"}),
        ([("1", "c", "2025-03-01 10:00:00", "A"), ("2", "c", "2025-03-01 11:00:00", "B")], set()),
        ([("1", "c", "2025-03-01 10:00:00", "A"), ("2", "c", "2025-03-01 10:10:00", "A"),
          ("3", "c", "2025-03-01 10:20:00", "B")], {"1", "2", "3"}),
        ([("1", "c", "2025-03-01 23:50:00", "A"), ("2", "c", "2025-03-02 00:10:00", "B")], {"1", "2"}),
        ([("1", "c", "2025-03-01 10:00:00", "A"), ("2", "d", "2025-03-01 10:05:00", "B"),
          ("3", "c", "2025-03-01 10:06:00", None)], set()),
    ]
    for data, expect in cases:
        df = tx(spark, [(i, c, t, "SUCCESS", 1, city) for i, c, t, city in data])
        got = {r[0] for r in temporal.city_hop_flag(df).where("city_hop").select("trans_id").collect()}
        assert got == expect, data


def run(spark, spec, **kw):
    data = [(str(i), "c", t, r, a, "A") for i, (t, r, a) in enumerate(spec)]
    out = temporal.reject_run_flag(tx(spark, data), **kw).where("reject_run")
    return {int(r[0]) for r in out.select("trans_id").collect()}


def test_reject_run_golden(spark):
    base = [("2025-03-01 10:00:00", "REJECT", 5), ("2025-03-01 10:05:00", "REJECT", 5),
            ("2025-03-01 10:10:00", "REJECT", 5)]
    assert run(spark, base + [("2025-03-01 10:19:59", "SUCCESS", 9)]) == {3}
    assert run(spark, base + [("2025-03-01 10:20:00", "SUCCESS", 9)]) == set()
    assert run(spark, base[:2] + [("2025-03-01 10:11:00", "SUCCESS", 1)]) == set()
    five = [(f"2025-03-01 10:0{i}:00", "REJECT", 5) for i in range(5)] + [("2025-03-01 10:09:00", "SUCCESS", 1)]
    assert run(spark, five) == {5}
    falling = [("2025-03-01 10:00:00", "REJECT", 40), ("2025-03-01 10:01:00", "REJECT", 30),
               ("2025-03-01 10:02:00", "REJECT", 20), ("2025-03-01 10:03:00", "SUCCESS", 10)]
    assert run(spark, falling, decreasing=True) == {3}
    flat = falling[:2] + [("2025-03-01 10:02:00", "REJECT", 30), falling[3]]
    assert run(spark, flat, decreasing=True) == set()
    assert run(spark, flat) == {3}


def test_reject_run_matches_plain_lag(spark):
    data = random_tx(7, n=200, span=4000)
    df = tx(spark, data)
    w = Window.partitionBy("card_num").orderBy("trans_date", "trans_id")
    cond = (F.col("card_num").isNotNull() & (F.col("oper_result") == "SUCCESS")
            & (F.lag("oper_result", 1).over(w) == "REJECT") & (F.lag("oper_result", 2).over(w) == "REJECT")
            & (F.lag("oper_result", 3).over(w) == "REJECT")
            & (C.epoch_seconds("trans_date") - C.epoch_seconds(F.lag("trans_date", 3).over(w)) < 1200))
    expect = {r[0] for r in df.select("trans_id", F.coalesce(cond, F.lit(False)).alias("hit")).where("hit").collect()}
    got = {r[0] for r in temporal.reject_run_flag(df).where("reject_run").select("trans_id").collect()}
    assert got == expect


def test_reject_runs_need_no_join_and_no_summary_of_other_buckets(spark):
    found = temporal.reject_run_flag(tx(spark, random_tx(5)), ids="run")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_hours_in_which_a_card_stays_in_one_city_are_not_joined(spark):
    plan = temporal.city_hop_flag(tx(spark, random_tx(6)))._jdf.queryExecution().optimizedPlan().toString()
    assert "_n_cities" in plan and any("Filter" in line and ">= 2" in line for line in plan.splitlines())


def test_the_cities_of_a_card_and_hour_are_found_with_one_shuffle(spark):
    plan = temporal.city_hop_flag(tx(spark, random_tx(6)))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_ch_b" in line]
    assert shuffles and not any("terminal_city" in line for line in shuffles)


def test_both_flags_equal_the_single_ones_and_move_rows_once(spark):
    for seed, seconds in ((8, 300), (9, 3600)):
        data = random_tx(seed, n=300, span=40 * seconds)
        df = tx(spark, data)
        both = temporal.hop_and_run_flags(df, hop_seconds=seconds, reject_seconds=1200)
        assert both.count() == len(data)
        assert {r[0] for r in both.where("city_hop").select("trans_id").collect()} == brute_city_hop(data, seconds)
        assert bag(both.where("reject_run"), *df.columns) == bag(temporal.reject_run_flag(df).where("reject_run"), *df.columns)
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
