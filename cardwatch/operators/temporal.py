"""Time-aware joins and per-card sequence operators.

A single card can hold a large share of all transactions, so nothing here partitions by card alone.
Sequence work is split into (card, time bucket) groups, and what crosses a bucket border travels as a
small per-bucket summary (a few rows, or one row per city) instead of the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch.functions import columns as C


# ---------------------------------------------------------------------------------------------
# Point-in-time joins
# ---------------------------------------------------------------------------------------------

def valid_at(at: Column, prefix: str = "") -> Column:
    """The version's closed validity interval contains `at`."""
    return (F.col(f"{prefix}effective_from") <= at) & (at <= F.col(f"{prefix}effective_to"))


def point_in_time_join(facts: DataFrame, hist: DataFrame, fact_key: str, hist_key: str, at: str,
                       how: str = "inner", prefix: str = "v_") -> DataFrame:
    """Join each fact to the version of `hist` with the same key that is valid at the fact's time.

    Planned as an equi-join on the key with the interval as a residual filter, so Spark uses a hash or
    sort-merge join (AQE splits skewed keys); every history column arrives renamed with `prefix`.
    """
    h = hist.select(*[F.col(c).alias(prefix + c) for c in hist.columns])
    cond = (F.col(fact_key) == F.col(prefix + hist_key)) & valid_at(F.col(at), prefix)
    return facts.join(h, cond, how)


def card_versions(cards: DataFrame) -> DataFrame:
    """Card history keyed by the card number without its padding."""
    return cards.select(F.trim("card_num").alias("card_key"), "account",
                        F.col("effective_from").alias("card_from"), F.col("effective_to").alias("card_to"))


def account_versions(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account").alias("acct_key"), "valid_to", "client",
                           F.col("effective_from").alias("acct_from"), F.col("effective_to").alias("acct_to"))


def client_versions(clients: DataFrame) -> DataFrame:
    return clients.select(
        F.col("client_id"), "passport_num", "passport_valid_to", C.full_name().alias("fio"), "phone",
        F.col("effective_from").alias("client_from"), F.col("effective_to").alias("client_to"))


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """The chains of card, account and client versions that are valid at the same time, from `owned_from` to `owned_to`."""
    out = card_versions(cards).join(account_versions(accounts), (F.col("account") == F.col("acct_key")) & (
        F.col("card_from") <= F.col("acct_to")) & (F.col("acct_from") <= F.col("card_to")))
    out = out.withColumn("owned_from", F.greatest("card_from", "acct_from")).withColumn("owned_to", F.least("card_to", "acct_to"))
    out = out.join(client_versions(clients), (F.col("client") == F.col("client_id")) & (
        F.col("owned_from") <= F.col("client_to")) & (F.col("client_from") <= F.col("owned_to")))
    return out.withColumn("owned_from", F.greatest("owned_from", "client_from")).withColumn("owned_to", F.least("owned_to", "client_to"))


def _owned(card: Column, at: Column) -> Column:
    return (card == F.col("card_key")) & (F.col("owned_from") <= at) & (at <= F.col("owned_to"))


def attach_client(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, at: str = "trans_date") -> DataFrame:
    """Chain each transaction to the card, account and client versions valid at its time; those missing any link drop out.

    The histories are chained first, so that the transactions are moved once. A card has few owners, which are held in a hash
    table, so that a busy card's transactions stream past them unsorted. `deleted_flg` is ignored, as the fraud rules require.
    """
    return attach_owners(tx, card_owners(cards, accounts, clients), at)


def attach_owners(tx: DataFrame, owners: DataFrame, at: str = "trans_date") -> DataFrame:
    """`attach_client` for owners that were chained before; columns added to them come along."""
    return tx.join(owners.hint("shuffle_hash"), _owned(F.col("card_num"), F.col(at))).drop("owned_from", "owned_to")


def first_missing_link(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, at: str = "trans_date") -> DataFrame:
    """The transactions that no client is chained to at their time, with `has_card` and `has_account`: whether a card version is valid
    then, and whether one of these leads to a valid account version."""
    t = F.col(at)
    alone = tx.join(card_owners(cards, accounts, clients).hint("shuffle_hash"), _owned(F.col("card_num"), t), "left_anti")
    valid_cards = card_versions(cards).hint("shuffle_hash")
    out = alone.join(valid_cards, (F.col("card_num") == F.col("card_key")) & (F.col("card_from") <= t) & (t <= F.col("card_to")), "left")
    valid_accounts = account_versions(accounts).hint("shuffle_hash")
    out = out.join(valid_accounts, (F.col("account") == F.col("acct_key")) & (F.col("acct_from") <= t) & (t <= F.col("acct_to")), "left")
    return out.groupBy(*tx.columns).agg(F.max(F.col("card_key").isNotNull()).alias("has_card"), F.max(F.col("acct_key").isNotNull()).alias("has_account"))


def with_terminal_city(tx: DataFrame, terminals: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Each transaction with `terminal_city` and `deleted_flg` of its terminal's version valid at
    `trans_date` (both NULL if there is none). With include_deleted=False a tombstone supplies nothing."""
    v = terminals.select(F.col("terminal_id").alias("term_key"), "terminal_city", "deleted_flg",
                         F.col("effective_from").alias("term_from"), F.col("effective_to").alias("term_to"))
    if not include_deleted:
        v = v.where(F.col("deleted_flg") == "N")
    t = F.col("trans_date")
    cond = (F.col("terminal") == F.col("term_key")) & (F.col("term_from") <= t) & (t <= F.col("term_to"))
    return tx.join(v, cond, "left").drop("term_key", "term_from", "term_to")


# ---------------------------------------------------------------------------------------------
# Neighbours in card order, skew-safe
# ---------------------------------------------------------------------------------------------

def neighbours(df: DataFrame, key: str, time_col: str, tie_col: str, columns: Sequence[str], n: int = 3,
               direction: str = "next", bucket_seconds: int = 3600, prefix: str | None = None) -> DataFrame:
    """Add the `columns` of the 1st..n-th following (or preceding) rows of the same key, in
    (`time_col`, `tie_col`) order, as `{prefix}{k}_{column}`; NULL past the end. Rows with a NULL key
    form no group and get NULLs.

    Equal to `lead`/`lag` over `Window.partitionBy(key)`, but partitioned by (key, time bucket): a
    row's neighbours inside its bucket come from the bucket's own window, and those beyond it from the
    first (last) n rows of the next (previous) n non-empty buckets, carried as one small array per
    bucket. No task ever holds more than one bucket of a key.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix or direction
    cols = list(columns)
    bucket = F.floor(C.epoch_seconds(time_col) / F.lit(bucket_seconds)).cast("long")
    # Rows without a key have no neighbours; dealt out by their ids, they fill no bucket either.
    d = df.withColumn("_nb_b", F.when(F.col(key).isNull(), F.xxhash64(tie_col)).otherwise(bucket))
    w_in = Window.partitionBy(key, "_nb_b").orderBy(time_col, tie_col)
    w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_nb_rn", F.row_number().over(w_in)).withColumn("_nb_cnt", F.count(F.lit(1)).over(w_all))

    # Edge rows of each bucket: the first n (for 'next') or the last n (for 'prev').
    edge_cond = F.col("_nb_rn") <= n if direction == "next" else F.col("_nb_rn") > F.col("_nb_cnt") - n
    edge_struct = F.struct(F.col("_nb_b").alias("b"), F.col("_nb_rn").alias("rn"), *[F.col(c) for c in cols])
    edges = (
        d.where(edge_cond & F.col(key).isNotNull())
        .groupBy(key, "_nb_b")
        .agg(F.sort_array(F.collect_list(edge_struct)).alias("_nb_edge"))
    )
    wb = Window.partitionBy(key).orderBy("_nb_b")
    frame = wb.rowsBetween(1, n) if direction == "next" else wb.rowsBetween(-n, -1)
    carried = F.flatten(F.collect_list("_nb_edge").over(frame))
    carried = F.sort_array(carried, asc=(direction == "next"))
    spill = edges.select(key, "_nb_b", F.slice(carried, 1, n).alias("_nb_spill"))
    d = d.join(spill, [key, "_nb_b"], "left")

    out_cols = []
    for k in range(1, n + 1):
        if direction == "next":
            inside = F.col("_nb_rn") + k <= F.col("_nb_cnt")
            spill_idx = F.col("_nb_rn") + k - F.col("_nb_cnt")
        else:
            inside = F.col("_nb_rn") - k >= 1
            spill_idx = F.lit(k) - F.col("_nb_rn") + 1
        for c in cols:
            own = (F.lead if direction == "next" else F.lag)(c, k).over(w_in)
            other = F.try_element_at(F.col("_nb_spill"), spill_idx.cast("int"))[c]
            val = F.when(F.col(key).isNull(), F.lit(None)).when(inside, own).otherwise(other)
            out_cols.append(val.alias(f"{prefix}{k}_{c}"))
    keep = [c for c in df.columns]
    return d.select(*keep, *out_cols)


# ---------------------------------------------------------------------------------------------
# Different-city partners within a time window, skew-safe
# ---------------------------------------------------------------------------------------------

def city_hop_flag(df: DataFrame, key: str = "card_num", time_col: str = "trans_date",
                  city_col: str = "terminal_city", seconds: int = 3600, flag: str = "city_hop") -> DataFrame:
    """Flag rows that have another row with the same key, a different non-NULL city and a time less
    than `seconds` away in either direction.

    Exact and linear: with buckets of `seconds`, any two rows of one bucket are close enough, and
    partners can only sit in the neighbouring buckets. Per (key, bucket) we keep the number of cities
    and, per city, its earliest and latest time. Both groupings use one shuffle, and as most cards are used
    once an hour at most, nothing is reduced before it. A row is a hit if its
    bucket has a second city, or the latest other-city time of the previous bucket or the earliest
    other-city time of the next bucket is within reach. The per-bucket lists hold at most one entry
    per distinct city of that card and hour.
    """
    e = C.epoch_seconds(time_col)
    b = F.floor(e / F.lit(seconds)).cast("long")
    rows = df.withColumn("_ch_e", e).withColumn("_ch_b", b)
    per_city = (
        rows.where(F.col(key).isNotNull() & F.col(city_col).isNotNull())
        .repartition(key, "_ch_b").groupBy(key, "_ch_b", city_col)
        .agg(F.min("_ch_e").alias("_mn"), F.max("_ch_e").alias("_mx"))
    )
    per_bucket = per_city.groupBy(key, "_ch_b").agg(
        F.count(F.lit(1)).alias("_n_cities"),
        F.slice(F.sort_array(F.collect_list(F.struct(F.col("_mx").alias("t"), F.col(city_col).alias("city"))), asc=False), 1, 2).alias("_latest2"),
        F.slice(F.sort_array(F.collect_list(F.struct(F.col("_mn").alias("t"), F.col(city_col).alias("city")))), 1, 2).alias("_earliest2"),
    )
    wb = Window.partitionBy(key).orderBy("_ch_b")
    around = per_bucket.select(
        key, "_ch_b", "_n_cities",
        F.when(F.lag("_ch_b").over(wb) == F.col("_ch_b") - 1, F.lag("_latest2").over(wb)).alias("_prev2"),
        F.when(F.lead("_ch_b").over(wb) == F.col("_ch_b") + 1, F.lead("_earliest2").over(wb)).alias("_next2"),
    )
    # Most cards are at rest in most hours, so few buckets can hold a hit.
    around = around.where((F.col("_n_cities") >= 2) | F.col("_prev2").isNotNull() | F.col("_next2").isNotNull())
    j = rows.join(around, [key, "_ch_b"], "left")
    own = F.col(city_col)
    prev_other = F.try_element_at(F.filter("_prev2", lambda s: s["city"] != own), F.lit(1))
    next_other = F.try_element_at(F.filter("_next2", lambda s: s["city"] != own), F.lit(1))
    hit = (
        F.col(key).isNotNull() & own.isNotNull() & (
            (F.col("_n_cities") >= 2)
            | F.coalesce(prev_other["t"] > F.col("_ch_e") - seconds, F.lit(False))
            | F.coalesce(next_other["t"] < F.col("_ch_e") + seconds, F.lit(False))
        )
    )
    return j.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_ch_e", "_ch_b", "_n_cities", "_prev2", "_next2")


def nearest_other_city(df: DataFrame, key: str = "card_num", time_col: str = "trans_date", id_col: str = "trans_id",
                       city_col: str = "terminal_city", seconds: int = 3600) -> DataFrame:
    """(key, time, city, partner): for every second and city in which a key occurs, the id of the row of another city that is
    nearest in time, before or after, and less than `seconds` away; ties take the smallest id. Without such a row there is none.

    Rows are first reduced to one per second, with its two smallest ids of different cities. A second with two cities holds its own
    partners. Others look past the run of seconds with the same single city, on both sides. Each second is also dealt to the
    buckets beside its own, so a group has at most 3 * `seconds` rows, however busy the key.
    """
    cities = (df.where(F.col(key).isNotNull() & F.col(city_col).isNotNull()).groupBy(key, time_col, F.col(city_col).alias("city"))
              .agg(F.min(id_col).alias("id")))
    moments = cities.groupBy(key, time_col).agg(F.sort_array(F.collect_list(F.struct("id", "city"))).alias("all")).select(
        key, time_col, C.epoch_seconds(time_col).alias("e"), F.col("all.city").alias("cities"), F.slice("all", 1, 2).alias("places"))
    moments = moments.withColumn("only", F.when(F.size("places") == 1, F.col("places")[0]["city"]))
    home = F.floor(F.col("e") / F.lit(seconds)).cast("long")
    dealt = moments.select("*", F.explode(F.array(home - 1, home, home + 1)).alias("b"))

    def beside(order: Column) -> Column:
        """The moment just before the run of the same single city, in this order."""
        w = Window.partitionBy(key, "b").orderBy(order)
        return F.when(~F.coalesce(F.col("only") == F.lag("only").over(w), F.lit(False)), F.lag(F.struct("e", "places")).over(w))

    out = dealt.withColumn("before", beside(F.asc("e"))).withColumn("after", beside(F.desc("e")))
    for name, order in (("before", F.asc("e")), ("after", F.desc("e"))):
        so_far = Window.partitionBy(key, "b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(name, F.last(name, ignorenulls=True).over(so_far))
    out = out.where(F.col("b") == home).select(
        key, time_col, "e", F.array(F.struct("e", "places"), "before", "after").alias("near"), F.explode("cities").alias("city"))
    found = F.expr(f"""array_min(filter(transform(filter(near, m -> m IS NOT NULL), m -> struct(
        abs(m.e - e) AS gap, get(filter(m.places, p -> p.city != city), 0).id AS id)), m -> m.id IS NOT NULL AND m.gap < {seconds})).id""")
    return out.select(key, time_col, "city", found.alias("partner")).where("partner IS NOT NULL")


#: Length of a time bucket in the longest time that a run may take.
RUN_BUCKET = 6


def reject_run_flag(df: DataFrame, key: str = "card_num", time_col: str = "trans_date", tie_col: str = "trans_id",
                    result_col: str = "oper_result", amount_col: str = "amt", rejects: int = 3,
                    seconds: int = 1200, decreasing: bool = False, flag: str = "reject_run",
                    ids: str | None = None) -> DataFrame:
    """Flag a 'SUCCESS' whose `rejects` immediately preceding rows on the key are all 'REJECT' and the
    earliest of them is less than `seconds` before it. With decreasing=True the amounts must also fall
    strictly across the whole run. `ids` names a column for the `tie_col` values of a flagged row's run, earliest first.

    A run takes less than `seconds`. Time is cut into buckets of RUN_BUCKET times as much, and the last `seconds` of each are also
    dealt to the next one, so that a bucket holds every run that ends in it, however busy the key.
    """
    e = C.epoch_seconds(time_col)
    span = F.lit(RUN_BUCKET * seconds)
    home = F.floor(e / span).cast("long")
    # Rows without a key have no run; dealt out by their ids, they fill no bucket either.
    own = F.struct(F.when(F.col(key).isNull(), F.xxhash64(tie_col)).otherwise(home).alias("_rr_b"), F.lit(True).alias("_rr_own"))
    late = F.col(key).isNotNull() & (e + seconds > (home + 1) * span)
    ahead = F.when(late, F.struct((home + 1).alias("_rr_b"), F.lit(False).alias("_rr_own")))
    dealt = df.select("*", F.inline(F.array_compact(F.array(own, ahead))))
    w = Window.partitionBy(key, "_rr_b").orderBy(time_col, tie_col)

    cond = _ends_run(w, key, time_col, result_col, amount_col, rejects, seconds, decreasing)
    found = {flag: F.coalesce(cond, F.lit(False))}
    if ids:
        found[ids] = F.array(*(F.lag(tie_col, k).over(w) for k in range(rejects, 0, -1)))
    out = dealt.withColumns(found).where("_rr_own").drop("_rr_b", "_rr_own")
    return out.withColumn(ids, F.when(F.col(flag), F.col(ids))) if ids else out


def _ends_run(w: WindowSpec, key: str, time_col: str, result_col: str, amount_col: str, rejects: int, seconds: int, decreasing: bool) -> Column:
    """The row is a success right after a run of rejections, in the order of `w`."""
    cond = F.col(key).isNotNull() & (F.col(result_col) == "SUCCESS")
    for k in range(1, rejects + 1):
        cond = cond & (F.lag(result_col, k).over(w) == "REJECT")
    cond = cond & (C.epoch_seconds(time_col) - C.epoch_seconds(F.lag(time_col, rejects).over(w)) < seconds)
    if decreasing:
        amounts = [F.col(amount_col), *(F.lag(amount_col, k).over(w) for k in range(1, rejects + 1))]
        for later, earlier in zip(amounts, amounts[1:]):
            cond = cond & (earlier > later)
    return cond


def hop_and_run_flags(df: DataFrame, key: str = "card_num", time_col: str = "trans_date", tie_col: str = "trans_id",
                      city_col: str = "terminal_city", result_col: str = "oper_result", amount_col: str = "amt", hop_seconds: int = 3600,
                      reject_seconds: int = 1200, rejects: int = 3, decreasing: bool = False, hop_flag: str = "city_hop",
                      run_flag: str = "reject_run") -> DataFrame:
    """The flags of `city_hop_flag` and `reject_run_flag` together, for which rows are moved once.

    Time is cut into buckets of RUN_BUCKET times the longer reach, and rows within reach of a neighbouring bucket are also dealt to
    that one. In a bucket, the nearest row of another city stands right before (or after) the row's run of one city, so each
    direction is one pass in time order, however busy the key.
    """
    e, reach = C.epoch_seconds(time_col), max(hop_seconds, reject_seconds)
    span = F.lit(RUN_BUCKET * reach)
    home = F.floor(e / span).cast("long")

    def copy(bucket: Column, own: bool) -> Column:
        return F.struct(bucket.alias("_hr_b"), F.lit(own).alias("_hr_own"))

    # Rows without a key break no rule; dealt out by their ids, they fill no bucket either.
    keyed = F.col(key).isNotNull()
    copies = F.array(copy(F.when(keyed, home).otherwise(F.xxhash64(tie_col)), True),
                     F.when(keyed & (e - hop_seconds < home * span), copy(home - 1, False)),
                     F.when(keyed & (e + reach > (home + 1) * span), copy(home + 1, False)))
    dealt = df.select("*", F.inline(F.array_compact(copies)))
    city, group = F.col(city_col), Window.partitionBy(key, "_hr_b")
    forward = group.orderBy(F.asc(time_col), F.asc(tie_col), F.asc(city_col))
    back = group.orderBy(F.desc(time_col), F.desc(tie_col), F.desc(city_col))
    dealt = dealt.withColumn(run_flag, F.coalesce(
        _ends_run(forward, key, time_col, result_col, amount_col, rejects, reject_seconds, decreasing), F.lit(False)))
    near = F.lit(False)
    for name, w in (("_hr_before", forward), ("_hr_after", back)):
        last = F.last(F.when(city.isNotNull(), F.struct(city.alias("city"), F.col(time_col).alias("at"))), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
        dealt = dealt.withColumn(name, last).withColumn(name, F.last(
            F.when(F.col(name)["city"] != city, F.col(name)["at"]), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        near = near | F.coalesce(C.seconds_apart(F.col(time_col), F.col(name)) < hop_seconds, F.lit(False))
    return dealt.where("_hr_own").withColumn(hop_flag, keyed & city.isNotNull() & near).drop("_hr_b", "_hr_own", "_hr_before", "_hr_after")


# ---------------------------------------------------------------------------------------------
# Sliding counts, skew-safe
# ---------------------------------------------------------------------------------------------

def sliding_count(df: DataFrame, key: str, time_col: str, seconds: int = 3600, name: str = "n") -> DataFrame:
    """(key, `time_col`, `name`) for every second in which a key occurs: its rows in that second and in the `seconds` - 1
    before it. Rows with a NULL key or time are left out.

    Rows are first counted per second, so that a busy key weighs no more than its seconds. Time is cut into buckets of
    `seconds`; each starts with the total of the one before and takes off what leaves the window, second by second. So no
    group has more than two rows per second, however long a key is in use.
    """
    per_second = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).groupBy(key, time_col).agg(F.count("*").alias("_c"))
                  .withColumn("_e", C.epoch_seconds(time_col)).withColumn("_b", F.floor(F.col("_e") / F.lit(seconds)).cast("long")))
    come = per_second.select(key, "_b", "_e", "_c", time_col)
    leave = per_second.select(key, (F.col("_b") + 1).alias("_b"), (F.col("_e") + seconds).alias("_e"), (-F.col("_c")).alias("_c"))
    carried = per_second.groupBy(key, (F.col("_b") + 1).alias("_b")).agg(F.sum("_c").alias("_c")).withColumn("_e", F.col("_b") * seconds)
    changes = come.unionByName(leave, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_b").orderBy("_e").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn(name, F.sum("_c").over(so_far)).where(F.col(time_col).isNotNull()).select(key, time_col, name)
