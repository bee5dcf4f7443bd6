"""The four fraud rules and the combined report.

All rules are computed as flags on one frame: the transaction table, given its terminal's city, is
flagged for city hops and reject runs (these look at every transaction, matched or not), then chained
to the client versions valid at the transaction's time, flagged for passport and account problems,
and exploded into one report row per rule hit. The client chain is joined once for all four rules.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import columns as C
from cardwatch.operators import temporal
from cardwatch.operators.graph import connected_components

REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
ALL_RULES = ("1", "2", "3", "4")


def enriched_transactions(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Each transaction with the card, account and client versions valid at its time; unmatched drop out."""
    return temporal.attach_client(tx, cards, accounts, clients).select(
        "trans_id", "trans_date", "card_num", "oper_result", "amt", "terminal", "account", "valid_to",
        "client_id", "passport_num", "passport_valid_to", "fio", "phone")


def fraud_hits(tx: DataFrame, terminals: DataFrame | None, cards: DataFrame, accounts: DataFrame,
               clients: DataFrame, blacklist: DataFrame | None, rules: Sequence[str] = ALL_RULES, *,
               respect_entry_dt: bool = False, include_deleted: bool = True, hop_seconds: int = 3600,
               reject_seconds: int = 1200, rejects: int = 3, decreasing: bool = False) -> DataFrame:
    """One row per (enriched transaction, rule broken), with `event_type` set to the rule's code.

    Rule 1: passport expired (`trans_date > passport_valid_to`) or listed in `blacklist`
    (optionally only from its `entry_dt` on). Rule 2: account contract ended (`trans_date > valid_to`).
    Rule 3: the card was used in another city less than `hop_seconds` away. Rule 4: a success right
    after `rejects` rejections on the card, the first less than `reject_seconds` earlier.
    """
    rules = tuple(rules)
    base = tx.select("trans_id", "trans_date", "card_num", "oper_result", "amt", "terminal")
    if "3" in rules:
        base = temporal.with_terminal_city(base, terminals, include_deleted=include_deleted)
    if "3" in rules and "4" in rules:
        base = temporal.hop_and_run_flags(base, hop_seconds=hop_seconds, reject_seconds=reject_seconds, rejects=rejects,
                                          decreasing=decreasing, hop_flag="_hit3", run_flag="_hit4")
    elif "3" in rules:
        base = temporal.city_hop_flag(base, seconds=hop_seconds, flag="_hit3")
    elif "4" in rules:
        base = temporal.reject_run_flag(base, seconds=reject_seconds, rejects=rejects, decreasing=decreasing,
                                        flag="_hit4")
    owners = temporal.card_owners(cards, accounts, clients)
    if "1" in rules and blacklist is not None:
        # Passports are looked up once for each owner, so that transactions are not moved for it.
        bl = blacklist.select(F.col("passport_num").alias("_bl_passport"), F.col("entry_dt").alias("_bl_entry"))
        owners = owners.join(bl, F.col("passport_num") == F.col("_bl_passport"), "left")
    e = temporal.attach_owners(base, owners)
    flags = []
    if "1" in rules:
        listed = F.lit(False)
        if blacklist is not None:
            listed = F.col("_bl_passport").isNotNull()
            if respect_entry_dt:
                listed = listed & (F.col("_bl_entry") <= F.col("trans_date"))
        expired = F.col("trans_date") > F.col("passport_valid_to")
        flags.append(F.when(F.coalesce(expired, F.lit(False)) | F.coalesce(listed, F.lit(False)), F.lit("1")))
    if "2" in rules:
        flags.append(F.when(F.col("trans_date") > F.col("valid_to"), F.lit("2")))
    if "3" in rules:
        flags.append(F.when(F.col("_hit3"), F.lit("3")))
    if "4" in rules:
        flags.append(F.when(F.col("_hit4"), F.lit("4")))
    codes = F.filter(F.array(*flags), lambda c: c.isNotNull())
    return e.select(F.explode(codes).alias("event_type"), "trans_date", "passport_num", "fio", "phone",
                    "trans_id", "client_id", "oper_result", "amt")


def fraud_report(tx: DataFrame, terminals: DataFrame | None, cards: DataFrame, accounts: DataFrame,
                 clients: DataFrame, blacklist: DataFrame | None, as_of: _dt.datetime,
                 rules: Sequence[str] = ALL_RULES, **options) -> DataFrame:
    """The fraud report for report day `as_of`: one row per rule a transaction breaks; rule 1's rows
    are distinct over the report columns, the other rules keep every hit."""
    hits = fraud_hits(tx, terminals, cards, accounts, clients, blacklist, rules, **options)
    shown = ["trans_date", "passport_num", "fio", "phone", "event_type"]
    # Rows are dealt out first, because few of them are equal: reducing them before that would only fill memory.
    out = hits.select(*shown).repartition(*shown).groupBy(*shown).agg(F.count(F.lit(1)).alias("_n"))
    copies = F.when(F.col("event_type") == "1", F.lit(1)).otherwise(F.col("_n"))
    out = out.select("*", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_k"))
    return out.select(
        F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone",
        "event_type", C.ts(as_of).alias("report_dt"))


def hit_evidence(tx: DataFrame, terminals: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 blacklist: DataFrame) -> DataFrame:
    """One row per enriched transaction and rule that it breaks, with what the rule found.

    `expired_at` is the expiry of the passport (rule 1) or contract (rule 2) that had passed, `blacklisted` tells for rule 1 whether
    the passport is listed, and `related_ids` holds the other transactions: the nearest one in another city (rule 3), or the
    rejections in card order (rule 4).
    """
    placed = temporal.with_terminal_city(tx.select("trans_id", "trans_date", "card_num", "oper_result", "terminal"), terminals)
    placed = temporal.city_hop_flag(placed)
    # A transaction's partner is flagged as well.
    partners = temporal.nearest_other_city(placed.where("city_hop")).select(
        F.col("card_num").alias("_card"), F.col("trans_date").alias("_at"), F.col("city").alias("_city"), "partner")
    base = temporal.reject_run_flag(placed, ids="rejections").join(partners, (
        F.col("card_num") == F.col("_card")) & (F.col("trans_date") == F.col("_at")) & (F.col("terminal_city") == F.col("_city")), "left")
    listed = blacklist.select(F.col("passport_num").alias("_listed")).distinct()
    owners = temporal.card_owners(cards, accounts, clients).join(listed, F.col("passport_num") == F.col("_listed"), "left")
    e = temporal.attach_owners(base, owners)
    at, is_listed, nothing = F.col("trans_date"), F.col("_listed").isNotNull(), F.array().cast("array<string>")
    passport, contract = (F.when(at > F.col(c), F.col(c)) for c in ("passport_valid_to", "valid_to"))

    def hit(rule: str, broken: Column, expired_at: Column | None = None, blacklisted: Column | None = None, related: Column = nothing) -> Column:
        return F.when(broken, F.struct(
            F.lit(rule).alias("event_type"), (F.lit(None) if expired_at is None else expired_at).cast("timestamp_ntz").alias("expired_at"),
            (F.lit(None) if blacklisted is None else blacklisted).cast("boolean").alias("blacklisted"), related.alias("related_ids")))

    hits = F.array_compact(F.array(
        hit("1", passport.isNotNull() | is_listed, passport, is_listed), hit("2", contract.isNotNull(), contract),
        hit("3", F.col("partner").isNotNull(), related=F.array("partner")), hit("4", F.col("reject_run"), related=F.col("rejections"))))
    return e.select("trans_id", at.alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone", F.inline(hits))


def client_cases(hits: DataFrame, current_clients: DataFrame) -> DataFrame:
    """One case per client with a hit: its current details, distinct transactions per rule, and the money that went through.

    `hits` comes from `fraud_hits`. The rules that a transaction breaks are folded into one mask first, so that every
    transaction counts once.
    """
    broken = F.bit_or(F.expr("shiftleft(1, int(event_type))"))
    per_tx = hits.groupBy("client_id", "trans_id").agg(
        broken.alias("rules"), F.max("trans_date").alias("at"), F.max(F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))).alias("paid"))
    counts = [F.count_if(F.getbit("rules", F.lit(int(rule))) == 1).alias(name)
              for rule, name in (("1", "bad_passport"), ("2", "expired_account"), ("3", "city_hop"), ("4", "reject_run"))]
    cases = per_tx.groupBy("client_id").agg(
        *counts, F.count("*").alias("transactions"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.min("at").alias("first_event"), F.max("at").alias("last_event"))
    return current_clients.select("client_id", "fio", "passport_num", "phone").join(cases, "client_id")


def report_changes(reports: DataFrame, days: Sequence[_dt.datetime]) -> DataFrame:
    """Rows added to and removed from each day's report since the one before, with their number of copies.

    `days` are the report days in `reports`, days with an empty report included. Everything is new on the first. Each
    report's counts are taken off the next one's, which needs one grouping and no join.
    """
    what = [c for c in REPORT_COLUMNS if c != "report_dt"]
    days = sorted(days)
    counts = reports.groupBy("report_dt", *what).agg(F.count("*").alias("n"))
    following = reports.sparkSession.createDataFrame(list(zip(days, days[1:])), "report_dt timestamp_ntz, next timestamp_ntz")
    gone = counts.join(F.broadcast(following), "report_dt").select(F.col("next").alias("report_dt"), *what, (-F.col("n")).alias("n"))
    change = counts.unionByName(gone).groupBy("report_dt", *what).agg(F.sum("n").alias("n")).where("n != 0")
    return change.select("report_dt", *what, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def exposed_cards(tx: DataFrame, hits: DataFrame) -> DataFrame:
    """Per terminal, how many cards were used there, and how many of them before their first suspicious transaction.

    `hits` are suspicious transactions (card_num, trans_date). Transactions without a card or terminal are left out.
    """
    fraud = hits.groupBy(F.col("card_num").alias("_card")).agg(F.min("trans_date").alias("_starts"))
    used = (tx.where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
            .groupBy("terminal", "card_num").agg(F.min("trans_date").alias("first")))
    out = used.join(fraud, F.col("card_num") == F.col("_card"), "left").groupBy("terminal").agg(
        F.count("*").alias("cards"), F.count_if(F.col("first") < F.col("_starts")).alias("exposed_cards"))
    return out.withColumn("share", F.col("exposed_cards") / F.col("cards"))


def linked_clients(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """(client_id, group_id, group_size) of clients tied together, directly or by others, by a phone, passport, account or card.

    The tables are source rows, old and new. Each shared value is a node of its own that its clients hang on, so a phone of many
    clients makes as many edges, not all their pairs. Blank values tie nobody. group_id is the group's smallest client.
    """
    def edges(rows: DataFrame, one: Column, kind: str, value: str) -> DataFrame:
        return rows.where(F.trim(value) != "").select(one.alias("a"), F.concat(F.lit(f"{kind} "), value).alias("b"))

    # Clients sort before all values, so that the smallest node of a group is a client.
    of_client, of_account = F.concat(F.lit("- "), "client_id"), F.concat(F.lit("account "), "account")
    owners = accounts.select(F.col("client").alias("client_id"), "account").where(F.trim("account") != "")
    # An account without a client ties no cards together.
    known = cards.select(F.trim("card_num").alias("card_num"), "account").join(owners.select("account").distinct(), "account", "left_semi")
    ties = (edges(clients, of_client, "phone", "phone").unionByName(edges(clients, of_client, "passport", "passport_num"))
            .unionByName(edges(owners, of_client, "account", "account")).unionByName(edges(known, of_account, "card", "card_num")))
    members = connected_components(ties).where("node LIKE '- %'").select(
        F.expr("substr(node, 3)").alias("client_id"), F.expr("substr(component, 3)").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_id").select("client_id", "group_id", "group_size")
