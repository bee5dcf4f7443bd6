"""Chat formatting: conversations in many JSON layouts become canonical turns, and these one marked-up text.

A record's nested field paths are hashed, and the hash selects the declarative mapping that finds its turns. The text is
kept in segments that say whether a model learns from them. Strings that control the markup are escaped inside turns, so
that the turns can be read back from the text alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Each(NamedTuple):
    """One turn per element of a list, or the record itself as one turn if `items` is empty."""

    items: str
    role: str
    text: str

    def paths(self) -> list[str]:
        return [f"{self.items}[0].{f}" if self.items else f for f in (self.role, self.text)]


class Fields(NamedTuple):
    """One turn per pair of a role and the fields that make its text, joined by blank lines; null fields are left out."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return [f for _, fields in self.turns for f in fields]


LAYOUTS: dict[str, Each | Fields] = {
    "turn": Each("", "role", "text"),
    "turn_from": Each("", "from", "value"),
    "messages": Each("messages", "role", "content"),
    "conversations": Each("conversations", "from", "value"),
    "prompt_completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt_response": Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    "system_prompt_response": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "instruction": Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    "instruction_input": Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    "question_answer": Fields((("user", ("question",)), ("assistant", ("answer",)))),
}
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role: string, text: string>>"

# A turn reads "### role: text</turn>" and a line break.
BEGIN, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
#: The first character of each control string, where the rest follows. Roles may not hold AFTER_ROLE either.
CONTROL, CONTROL_IN_ROLE = r"(#(?=##)|<(?=/turn>))", r"(#(?=##)|<(?=/turn>)|:(?= ))"


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: Mapping[str, Each | Fields] = LAYOUTS) -> DataFrame:
    """Records with the columns `layout`, the name of their JSON layout, and `turns`, an array of (role, text).

    Fields that no layout names don't matter. Null texts and roles are empty. A record that fits no layout, is not JSON or is
    null has a null layout and no turns. A list's layout is told from its first element, so an empty list fits none.
    """
    known = sorted({p for layout in layouts.values() for p in layout.paths()})
    found = _fingerprint(F.array_compact(F.array(*(
        F.when(F.try_variant_get("_parsed", f"$.{p}", "variant").isNotNull(), F.lit(p)) for p in known))))

    def text(path: str) -> Column:
        return F.try_variant_get("_parsed", f"$.{path}", "string")

    name = turns = F
    for label, layout in layouts.items():
        if isinstance(layout, Fields):
            mapped = F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(text, fields)).alias("text"))
                               for role, fields in layout.turns))
        elif layout.items:
            # A cast to TURNS renames the fields below.
            mapped = F.try_variant_get("_parsed", f"$.{layout.items}", f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")
        else:
            mapped = F.array(F.struct(text(layout.role).alias("role"), text(layout.text).alias("text")))
        name = name.when(F.col("_found") == _fingerprint(F.array(*map(F.lit, sorted(layout.paths())))), F.lit(label))
        turns = turns.when(F.col("layout") == label, mapped.cast(TURNS))
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    clean = F.transform(F.coalesce("turns", F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(F.try_element_at(roles, t["role"]), t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    # Step by step, so that each record is parsed once.
    return (records.withColumn("_parsed", F.try_parse_json(record)).withColumn("_found", found).withColumn("layout", name)
            .withColumn("turns", turns).withColumn("turns", clean).drop("_parsed", "_found"))


def escape(text: Column, control: str = CONTROL) -> Column:
    """Doubles backslashes and parts every control string by a backslash and a hyphen."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), control, r"$1\\-")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|-)", "$1")


def segments(turns: Column) -> Column:
    """The marked-up text of turns, cut into (text, loss); `loss` is true for what assistants say and nothing else."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(BEGIN), escape(t["role"], CONTROL_IN_ROLE), F.lit(AFTER_ROLE)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))))


def format_chats(records: DataFrame, key: str, order: str, record: str = "record",
                 layouts: Mapping[str, Each | Fields] = LAYOUTS) -> DataFrame:
    """(key, segments, unmatched) per conversation: its records' turns in the order of the column `order`, and how many
    records fit no layout.

    Records with an equal place are ordered by their text, null places come first, repeated records are kept, and records
    with a null key make one conversation. Every conversation becomes one row, so it must fit in a task's memory; each
    record is converted before that, where it is read. An empty table gives no rows. Other columns are ignored.
    """
    done = canonical_turns(records.select(F.col(key).alias("_key"), F.col(order).alias("_order"), F.col(record).alias("_record")),
                           "_record", layouts)
    done = done.select(F.col("_key").alias(key), "layout", F.struct("_order", segments(F.col("turns")).alias("segments")).alias("part"))
    return done.groupBy(key).agg(F.flatten(F.sort_array(F.collect_list("part"))["segments"]).alias("segments"),
                                 F.count_if(F.col("layout").isNull()).alias("unmatched"))


def chat_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, as it was said."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, from its text alone."""
    told = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(told, lambda t: F.struct(
        unescape(F.substring(F.split(t, AFTER_ROLE, 2)[0], len(BEGIN) + 1, 2**31 - 1)).alias("role"),
        unescape(F.split(t, AFTER_ROLE, 2)[1]).alias("text")))
