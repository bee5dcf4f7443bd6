"""Chat formatting. All conversations are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import chat_format

ASK, SAY = "Which way?\n### user: \\", "</turn>\\- Left, ###### then <</turn>> right."
LAYOUTS = {
    "messages": {"messages": [{"role": "user", "content": ASK}, {"role": "assistant", "content": SAY, "id": 4}]},
    "conversations": {"id": "x", "conversations": [{"from": "human", "value": ASK}, {"from": "gpt", "value": SAY}]},
    "prompt_completion": {"prompt": ASK, "completion": SAY, "score": [1, {"by": "me"}]},
    "prompt_response": {"response": SAY, "prompt": ASK},
    "instruction": {"instruction": ASK, "output": SAY},
    "question_answer": {"answer": SAY, "question": ASK},
}


def formatted(spark, rows):
    records = spark.createDataFrame(rows, "talk long, place long, record string, segments int, layout string")
    out = chat_format.format_chats(records, "talk", "place")
    text = chat_format.chat_text(F.col("segments"))
    return {r.talk: r for r in out.select("talk", "unmatched", text.alias("text"), chat_format.learned_text(F.col("segments")).alias("learned"),
                                          chat_format.read_turns(text).alias("turns")).collect()}


def test_every_layout_gives_the_same_turns_and_text(spark):
    rows = [(i, 0, json.dumps(record), 0, None) for i, record in enumerate(LAYOUTS.values())]
    found = formatted(spark, rows)
    assert len(found) == len(LAYOUTS) and len({r.text for r in found.values()}) == 1
    for r in found.values():
        assert [tuple(t) for t in r.turns] == [("user", ASK), ("assistant", SAY)]
        assert r.learned == SAY and r.unmatched == 0
        assert r.text.count("###") == 2 and r.text.count("</turn>") == 2
    names = chat_format.canonical_turns(spark.createDataFrame([r[2:3] for r in rows], "record string")).select("layout").collect()
    assert [n.layout for n in names] == list(LAYOUTS)


def test_fields_are_joined_and_system_turns_kept(spark):
    found = formatted(spark, [(1, 0, '{"instruction": "Add.", "input": "1 2", "output": "3"}', 0, None),
                              (2, 0, '{"system": "Be kind.", "prompt": null, "response": "Yes"}', 0, None)])
    assert [tuple(t) for t in found[1].turns] == [("user", "Add.\n\n1 2"), ("assistant", "3")]
    assert [tuple(t) for t in found[2].turns] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes")]


def test_turn_rows_are_ordered_and_odd_records_counted(spark):
    def turn(role, text):
        return json.dumps({"role": role, "text": text})

    found = formatted(spark, [
        (1, 2, turn("assistant", "b"), 0, None), (1, 1, turn("odd: role ###", "a"), 0, None), (1, None, turn(None, None), 0, None),
        (1, 2, turn("assistant", "b"), 0, None), (1, 3, "no json", 0, None), (1, 4, None, 0, None), (1, 5, '{"messages": []}', 0, None),
        (None, 1, turn("user", ""), 0, None), (None, 2, turn("assistant", "x" * 3_000_000), 0, None)])
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("odd: role ###", "a"), ("assistant", "b"), ("assistant", "b")]
    assert (found[1].learned, found[1].unmatched) == ("bb", 3)
    assert len(found[None].learned) == 3_000_000
    assert formatted(spark, []) == {}


@pytest.mark.parametrize("text", ["", "\\", "\\\\-", "\\-", "-\\", "#", "####", "<</turn>", "a: b", "\\### x </turn>\n"])
def test_escapes_are_reversible(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chat_format.escape(F.col("t")).alias("t")).select(
        "t", chat_format.unescape(F.col("t")).alias("back")).first()
    assert row.back == text and "###" not in row.t and "</turn>" not in row.t


def test_no_python_in_the_plan(spark):
    plan = chat_format.format_chats(spark.createDataFrame([(1, 1, "{}")], "k int, o int, record string"), "k", "o")
    assert "Python" not in plan._jdf.queryExecution().optimizedPlan().toString()
