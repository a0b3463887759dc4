"""Chat formatting: every layout, and round trips of texts that look like control strings."""

import json

import pytest

from tickflow.llm import chat

# Made-up turns, some with the template's own control strings.
TURNS = [("system", None), ("user", r"a <|end|> <\|turn|> <\\| <"), ("assistant", "|> é <|text|>\n"), ("user", ""), ("assistant", "\\")]


def test_round_trip(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(2, 0, None, "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    out = chat.formatted(chat.canonical_turns(table))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in out.select("conv_id", chat.read_back(out["formatted"]).alias("turns")).collect()}
    assert back == {1: [(role, text or "") for role, text in TURNS], 2: [("", "x")]}
    whole = {r.conv_id: r for r in out.collect()}
    said = [whole[1].formatted[s.start:s.end] for s in whole[1].loss]
    assert said == ["|> é <\\|text|>\n", "\\"] and whole[2].loss == []


RECORDS = [
    {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "extra": 1},
    {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    {"instruction": "q", "output": "a"},
    {"instruction": "q", "input": "", "output": "a"},
    {"prompt": "q", "completion": "a"},
    {"prompt": "q", "response": "a"},
]


def test_mixed_json_records(spark):
    rows = [(i, json.dumps(r)) for i, r in enumerate(RECORDS)] + [(90, '{"other": 1}'), (91, None), (92, "no json")]
    got = chat.canonical_records(spark.createDataFrame(rows, "conv_id bigint, record string"), "record").collect()
    for r in got:
        assert [tuple(t) for t in r.turns] == ([("user", "q"), ("assistant", "a")] if r.conv_id < 90 else [])


def test_json_records_with_fields_of_other_layouts(spark):
    # Made-up records.
    records = [{"conv_id": 1, "text": "note", **r} for r in RECORDS] + [{"prompt": "p", **r} for r in RECORDS[:2]]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    got = chat.canonical_records(spark.createDataFrame(rows, "conv_id bigint, record string"), "record").collect()
    assert [[tuple(t) for t in r.turns] for r in got] == [[("user", "q"), ("assistant", "a")]] * len(records)


@pytest.mark.parametrize("record", RECORDS)
def test_typed_tables(spark, record):
    table = spark.read.json(spark.sparkContext.parallelize([json.dumps({"conv_id": 1, **record})]))
    assert [tuple(t) for t in chat.canonical_turns(table).first().turns] == [("user", "q"), ("assistant", "a")]


def test_unknown_layout(spark):
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))
