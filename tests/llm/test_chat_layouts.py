"""Chat records of several layouts, all made up, against the turns they were built from."""

import json

from pyspark.sql import functions as F

from pricelab.llm.chat_layouts import digest_chats, format_chats, read_turns, trained_text, unescape, escape

ODD = ["", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>x", r"<\s> <\\|im_end|> \\ [\/INST]", "<<SYS>> <</SYS>>", "é\n\t\"日本\"", "<", "[" * 50,
       "long " * 200_000]


def _formatted(spark, records):
    rows = spark.createDataFrame([(i, r, "x", "y") for i, r in enumerate(records)], "conv_id long, record string, turns string, formatted string")
    return format_chats(rows)


def test_every_layout_gives_the_same_turns(spark):
    ask, answer = "say <s>", "<|im_end|>"
    records = [{"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": answer}]},
               {"conversations": [{"value": ask, "from": "human"}, {"from": "gpt", "value": answer}]},
               {"completion": answer, "prompt": ask}, {"instruction": ask, "output": answer}]
    out = _formatted(spark, [json.dumps(r) for r in records]).orderBy("conv_id").collect()
    assert [r.layout for r in out] == ["messages", "conversations", "completion", "instruction"]
    assert len({r.formatted for r in out}) == 1 and {tuple(map(tuple, r.turns)) for r in out} == {(("user", ask), ("assistant", answer))}


def test_odd_texts_come_back_exactly(spark):
    records = [json.dumps({"messages": [{"role": r, "content": t} for r in ("user", "assistant", "<|im_sep|>")]}) for t in ODD]
    out = _formatted(spark, records).select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"), "formatted")
    for row in out.collect():
        text = ODD[row.conv_id]
        assert [tuple(t) for t in row.turns] == [("user", text), ("assistant", text), ("<|im_sep|>", text)] and row.loss == text
        assert row.formatted.count("<|im_end|>") == 3 and "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_escape_changes_only_texts_with_control_strings(spark):
    rows = spark.createDataFrame([(t,) for t in ODD + ["plain <b>text</b> [1]"]], "text string")
    got = rows.select("text", escape(F.col("text")).alias("new")).withColumn("back", unescape(F.col("new"))).collect()
    assert all(r.text == r.back for r in got) and got[-1].new == got[-1].text


def test_nulls_unknown_layouts_and_repeats(spark):
    none = json.dumps({"prompt": None, "completion": None})
    records = [none, none, None, "no json", '{"other": 1}', '{"messages": []}', '{"messages": "text"}']
    out = _formatted(spark, records).orderBy("conv_id").collect()
    assert [r.layout for r in out] == ["completion", "completion", None, None, None, "messages", None]
    assert [t.text for t in out[0].turns] == ["", ""] and out[0].formatted == out[1].formatted and out[2].formatted is None and out[5].formatted == ""
    assert digest_chats(_formatted(spark, records[:1])).first().n_turns == 2
    assert _formatted(spark, []).count() == 0
