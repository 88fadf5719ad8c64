"""Chat layouts, and the exact round trip through formatted text. All chats are made up."""

from __future__ import annotations

import hashlib

from wattlake.llm.chat_format import canonical_turns, format_turns, formatted_conversations, read_back

TEXTS = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nno", r"<\|x <\\| \ <| <", "naïve 日本 😀\n\n", "$1 \\1", "a" * 30000, "<|n|>"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_by_turn(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], t, "x") for i, t in enumerate(TEXTS)]
    rows += [(1, 20 + i, "assistant", t, None) for i, t in enumerate(TEXTS)]
    rows += [(2, 0, "odd\nrole<|n|>", "x", None), (2, 0, None, "y", None), (2, None, "assistant", "z", None), rows[0]]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")).collect()}
    for conv in (1, 2):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        r = got[conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == _digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), _digest(loss))


def test_layouts(spark):
    schema = """id int, prompt string, response string, instruction string, input string, output string, system string,
        messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>, turns string"""
    none = dict.fromkeys("prompt response instruction input output system messages conversations turns".split())
    rows = [
        {"prompt": "q", "response": "a"},
        {"system": "s", "prompt": "q", "response": "a"},
        {"instruction": "q", "output": "a"},
        {"instruction": "q", "input": "more", "output": "a"},
        {"messages": [("user", "q"), ("assistant", None)], "turns": "clash"},
        {"conversations": [("human", "q"), ("gpt", "a")]},
        {"prompt": "q"},
        {},
    ]
    table = spark.createDataFrame([{"id": i} | none | r for i, r in enumerate(rows)], schema)
    got = [r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(table).orderBy("id").collect()]
    chat = [("user", "q"), ("assistant", "a")]
    assert got == [chat, [("system", "s"), *chat], chat, [("user", "q\n\nmore"), chat[1]], [chat[0], ("assistant", "")], chat, None, None]
    back = read_back(format_turns(canonical_turns(table))).orderBy("id").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in back] == got
    assert [r.trained for r in back] == ["a", "a", "a", "a", "", "a", None, None]
    masked = [sum(sum(m) for m in r["mask"]) for r in back[:6]]
    assert masked == [len(r.formatted) for r in back[:6]]


def test_no_conversations(spark):
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
