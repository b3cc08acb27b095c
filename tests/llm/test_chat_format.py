"""Rendered dialogues against a plain loop over their turns."""

from __future__ import annotations

import re
from collections import defaultdict

from kestrel.llm.chat_format import conversation_perspectives, rotate_perspectives


def by_loop(turns, part_turns=256):
    """``turns`` holds (conversation, turn, speaker, text)."""
    parts, people = defaultdict(list), defaultdict(set)
    for conv, turn, who, text in turns:
        who = who or "unknown"
        parts[conv, None if turn is None else turn // part_turns].append((turn if turn is not None else -1, who, (text or "").replace("<|", "<||")))
        if who != "system":
            people[conv].add(who)
    out = set()
    for (conv, part), said in parts.items():
        for speaker in people[conv]:
            text, spans = "", []
            for _, who, content in sorted(said):
                role = who if who == "system" else "assistant" if who == speaker else f"user name={re.sub(r'\s+', '_', who)}"
                text += f"<|im_start|>{role}\n"
                if who == speaker:
                    spans.append((len(text), len(text) + len(content) + len("<|im_end|>")))
                text += f"{content}<|im_end|>\n"
            out.add((conv, speaker, part, len(said), text, tuple(spans)))
    return out


def as_set(rows):
    return {(r[0], r.speaker, r.part, r.n_turns, r.text, tuple(map(tuple, r.learn))) for r in rows}


def test_whole_table(spark, sf0001):
    turns = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    rows = conversation_perspectives(spark, sf0001).collect()
    assert as_set(rows) == by_loop(turns) and len(rows) == len(as_set(rows))


def test_odd_turns(spark):
    # Turns made up for the test: several people, markers inside texts, nulls, repeats, one long dialogue.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "Ann Lee", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "é"),
             (1, None, "bob", "late"), (2, 0, "system", "alone"), (None, 0, "x", "")] + [(3, i, "ab"[i % 2], str(i)) for i in range(50)]
    frame = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id bigint, turn bigint, role string, text string, part int, speaker int")
    assert as_set(rotate_perspectives(frame, part_turns=16).collect()) == by_loop(turns, 16)
    assert rotate_perspectives(frame.limit(0)).collect() == []
