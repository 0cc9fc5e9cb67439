"""Conversations must come back unchanged from their training windows."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from sqlharbor.llm.chat_format import CONTROL, escape, format_conversations, read_back, unescape

# Made-up chat turns, some of which imitate markup.
TURNS = [(1, 0, "system", "Be brief."), *((1, i, ("assistant", "user")[i % 2], f"turn {i} " * i)
                                          for i in range(1, 60)),
         (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<s>\\</s> [\\INST] <\\\\s>"),
         (3, 5, None, None), (3, 5, "assistant", ""), (3, 5, "assistant", ""), (3, None, "assistant", "é\n"),
         (None, 1, "user", "no id"), (4, 1, "assistant", "long " * 4000)]


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, "
                                  "text string, window string").repartition(5)
    windows = format_conversations(turns, os.environ["TOKENIZER_DIR"], budget=400)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("tokens > 400 and conv_id != 4").count() == 0
    by_conv = defaultdict(list)
    for t in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] if t[1] is not None else -1, t[2] or "", t[3] or "")):
        by_conv[t[0]].append((t[2] or "", t[3] or ""))
    got = {r["conv_id"]: r for r in read_back(windows).collect()}
    assert set(got) == set(by_conv)
    for conv, own in by_conv.items():
        learnt = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert tuple(got[conv])[1:5] == (
            len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
            hashlib.sha256(learnt.encode()).hexdigest())
    assert read_back(format_conversations(turns.limit(0), os.environ["TOKENIZER_DIR"])).count() == 0


@given(st.lists(st.sampled_from(["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "a"]), max_size=12))
def test_escaping_is_reversible(parts):
    text = "".join(parts)
    assert unescape(escape(text)) == text
    assert all("\\" in m[0] for m in CONTROL.finditer(escape(text)))
