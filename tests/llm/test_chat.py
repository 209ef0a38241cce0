"""Formatted conversations read back exactly, whatever the budget."""

import hashlib
import random
import re

import pytest

from citylake.llm.chat import END, START, escape, format_chats, read_back, read_turns, unescape


def made_up_turns():
    """Invented chats, some with control strings in their texts."""
    rng = random.Random(2)
    parts = ["hello", "there", START, END, "<|", "<\\|", "<", "\\", "|", "<|im_sep|>", "é🙂", "\n", "a b c d e f"]
    for conv in range(60):
        roles = ["system"] * rng.choice([0, 1]) + ["user", "assistant"] * rng.randint(0, 30)
        for turn, role in enumerate(roles):
            yield conv, turn, role, " ".join(rng.choices(parts, k=rng.randint(0, 12)))
    yield from [(70, 0, None, None), (70, 0, "assistant", "x"), (70, 0, "assistant", "x"), (None, None, "user", "no id")]


@pytest.mark.parametrize("budget,history", [(2048, 512), (40, 15), (1, 0)])
def test_nothing_is_lost(spark, budget, history):
    rows = list(made_up_turns())
    want = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0, r[2] or "", r[3] or "")):
        turns, loss = want.setdefault(conv, ([], []))
        turns.append(f"{role or ''}\n{text or ''}\n")
        if role == "assistant":
            loss.append(text or "")
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    windows = format_chats(frame, budget, history)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(windows).collect()}
    assert got == {c: (len(t), digest(t), len("".join(m)), digest(m)) for c, (t, m) in want.items()}
    for w in windows.collect():
        turns = read_turns(w.text)
        assert len(turns) == w.n_turns > w.n_repeated
        system = len(re.findall(r"[^\W_]+|[^\s\w]|_", turns[0][1])) if turns[0][0] == "system" else 0
        assert w.n_tokens <= max(budget, 2 * system) or w.n_turns - w.n_repeated == 1 or turns[0][0] == "system" and w.n_turns == 2
        if w.window and want[w.conv_id][0][0].startswith("system\n"):
            assert turns[0][0] == "system"


def test_a_long_system_turn_is_not_repeated_for_every_turn(spark):
    # An invented chat: the system turn alone is over the budget.
    rows = [(1, 0, "system", "rule " * 3000)] + [(1, t, "assistant" if t % 2 == 0 else "user", "word " * 10) for t in range(1, 1500)]
    windows = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sum(w.n_tokens for w in windows.collect()) < 3 * (3000 + 15000)
    assert read_back(windows).first().n_turns == 1500


def test_escaping_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|x", "<<||", "<|im_end|>\n<|im_start|>assistant", ""):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_back(format_chats(frame)).count() == 0
