"""Chat windows: an exact round trip, the budget, and each assistant text learned once."""

import random
from collections import defaultdict

from strata.llm import chat_windows


def _conversations(spark, seed, n=60):
    # Made-up turns, with control strings as users may type them.
    draw = random.Random(seed)
    parts = ["hi ", "</s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>user\n", "\\", "<\\|im_end|>", "<", "[", "é",
             "\n", "<<SYS>>", "word " * 20, "$1"]
    rows = []
    for conv in range(n):
        for turn in range(draw.randint(1, 12)):
            role = draw.choice(["user", "assistant", "assistant", None, "a b\nc"]) if turn else draw.choice(["system", "user"])
            text = None if draw.random() < 0.05 else "".join(draw.choices(parts, k=draw.randint(0, 8)))
            rows.append((conv, turn, role, text, "x"))
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string").repartition(3)


def test_windows_hold_every_turn_once_and_read_back(spark):
    rows, table = _conversations(spark, 1)
    windows = chat_windows.format_windows(table, budget=400, history_tokens=60)
    turns, learned, n_windows = defaultdict(list), defaultdict(list), defaultdict(int)
    for w in sorted(chat_windows.read_turns(windows).collect(), key=lambda w: (w.conv_id, w.window)):
        turns[w.conv_id] += [(t.role, t.text) for t in w.turns]
        learned[w.conv_id] += w.learned
        n_windows[w.conv_id] += 1
        if w.window > 1 and rows[[r[0] for r in rows].index(w.conv_id)][2] == "system":
            assert w.formatted.startswith("<|im_start|>system\n")
    for conv in {r[0] for r in rows}:
        expected = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert turns[conv] == expected
        assert learned[conv] == [text for role, text in expected if role == "assistant"]
    assert max(n_windows.values()) > 1


def test_budget_and_repeated_history(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i} " * 30) for i in range(20)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(table, budget=600, history_tokens=80).orderBy("window").collect()
    assert sum(w.n_turns for w in windows) == 20 and sum(len(w.loss_spans) for w in windows) == 10
    assert [w.n_context for w in windows] == [0] + [2] * (len(windows) - 1)
    assert all(len(w.formatted.split()) <= 600 for w in windows)


def test_repeated_rows_null_keys_and_empty_table(spark):
    rows = [(None, None, "assistant", "a"), (None, None, "assistant", "a"), (3, 1, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {w.conv_id: w for w in chat_windows.read_turns(chat_windows.format_windows(table)).collect()}
    assert found[None].learned == ["a", "a"] and found[3].n_turns == 1
    assert chat_windows.format_windows(table.limit(0)).count() == 0
