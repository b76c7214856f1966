"""Conversations as training texts of a bounded size, with a mask of what to learn.

Turns go into consecutive windows. Prefix sums of turn tokens choose the spans, which never
split a turn. Every window repeats the conversation's system turn and a little of the history
before it. Only assistant texts that a window holds for the first time are under its loss mask,
so each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 384
HISTORY_TURNS = 2
#: System turns up to this size fit into the budget; longer ones are kept whole on top of it.
SYSTEM_TOKENS = 256

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Strings that chat templates treat as control marks. In a text, a backslash goes behind their
#: first character; those that have backslashes there already get one more.
_CONTROLS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROLS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROLS}", "$1$2$3")


def token_estimate(text: Column) -> Column:
    """Words and single signs; a tokenizer's count may be put in its place."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")) + F.lit(4)


def _marked(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END))


def _spans(turns: DataFrame, budget: int, history_tokens: int, history_turns: int) -> DataFrame:
    """Number each turn's window and attach the repeated turns to the first turn of a window."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    half = max(1, (budget - SYSTEM_TOKENS - history_tokens) // 2)
    marked = (
        turns.select("conv_id", "turn", F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
                     escape(F.coalesce("text", F.lit(""))).alias("text"))
        .withColumn("tokens", token_estimate(F.col("text")))
        .withColumn("is_long", (F.col("tokens") > half).cast("int"))
        .select(
            "*",
            F.row_number().over(in_order).alias("position"),
            F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
            F.coalesce(F.sum(F.length(_marked(F.col("role"), F.col("text")))).over(before), F.lit(0)).alias("chars_before"),
            F.coalesce(F.sum("is_long").over(before), F.lit(0)).alias("long_before"),
            F.first(F.struct("role", "text")).over(in_order).alias("opening"),
        )
        # Turns that start in the same half of a window's room fit into it together; a longer turn stands alone.
        .withColumn("span", F.struct(F.floor(F.col("tokens_before") / half), F.col("long_before") * 2 + F.col("is_long")))
    )
    recent = in_order.rowsBetween(-history_turns, -1)
    is_first = F.lag("span").over(in_order).isNull() | (F.lag("span").over(in_order) != F.col("span"))
    history = F.filter(
        F.collect_list(F.struct("position", "role", "text", "tokens_before")).over(recent),
        lambda t: (F.col("tokens_before") - t.tokens_before <= history_tokens)
        & ((t.position > 1) | (F.col("opening.role") != "system")))
    system = F.when((F.col("opening.role") == "system") & (F.col("position") > 1), F.array("opening"))
    context = F.concat(F.coalesce(system, F.array().cast("array<struct<role:string,text:string>>")),
                       F.transform(history, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))
    return marked.withColumn("is_first", is_first).withColumn("context", F.when(F.col("is_first"), context)).withColumn(
        "window", F.sum(F.col("is_first").cast("int")).over(in_order))


def format_windows(conversations: DataFrame, budget: int = BUDGET_TOKENS, history_tokens: int = HISTORY_TOKENS,
                   history_turns: int = HISTORY_TURNS) -> DataFrame:
    """One row per window: ``conv_id, window, formatted, n_context, n_turns, loss_spans``.

    ``n_context`` turns at the start are repeated from earlier windows, ``n_turns`` follow them.
    ``loss_spans`` holds the start (from 0) and length of each text to learn, in code points of
    ``formatted``. Turns are ordered by number, then role and text; repeated rows are turns of
    their own. A null role or text counts as empty, null ``conv_id`` is one conversation, and
    other input columns are dropped. A window keeps to ``budget`` tokens unless a single turn
    exceeds it.
    """
    grouped = (
        _spans(conversations, budget, history_tokens, history_turns)
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(F.struct("position", "role", "text", "chars_before"))).alias("turns"),
             F.first("context", ignorenulls=True).alias("context"))
        .withColumn("repeated", F.array_join(F.transform("context", lambda t: _marked(t.role, t.text)), ""))
    )
    shift = F.length("repeated") - F.col("turns")[0].chars_before + len(TURN_START) + 1
    learned = F.filter("turns", lambda t: t.role == "assistant")
    return grouped.select(
        "conv_id", "window",
        F.concat("repeated", F.array_join(F.transform("turns", lambda t: _marked(t.role, t.text)), "")).alias("formatted"),
        F.size("context").alias("n_context"), F.size("turns").alias("n_turns"),
        F.transform(learned, lambda t: F.struct(
            (shift + t.chars_before + F.length(t.role)).cast("int").alias("start"),
            F.length(t.text).alias("length"))).alias("loss_spans"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Add what ``format_windows`` wrote, parsed from ``formatted``: the new ``turns`` and the ``learned`` texts."""
    pieces = F.slice(F.split("formatted", r"<\|im_end\|>\n"), F.col("n_context") + 1, F.col("n_turns"))
    turns = F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s.start + 1, s.length)))
    return windows.withColumns({"turns": turns, "learned": learned})
