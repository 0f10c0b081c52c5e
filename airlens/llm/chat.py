"""Format conversations for training in windows of a token budget.

A turn is written as ``<turn ROLE>``, a line break, its text and ``</turn>``.
Backslashes and the control strings are escaped inside texts and roles, so a
text can neither end its turn nor start another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.text import SPACED_WORD, source_key

BUDGET = 1_024
HISTORY = 128
# Turn numbers ranked in one window; longer conversations take more windows.
CHUNK_TURNS = 512

# What a text may not contain, and how it is written instead; the backslash comes first.
ESCAPES = {"\\": "\\b", "<turn ": "\\s", "</turn>": "\\e", ">\n": "\\g"}
END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's number and the tokens before it, summed chunk by chunk."""
    place = ["turn", "role", "text"]
    within = Window.partitionBy("key", "chunk").orderBy(*place)
    so_far = F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
    chunks = turns.groupBy("key", "chunk").agg(F.sum("tokens").alias("t"), F.count("*").alias("n"))
    earlier = Window.partitionBy("key").orderBy("chunk")
    chunks = chunks.select("key", "chunk", (F.sum("t").over(earlier) - F.col("t")).alias("t"),
                           (F.sum("n").over(earlier) - F.col("n")).alias("n"))
    ranked = turns.withColumns({"start": so_far - F.col("tokens"), "number": F.row_number().over(within) - 1})
    return ranked.join(chunks, ["key", "chunk"]).withColumns({
        "start": F.col("start") + F.col("t"), "number": F.col("number") + F.col("n")}).drop("t", "n", "chunk")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, formatted, loss, n_repeated) with every turn new in exactly one window.

    Prefix sums of turn tokens (words plus one) place a turn in the window in
    which it starts; windows break between turns only, so one may run over
    ``budget`` by its last turn.  A window begins with the conversation's system
    turn and the last turns before it that fit ``history`` tokens.  ``loss``
    lists the character ranges to learn from: the texts of new assistant
    turns; repeated ones are masked.

    Null texts and roles are empty.  Turns without a number come first; equal
    numbers are ordered by role and text, and repeated rows stay.  Rows without
    a conversation id form one conversation.  Other columns are ignored.
    """
    turns = conversations.select(
        source_key(F.col("conv_id")).alias("key"), "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumns({
        "tokens": F.regexp_count("text", F.lit(SPACED_WORD)).cast("long") + 1,
        "chunk": F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-2**60))})
    turns = _number_turns(turns).withColumn("window", F.floor(F.col("start") / budget))
    ends = F.max(F.col("start") + F.col("tokens")).over(Window.partitionBy("key", "window"))
    turns = turns.withColumn("end", ends)
    system = (F.col("number") == 0) & (F.col("role") == "system")
    following = F.floor(F.col("end") / budget)  # the window of the next turn, if there is one
    again = F.when(~system & (F.col("end") - F.col("start") <= history) & (following > F.col("window")), following)
    new = F.struct("window", F.lit(False).alias("repeated"))
    placed = turns.withColumn("at", F.explode(F.when(again.isNull(), F.array(new)).otherwise(
        F.array(new, F.struct(again.alias("window"), F.lit(True).alias("repeated"))))))
    windows = placed.groupBy("key", F.col("at.window").alias("window")).agg(
        F.first("conv_id").alias("conv_id"),
        F.array_sort(F.collect_list(F.struct("number", "role", "text", "at.repeated"))).alias("turns"),
    ).where(F.exists("turns", lambda t: ~t["repeated"]))
    heads = turns.where(system).select("key", F.struct(
        "number", "role", "text", F.lit(True).alias("repeated")).alias("head"))
    windows = windows.join(heads, "key", "left").withColumn("turns", F.when(
        F.col("head").isNotNull() & (F.col("turns")[0]["number"] > 0),
        F.concat(F.array("head"), "turns")).otherwise(F.col("turns")))

    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">\n")).alias("head"), escape(t["text"]).alias("body"),
        (~t["repeated"] & (t["role"] == "assistant")).alias("learn")))
    none = F.array().cast("array<struct<start: int, length: int>>")
    loss = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), none.alias("ranges")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learn"], F.concat(acc["ranges"], F.array(F.struct(
                (acc["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
            ).otherwise(acc["ranges"]).alias("ranges")),
        lambda acc: acc["ranges"])
    return windows.withColumn("pieces", pieces).select(
        "conv_id", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        loss.alias("loss"), F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, window, turns, learned, formatted_chars) parsed back from formatted windows.

    ``turns`` holds role and text of the new turns, ``learned`` the texts under the loss ranges.
    """
    new = F.filter(F.split("formatted", END), lambda t, i: (i >= F.col("n_repeated")) & (t != ""))
    turns = F.transform(new, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len("<turn ") + 1)), ">\n", 1)).alias("role"),
        unescape(F.substr(t, F.position(F.lit(">\n"), t) + 2)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"),
                          F.length("formatted").alias("formatted_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation the count and SHA-256 of its turns and of its learned text, read back from the windows."""
    read = read_windows(windows).select(
        "conv_id", "formatted_chars", F.struct(
            "window", F.size("turns").alias("n"),
            F.array_join(F.transform("turns", lambda t: F.concat(
                t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("learned", "").alias("learned")).alias("part"))
    parts = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("formatted_chars").alias("formatted_chars"))
    learned = F.array_join(F.transform("parts", lambda p: p["learned"]), "")
    return parts.select(
        "conv_id",
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", lambda p: p["turns"]), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
