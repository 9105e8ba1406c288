"""Conversations formatted into training windows of a limited token budget.

Prefix sums of the turns' tokens place every turn in a window of whole turns.
Each window starts with the conversation's system turn and repeats a limited
part of what came before it. Only assistant turns that are new in a window are
training targets, so each is learned once.

The template writes a turn as ``<turn>role<text>text<end>``. Inside roles and
texts ``&`` and ``<`` become ``&amp;`` and ``&lt;``, so no text can form a mark
and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "<end>"
TARGET, SYSTEM = "assistant", "system"
#: Tokens counted for a turn's marks.
MARKS = 3


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def token_estimate(text: Column) -> Column:
    """An upper estimate of a text's tokens in byte-level vocabularies.

    Latin letters without accents count in pieces of four and digits in pieces of
    three; every other visible character counts by its bytes, as a vocabulary
    that lacks it would need.
    """
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|[!-/:-@\[-`{-~]"))
    other = F.regexp_replace(text, r"[\x00-\x7F]+", "")
    return (pieces + F.octet_length(other)).cast("long")


def chat_windows(
    conversations: DataFrame, budget: int = 2048, history: int = 256, conv_col: str = "conv_id",
    turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokens_col: str | None = None,
) -> DataFrame:
    """One row per training window of every conversation.

    Columns: the conversation column, window (from 0), formatted, new_from (the
    characters before the window's own turns), targets (start and length, in
    characters of ``formatted``, of each text under the loss mask), n_turns (its
    own turns) and n_tokens (of the whole window). Tokens are those that
    ``tokens_col`` names for every text, or else estimated.

    Turns are ordered by number, then role and text; NULL comes first, and
    repeated rows are turns of their own. NULL roles and texts count as empty. A
    window keeps to ``budget`` unless the system turn or a single turn is too
    long for it: turns are never cut, and a turn over half the room left gets a
    window of its own. Conversations with a NULL id are formatted as one. Other
    columns are ignored, and an empty table gives an empty result.
    """
    empty, zero = F.lit(""), F.lit(0).cast("long")
    role, text = escaped(F.coalesce(F.col(role_col), empty)), escaped(F.coalesce(F.col(text_col), empty))
    ordered = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_system = F.col("role") == SYSTEM
    turns = (
        conversations.select(
            F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
            (token_estimate(text) if tokens_col is None else F.coalesce(F.col(tokens_col).cast("long"), zero)).alias("tokens"),
        )
        .withColumn("part", F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END)))
        .withColumn("tokens", F.col("tokens") + MARKS)
        .withColumn("number", F.row_number().over(ordered))
        .withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), zero))
        .withColumn("chars_before", F.coalesce(F.sum(F.length("part")).over(before), zero))
        .withColumn("system", F.first(F.when(is_system, F.struct("number", "part", "tokens")), ignorenulls=True).over(every))
    )
    # Turns that start in the same half of the room left for new turns share a window.
    room = budget - history - F.coalesce("system.tokens", zero)
    half = F.greatest(F.lit(1), (room / 2).cast("long"))
    recent = Window.partitionBy("conv").orderBy("tokens_before").rangeBetween(-history, -1)
    said = F.when(~is_system, F.struct("number", "part", "tokens"))
    placed = turns.withColumn("place", F.struct(F.floor(F.col("tokens_before") / half).alias("half"), (F.col("tokens") > half).alias("long")))
    own = F.struct(
        "number", "part", "tokens", "chars_before", (F.col("role") == TARGET).alias("target"),
        F.length(F.concat(F.lit(TURN), "role", F.lit(TEXT))).alias("head"), F.length("text").alias("chars"),
    )
    windows = (
        placed.withColumn("recent", F.collect_list(said).over(recent))
        .groupBy("conv", "place")
        .agg(
            F.array_sort(F.collect_list(own)).alias("own"),
            F.min_by(F.struct("number", "chars_before", "recent", "system"), "number").alias("first"),
        )
        .withColumn("system", F.when(F.col("first.system.number") < F.col("first.number"), F.col("first.system")))
        .withColumn("repeated", F.array_sort("first.recent"))
        .withColumn("lead", F.concat(F.coalesce("system.part", empty), F.array_join("repeated.part", "")))
    )
    targets = F.transform(
        F.filter("own", lambda t: t["target"]),
        lambda t: F.struct(
            (F.length("lead") + t["chars_before"] - F.col("first.chars_before") + t["head"]).alias("start"), t["chars"].alias("length")
        ),
    )
    tokens = F.aggregate(F.concat("own.tokens", "repeated.tokens"), F.coalesce("system.tokens", zero), lambda s, t: s + t)
    return windows.select(
        F.col("conv").alias(conv_col),
        (F.row_number().over(Window.partitionBy("conv").orderBy("first.number")) - 1).alias("window"),
        F.concat("lead", F.array_join("own.part", "")).alias("formatted"),
        F.length("lead").alias("new_from"),
        targets.alias("targets"),
        F.size("own").alias("n_turns"),
        tokens.alias("n_tokens"),
    )


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What can be read back from the formatted windows, one row per conversation.

    Columns: the conversation column, n_turns, turns_sha256 (of role, line
    break, text, line break per turn), loss_chars and loss_sha256 (of all text
    under the loss mask, in order) and formatted_chars.
    """
    new = F.substring("formatted", F.col("new_from") + 1, F.length("formatted"))
    learned = F.array_join(F.transform("targets", lambda t: F.substring("formatted", t["start"] + 1, t["length"])), "")
    whole = windows.groupBy(conv_col).agg(
        F.array_sort(F.collect_list(F.struct("window", new.alias("new"), learned.alias("learned")))).alias("windows"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    ).select(conv_col, "formatted_chars", F.array_join("windows.new", "").alias("turns"), F.array_join("windows.learned", "").alias("loss"))
    plain = F.col("turns")
    for mark, text in ((TURN, ""), (TEXT, "\n"), (END, "\n")):
        plain = F.replace(plain, F.lit(mark), F.lit(text))
    loss = unescaped(F.col("loss"))
    return whole.select(
        conv_col,
        F.regexp_count("turns", F.lit(TURN)).cast("long").alias("n_turns"),
        F.sha2(unescaped(plain), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
