"""Conversations as training windows within a token budget, written with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.storage import stored

#: Rough tokens of a text: runs of word characters, and every other visible character.
TOKEN = r"\w+|[^\w\s]"
TURN_END = "</turn>\n"
_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


def escape(text: Column) -> Column:
    """The text without any character that template marks are made of."""
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """``(conv_id, window, formatted, loss_spans, n_tokens)``: each conversation cut into windows of whole turns.

    Prefix sums of the turns' tokens choose the windows: a window takes new turns while they fit into the budget
    beside the system turn and the history. Every window begins with the conversation's system turn, if its first
    turn is one, and repeats up to ``history`` tokens of the turns just before. A turn longer than the budget has a window of
    its own. A turn is written ``<turn:ROLE>TEXT</turn>`` and a line break, a repeated one with ``seen`` for ``turn``.
    ``loss_spans`` are the characters (from 0) to learn from: new assistant texts, each once.

    Turns follow ``turn``, then role and text; repeated rows are turns of their own. Null roles and texts are
    empty, turns without a number come first, and those without a conversation id form one conversation.
    """
    plain = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    ).withColumn("tokens", F.regexp_count("t.text", F.lit(TOKEN)) + F.lit(4))
    order = Window.partitionBy("conv_id").orderBy("t")
    placed = plain.withColumn("pos", F.row_number().over(order))
    system = (F.col("pos") == 1) & (F.col("t.role") == "system")
    placed = placed.withColumn("system", system).withColumn("own", F.when(system, 0).otherwise(F.col("tokens")).cast("long"))
    placed = placed.withColumn("upto", F.sum("own").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    # Where windows start, as numbers of tokens before them: one fold over the prefix sums of a conversation.
    kind = "struct<starts:array<bigint>,room:bigint>"
    first = F.struct(F.array(F.lit(0).cast("long")).alias("starts"), F.lit(0).cast("long").alias("room")).cast(kind)

    def step(state: Column, turn: Column) -> Column:
        begins = turn["upto"] - turn["own"]
        over = (turn["upto"] - F.element_at(state["starts"], -1) > state["room"]) & (begins > F.element_at(state["starts"], -1))
        return F.struct(
            F.when(over, F.array_append(state["starts"], begins)).otherwise(state["starts"]).alias("starts"), state["room"].alias("room")
        ).cast(kind)

    cuts = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "upto", "own"))).alias("sums"),
        F.greatest(F.lit(budget - history) - F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))), F.lit(0)), F.lit(1)).cast("long").alias("room"),
    ).select(
        F.col("conv_id").alias("cut_id"),
        F.aggregate("sums", F.struct(first["starts"].alias("starts"), F.col("room")).cast(kind), step)["starts"].alias("starts"),
    )
    cuts = stored(cuts.select("cut_id", F.posexplode("starts").alias("window", "start")), "chat-windows")
    same = F.col("conv_id").eqNullSafe(F.col("cut_id"))
    begins = F.col("upto") - F.col("own")
    starting = placed.join(cuts, same & (begins == F.col("start")) & ~F.col("system"), "left")
    home = F.when(F.col("system"), 0).otherwise(F.count("start").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    seen = stored(starting.withColumn("home", home).select("conv_id", "pos", "home", "t", "tokens", "system", begins.alias("begins")), "chat-turns")
    # A window repeats turns that begin up to ``history`` tokens before it, so it looks for them in two stretches of that length.
    stretch = max(1, history)
    looking = cuts.where("window > 0").withColumn("stretch", F.explode(F.expr(f"array(start div {stretch}, start div {stretch} - 1)")))
    near = (F.col("start") > F.col("begins")) & (F.col("start") - F.col("begins") <= history)
    found = seen.where("not system").withColumn("at_stretch", F.expr(f"begins div {stretch}")).join(looking, same & (F.col("at_stretch") == F.col("stretch")) & near)
    always = seen.where("system").join(cuts.where("window > 0"), same)
    columns = ["conv_id", "pos", "home", "t", "tokens", "window"]
    body = escape(F.col("t.text"))
    pieces = (
        seen.withColumn("window", F.col("home")).select(*columns).unionByName(found.select(*columns)).unionByName(always.select(*columns))
        .withColumn("new", F.col("window") == F.col("home"))
        .withColumn("head", F.concat(F.when(F.col("new"), "<turn:").otherwise("<seen:"), escape(F.col("t.role")), F.lit(">")))
        .withColumn("body", body)
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(inside), F.lit(0)) + F.length("head"))
    learnt = F.col("new") & (F.col("t.role") == "assistant")
    return pieces.groupBy("conv_id", "window").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("pos", "piece")))["piece"], "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(learnt, F.struct(F.col("at").alias("start"), F.length("body").alias("length"))))).alias("loss_spans"),
        F.sum("tokens").alias("n_tokens"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations as ``format_windows`` wrote them: ``turns`` (role and text) and ``loss_text``, from the output alone."""
    written = F.slice(F.split("formatted", TURN_END, -1), 1, F.greatest(F.size(F.split("formatted", TURN_END, -1)) - 1, F.lit(0)))
    new = F.filter(written, lambda x: x.startswith("<turn:"))
    turns = F.transform(
        new,
        lambda x: F.struct(
            unescape(F.substring_index(F.substr(x, F.lit(7)), ">", 1)).alias("role"),
            unescape(F.substr(x, F.instr(x, ">") + 1)).alias("text"),
        ),
    )
    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    parts = windows.select("conv_id", F.struct("window", turns.alias("turns"), F.array_join(learnt, "").alias("loss"), F.length("formatted").alias("chars")).alias("w"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return whole.select(
        "conv_id",
        F.flatten("w.turns").alias("turns"),
        F.array_join("w.loss", "").alias("loss_text"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation that proves what its training windows hold, read back from the windows."""
    back = read_back(format_windows(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
