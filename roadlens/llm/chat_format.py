"""Chat training examples from multi-party conversations, with built-in
functions only.

A conversation is rendered once for every participant. In each rendering that
speaker is the assistant and everyone else is a named user, so a model learns
every part from one dialogue. The loss mask marks what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import table

START, END = "<|im_start|>", "<|im_end|>"


def _safe(text: Column) -> Column:
    """Text in which no control marker of the template can be read."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system: str = "system",
    window: int = 256,
) -> DataFrame:
    """One row per conversation and participant: the conversation's id,
    ``participant``, ``n_turns``, ``rendered``, the whole dialogue in the chat
    template, and ``trained``, the spans of ``rendered`` under the loss as
    ``(start, end)`` in code points.

    The participant's turns are headed ``assistant`` and their content and
    end marker are trained on. Turns of others are headed ``user name=...``.
    Turns of ``system`` stay system turns; it is no participant, so a
    conversation of system turns alone gives no row.

    Turns are ordered by number, then speaker, then text, nulls first. Equal
    rows of a conversation are one turn. A null text is an empty turn, a null
    speaker is called ``unknown``, and a row without a conversation id is a
    conversation of its own. Every ``window`` consecutive turn numbers are sorted and
    rendered by themselves and then joined, so a long conversation is spread
    over tasks until only its finished texts are left to put together.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
        _safe(F.col(text_col)).alias("text"),
    )
    said = turns.select(F.col(conversation_col).alias("conversation"), turn.alias("said"))
    known = said.where(F.col("conversation").isNotNull())
    dialogues = known.groupBy("conversation", F.floor(F.col("said.turn") / window).alias("part")).agg(
        F.sort_array(F.collect_set("said")).alias("dialogue")
    )
    speakers = known.where(F.col("said.speaker") != system).groupBy("conversation").agg(
        F.collect_set("said.speaker").alias("participants")
    )
    rotated = dialogues.join(speakers, "conversation").select(
        "conversation", "part", "dialogue", F.explode("participants").alias("participant")
    )
    alone = said.where(F.col("conversation").isNull() & (F.col("said.speaker") != system)).select(
        "conversation", F.lit(None).cast("bigint").alias("part"), F.array("said").alias("dialogue"), F.col("said.speaker").alias("participant")
    )

    def segment(said: Column) -> Column:
        own = said["speaker"] == F.col("participant")
        name = F.regexp_replace(_safe(said["speaker"]), r"[\r\n]", " ")
        head = F.when(own, "assistant").when(said["speaker"] == system, "system").otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
            F.concat(said["text"], F.lit(END)).alias("body"),
            own.alias("own"),
        )

    def place(state: Column, part: Column) -> Column:
        start = state["length"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("length"),
            F.when(part["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    def after(state: Column, part: Column) -> Column:
        """The spans so far and the part's, moved behind the text so far."""
        moved = F.transform(part["placed"]["spans"], lambda span: F.struct(
            (span["start"] + state["length"]).alias("start"), (span["end"] + state["length"]).alias("end")))
        return F.struct(
            (state["length"] + part["placed"]["length"]).alias("length"), F.concat(state["spans"], moved).alias("spans")
        )

    def rendered(views: DataFrame) -> DataFrame:
        return views.withColumn("segments", F.transform("dialogue", segment)).select(
            "conversation",
            "participant",
            F.struct(
                "part",
                F.size("dialogue").alias("n_turns"),
                F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"], F.lit("\n"))), "").alias("text"),
                F.aggregate("segments", nothing, place).alias("placed"),
            ).alias("rendering"),
        )

    joined = rendered(rotated).groupBy("conversation", "participant").agg(F.sort_array(F.collect_list("rendering")).alias("parts"))
    whole = joined.unionByName(rendered(alone).select("conversation", "participant", F.array("rendering").alias("parts")))
    return whole.select(
        F.col("conversation").alias(conversation_col),
        "participant",
        F.aggregate("parts", F.lit(0), lambda n, part: n + part["n_turns"]).alias("n_turns"),
        F.array_join("parts.text", "").alias("rendered"),
        F.aggregate("parts", nothing, after, lambda state: state["spans"]).alias("trained"),
    )


def chat_format_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every participant's view of every stored conversation."""
    return perspectives(table(spark, folder, "conversations"))
