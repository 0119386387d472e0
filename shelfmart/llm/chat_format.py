"""Conversations as training texts in a template that can be read back.

A turn is its role, its text and an end, each marked by a control string:

    ### Assistant: Good morning
    </turn>

A control string counts unless a backslash stands before it. Every turn is written, read
again and compared; one that doesn't come back as it was gets a backslash before each of
its control strings, which reading takes away. The whole conversation is then read once
more and has to equal its source. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Plain roles are capitalised; any other role is URL-encoded after an equals sign.
HEADER = r"### (?:[A-Z][a-z]*|=[A-Za-z0-9.*_+%-]*): "
END = "</turn>\n"
CONTROL = f"{HEADER}|</turn>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A backslash before each control string, whatever stands there already."""
    return F.regexp_replace(text, f"({CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def write_turn(role: Column, content: Column) -> Column:
    name = F.when(role.rlike(r"^[a-z]+\z"), F.initcap(role)).otherwise(F.concat(F.lit("="), F.url_encode(role)))
    return F.concat(F.lit("### "), name, F.lit(": "), content, F.lit("\n" + END))


def _segments(text: Column) -> Column:
    """What stands before each end of a turn."""
    parts = F.split(text, rf"(?<!\\){END}")
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(text: Column) -> Column:
    """role and text of every turn, in order."""
    def turn(part: Column) -> Column:
        name = F.regexp_extract(part, "^### ([^:]*): ", 1)
        role = F.when(F.startswith(name, F.lit("=")), F.url_decode(F.substr(name, F.lit(2)))).otherwise(F.lower(name))
        content = F.substr(part, F.length(name) + 7, F.length(part) - F.length(name) - 7)
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    starts = F.transform(_segments(text), lambda s: F.split(s, rf"(?<!\\)(?={HEADER})"))
    return F.transform(F.flatten(starts), turn)


def format_conversations(rows: DataFrame, learned: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, text and spans of every conversation.

    ``rows`` has conv_id, turn, role and text; turns are ordered by turn, then role and text,
    and repeated rows are turns of their own. A null role or text counts as an empty one, and
    rows without a conv_id form one conversation. ``spans`` has for each turn where its content
    lies in the text (start, end; code points, end exclusive) and whether a model learns it,
    which is so for the role ``learned``. A conversation is one row, so it must fit in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.struct("role", "text")
    same = read_turns(write_turn(F.col("role"), F.col("text"))) == F.array(source)
    turns = turns.withColumn("content", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    turns = turns.withColumn("written", write_turn(F.col("role"), F.col("content")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("written").cast("long")).over(before) - len("\n" + END)
    placed = turns.withColumn("end", end).select("conv_id", F.struct(
        (F.col("end") - F.length("content")).alias("start"), "end", (F.col("role") == learned).alias("learned"),
        source.alias("source"), "written").alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.array_join("turns.written", "").alias("text"), "turns")
    exact = read_turns(F.col("text")) == F.col("turns.source")
    return whole.select(
        "conv_id", F.when(exact, F.col("text")).otherwise(F.raise_error(F.lit("a conversation can't be read back"))).alias("text"),
        F.transform("turns", lambda t: F.struct(t["start"], t["end"], t["learned"])).alias("spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role, text), learned (all text under the loss mask, as it was before
    escaping) and n_chars of formatted conversations."""
    def content(segment: Column, i: Column) -> Column:
        # The segment's own place gives the span's place in it, so no span is counted from the text's start.
        at = F.when(i == 0, F.lit(0)).otherwise(F.get("spans", i - 1)["end"] + len("\n" + END))
        span = F.get("spans", i)
        return F.when(span["learned"], unescape(F.substr(segment, (span["start"] - at + 1).cast("int"),
                                                         (span["end"] - span["start"]).cast("int")))).otherwise(F.lit(""))

    return formatted.select(
        "conv_id", read_turns(F.col("text")).alias("turns"),
        F.array_join(F.transform(_segments(F.col("text")), content), "").alias("learned"),
        F.length("text").cast("long").alias("n_chars"))
