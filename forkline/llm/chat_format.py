"""Chat transcripts as training examples, one for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``###`` and ``</turn>`` of a text and after every backslash it has."""
    return F.regexp_replace(text, r"\\|#(?=##)|<(?=/turn>)", r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """Turn rows (``conv_id``, ``turn``, ``role``, ``text``) into training examples.

    A turn is written as ``### role: text</turn>`` and a line break, with control strings inside roles and texts
    escaped. Each assistant turn gives one row: ``text`` holds all turns up to and with it, and only the reply, the
    ``target_chars`` code points from the 1-based ``target_start``, is to be trained on. Turns after the last reply
    are kept in a last row without a target. ``example`` counts a conversation's rows from 0.

    Null roles and texts are empty; equal turn numbers are ordered by role and text, and repeated rows stay. A row
    without ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN_START), F.replace(role, F.lit(":"), F.lit(":\\")), F.lit(": "))
    piece = F.struct(
        "turn", "role", "text",
        head.alias("head"), text.alias("body"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("reply"),
    )
    alone = F.when(F.col("conv_id").isNull(), F.uuid())
    talks = turns.groupBy("conv_id", alone.alias("_alone")).agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    talks = talks.withColumn("parts", F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TURN_END))))
    last = F.size("turns") - 1
    ends = F.filter(F.transform("turns", lambda t, i: F.when(t.reply | (i == last), i)), lambda i: i.isNotNull())
    rows = talks.select("conv_id", "turns", "parts", F.posexplode(ends).alias("example", "at"))
    turn = F.get("turns", F.col("at"))
    before = F.array_join(F.slice("parts", 1, F.col("at")), "")
    return rows.select(
        "conv_id", "example",
        F.concat(before, F.get("parts", F.col("at"))).alias("text"),
        F.when(turn.reply, F.length(before) + F.length(turn["head"]) + 1).alias("target_start"),
        F.when(turn.reply, F.length(turn.body)).alias("target_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    parts = F.split(text, TURN_END)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def parse(part: Column) -> Column:
        colon = F.locate(": ", part)
        role = F.replace(F.substr(part, F.lit(len(TURN_START) + 1), colon - len(TURN_START) - 1), F.lit(":\\"), F.lit(":"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, colon + 2)).alias("text"))

    return F.transform(parts, parse)


def read_target(example: DataFrame) -> Column:
    """The reply an example trains on, as it was before escaping; null in a row without one."""
    return unescape(F.substr(example["text"], example["target_start"], example["target_chars"]))
