"""Chat conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break. Each written
turn is parsed again; where that does not give back the turn, its control strings are escaped: every ``<|`` gets a
backslash in the middle, and one that already has backslashes gets one more, so escaping can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def parse(formatted: Column) -> Column:
    """Turns ``array<struct<role, text>>`` of formatted text.

    A role or text with a control string inside (anything that opens with ``<|``) is refused and comes back null.
    """
    pieces = F.split(formatted, r"\Q" + END[:-1] + r"\E\n")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(head) + 2, F.length(piece))
        role = F.when(head.startswith(START), F.substring(head, F.lit(len(START) + 1), F.length(head)))
        plain = lambda part: F.when(~part.contains("<|"), unescape(part))
        return F.struct(plain(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), plain(body).alias("text"))

    ended = F.when(formatted.endswith(END), F.size(pieces) - 1).otherwise(F.size(pieces))
    return F.transform(F.slice(pieces, 1, ended), turn)


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation in ``conv_id, turn, role, text`` rows.

    Rows are ordered by turn (nulls first), ties by role and text; repeated rows are repeated turns. A null role or
    text is empty. ``loss_spans`` lists start (from 0) and length, in characters of ``formatted``, of the text of each
    assistant turn: the part a model is trained to produce. :func:`parse` gives the source turns back. Other columns
    are ignored; an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _write(F.col("role"), F.col("text"))
    same = parse(plain).eqNullSafe(F.array(F.struct("role", "text")))
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))
    rows = rows.select(
        "conv_id", "turn", "role", "text", F.when(same, F.col("role")).otherwise(safe_role).alias("head"),
        F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("body"))
    rows = rows.withColumn("written", _write(F.col("head"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.select(
        "conv_id", "written", F.row_number().over(order).alias("place"), F.when(F.col("role") == ASSISTANT, F.struct(
            (end - len(END) - F.length("body")).cast("int").alias("start"), F.length("body").alias("length"))).alias("loss"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "written", "loss")))
    return placed.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss_spans"))


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The source text under each span of the loss mask."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
