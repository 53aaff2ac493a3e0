"""Turn conversations into training examples, one for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
TRAINABLE_ROLE = "assistant"


def escape_control(text: Column) -> Column:
    r"""The text with control strings broken by a backslash (``<\/s>``) and backslashes doubled."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(?=/?s>)|\[(?=/?INST\])", r"$0\\")


def unescape_control(text: Column) -> Column:
    """The inverse of ``escape_control``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: all earlier turns as context, then that reply.

    A turn is written ``<s>[INST]role[/INST]text</s>``.  Only the reply's text
    is trainable.  A conversation that doesn't end with an assistant turn gets
    one more example without a trainable part, so that every turn is in the
    output.

    Turns are ordered by number, then role and text; null numbers come first,
    null roles and texts count as empty, and repeated rows stay repeated turns.
    Each example holds its whole context, so a conversation's output grows with
    the square of its number of turns.  Other columns are ignored.

    Columns: ``conv_id``, ``example`` (from 1), ``formatted``, ``loss_start``
    and ``loss_chars`` (in code points, ``loss_start`` from 0).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN + ROLE), escape_control(t["role"]), F.lit(TEXT))
    parts = grouped.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == TRAINABLE_ROLE).alias("trainable"), head(t).alias("head"),
            escape_control(t["text"]).alias("body"))).alias("parts"))
    last = F.size("parts")
    targets = F.filter(F.sequence(F.lit(1), last),
                       lambda i: (i == last) | F.element_at(F.col("parts"), i)["trainable"])
    target = F.element_at("parts", F.col("at"))
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("at") - 1),
                                      lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (parts.select("conv_id", "parts", F.posexplode(targets).alias("place", "at"))
            .select("conv_id", (F.col("place") + 1).alias("example"), target.alias("target"),
                    F.concat(before, target["head"]).alias("context"))
            .select("conv_id", "example",
                    F.concat("context", "target.body", F.lit(END)).alias("formatted"),
                    F.length("context").alias("loss_start"),
                    F.when(F.col("target.trainable"), F.length("target.body")).otherwise(0).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold, to check them against the source.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars`` and ``loss_sha256`` (of all
    trainable text), ``formatted_chars``.
    """
    trained = unescape_control(F.expr("substring(formatted, loss_start + 1, loss_chars)"))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = F.filter(F.split("longest", END), lambda t: t != "")
    header = F.length(F.lit(TURN + ROLE))
    role = lambda t: F.substring_index(t.substr(header + 1, F.length(t)), TEXT, 1)
    body = lambda t: t.substr(F.instr(t, TEXT) + len(TEXT), F.length(t))
    return (grouped.select("conv_id", "formatted_chars", turns.alias("turns"),
                           F.array_join("trained.text", "").alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        unescape_control(role(t)), F.lit("\n"), unescape_control(body(t)), F.lit("\n"))), ""),
                        256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
