"""Find documents whose texts are equal up to white space, by sorting the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropbook.session import store_keyed, store_rows
from cropbook.sources.tables import read_table

PREFIX_CHARS = 32
SPREAD = 256


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row, saying which row of its group of equal texts stays.

    Sampled splitters range-partition the rows by their normalised text, an
    external sort puts equal texts side by side, and the window compares whole
    neighbouring texts.  Splitters hold only a short prefix and a digest, so
    sampling stays small however long the texts are.

    A text that many rows share is dealt out over up to ``SPREAD`` slices by
    row id; each slice finds its own smallest id and size, and a second, small
    aggregation over one row per slice joins the slices.

    Null and empty texts are equal to each other.  Of rows that repeat both id
    and text one stays.  An empty table gives an empty result.  Other columns
    are ignored.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    text = normalized_text(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text",
        F.substring("text", 1, PREFIX_CHARS).alias("prefix"),
        F.sha2("text", 256).alias("digest"),
        F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("slice"))
    keys = ["prefix", "digest", "slice"]
    equal = Window.partitionBy(*keys, "text").orderBy("id")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sliced = store_rows(
        rows.repartitionByRange(*keys).select(
            "id", "digest", F.row_number().over(equal).alias("place"), F.count("*").over(whole).alias("size")),
        "equal-texts")
    groups = (sliced.where("place = 1").groupBy("digest")
              .agg(F.min("id").alias("keep_id"), F.sum("size").alias("group_size")))
    return sliced.join(groups, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies of equal texts; all columns stay as they are.

    Of each text exactly one row stays, also where ids are repeated or null: the
    one with the smallest id, and one without an id only if no other has the text.
    """
    rows = store_keyed(docs, "documents")
    doc_id = F.col("document")[id_column]
    order = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row").alias("order")
    found = find_exact_copies(rows.select(order, F.col("document")[text_column].alias("text")), "order", "text")
    kept = found.where("kept").select("order.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the ``documents`` table, with the row of each group that stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
