"""Mix a corpus's sources to target sizes by choosing how often each document is taken."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropbook.session import store_rows
from cropbook.sources.tables import read_table

#: Shares of the sources in the order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Newton steps end when each source's expected size is this near its target.
TOLERANCE = 1e-6
MOST_STEPS = 60
SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def number_sources(sources: DataFrame) -> DataFrame:
    """Number the rows from 0 as ``position`` by ``source``, in code point order with null last.

    A sort over all tasks gives each row its place within its task, and the tasks' sizes do the rest.
    """
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND(2 ** 33 - 1)
    rows = store_rows(sources.orderBy(F.col("source").asc_nulls_last())
                      .withColumn("row", F.monotonically_increasing_id()), "ordered-sources").withColumn("part", part)
    before = rows.groupBy("part").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
    return rows.join(before, "part").withColumn("position", F.col("before") + place).drop(
        "row", "part", "count", "before")


def capped_targets(sources: DataFrame, most_copies: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``target``: a share of all sizes by ``weight``, at most ``most_copies`` times its own.

    What exceeds a cap is shared again by weight, so all sources under their caps end
    at one level: ``target = level * weight``.  The level rises until no further source meets its cap.
    """
    cap, level = F.col("source_size") * float(most_copies), 0.0
    while True:
        capped = cap <= F.lit(level) * F.col("weight")
        total, held, weights = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        reached = (total - (held or 0.0)) / weights if weights else level
        if reached <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = reached


def tilted_rate(tilt: Column, size: Column, most_copies: float = MOST_COPIES) -> Column:
    """How often a document of this size is taken on average."""
    return F.least(F.lit(float(most_copies)), F.exp(tilt * size))


def balance_sources(sizes: DataFrame, sources: DataFrame, most_copies: float = MOST_COPIES) -> DataFrame:
    """Find each source's ``tilt``, with which its documents' expected sizes add up to its ``target``.

    Of all rates that meet the target, those of least relative entropy to taking every
    document once are ``exp(tilt * size)``, cut at ``most_copies``.  The tilt minimises a convex
    function whose slope is the expected size less the target.  Each Newton step is one
    aggregation over ``sizes`` (``position``, ``size`` and the number of ``docs``), for all
    sources at once.  A step that leaves the interval known to hold the tilt is replaced by its middle.
    """
    # With these two tilts, the shortest document's rate is most_copies or the source's average rate.
    shortest = sizes.where("size > 0").groupBy("position").agg(F.min("size").alias("shortest"))
    empty, average = F.col("source_size") == 0, F.col("target") / F.col("source_size")
    full = F.when(empty, True).otherwise(average >= float(most_copies) * (1 - TOLERANCE))
    high = F.when(empty, 0.0).otherwise(F.log(F.lit(float(most_copies))) / F.col("shortest"))
    low = F.when(empty, 0.0).otherwise(F.least(F.lit(0.0), F.log(average) / F.col("shortest")))
    state = store_rows(sources.select("position", "source_size", "target").join(shortest, "position", "left").select(
        "position", "target", low.alias("low"), high.alias("high"), F.when(full, high).otherwise(0.0).alias("tilt"),
        full.alias("done")), "tilts")

    tilt, target, taken = F.col("tilt"), F.col("target"), F.col("taken")
    rate = tilted_rate(tilt, F.col("size"), most_copies)
    expected = F.col("docs") * F.col("size") * rate
    for _ in range(MOST_STEPS):
        moving = state.where("not done")
        if moving.isEmpty():
            break
        sums = sizes.where("size > 0").join(moving, "position").groupBy("position").agg(
            F.sum(expected).alias("taken"), F.sum(F.when(rate < most_copies, expected * F.col("size"))).alias("slope"))
        low = F.when(taken < target, tilt).otherwise(F.col("low"))
        high = F.when(taken < target, F.col("high")).otherwise(tilt)
        # Newton's method on the logarithm of the expected size, which is nearly straight.
        step = tilt - F.log(taken / target) * taken / F.col("slope")
        inside = (step > F.col("next_low")) & (step < F.col("next_high"))
        moved = moving.join(sums, "position").withColumns({"next_low": low, "next_high": high}).select(
            "position", "target", F.col("next_low").alias("low"), F.col("next_high").alias("high"),
            F.when(F.abs(taken - target) <= TOLERANCE * target, tilt)
            .when(inside, step).otherwise((F.col("next_low") + F.col("next_high")) / 2).alias("tilt"),
            (F.abs(taken - target) <= TOLERANCE * target).alias("done"))
        state = store_rows(state.where("done").unionByName(moved), "tilts")
    return state


def round_source(cells: pa.Table) -> pa.Table:
    """Of one source, how many documents of each size are taken once more than their rate's whole part.

    From long documents to short ones, what is missing or too much is carried on in words, so
    the source's total ends within a short document's size of the expected one.
    """
    cells = cells.sort_by([("size", "descending")])
    carried, more = 0.0, []
    for size, docs, part in zip(*(cells[c].to_pylist() for c in ("size", "docs", "part"))):
        carried += size * docs * part
        more.append(min(docs, max(0, round(carried / size))) if size else 0)
        carried -= size * more[-1]
    return cells.select(["position", "size", "whole"]).append_column("more", pa.array(more, pa.int64()))


def round_rates(docs: DataFrame, sizes: DataFrame, tilts: DataFrame, most_copies: float = MOST_COPIES) -> DataFrame:
    """Turn the documents' rates into whole ``copies``, so that each source's total meets its target.

    Which of the documents of one size are taken once more follows from a hash of their ids.
    They are ranked in slices, so a size that very many documents have isn't sorted by one task.
    A source's different sizes go through one task; a corpus of w words has under ``sqrt(2 * w)`` of them.
    """
    rate = tilted_rate(F.col("tilt"), F.col("size"), most_copies)
    cells = sizes.join(tilts, "position").select(
        "position", "size", "docs", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    cells = cells.groupBy("position").applyInArrow(round_source, "position long, size long, whole long, more long")
    earlier = F.sum("docs").over(Window.partitionBy("position", "size").orderBy("slice")) - F.col("docs")
    slices = docs.groupBy("position", "size", "slice").agg(F.count("*").alias("docs")).withColumn("earlier", earlier)
    slices = slices.drop("docs").join(cells, ["position", "size"])
    place = F.row_number().over(Window.partitionBy("position", "size", "slice").orderBy("hash", "id"))
    again = (F.col("earlier") + F.col("place") <= F.col("more")).cast("long")
    return docs.withColumn("place", place).join(slices, ["position", "size", "slice"]).withColumn(
        "copies", F.col("whole") + again)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Choose how often to take each document, so that the sources' sizes come near their targets.

    Sizes count words.  All sources together keep the corpus's size and share it by ``weights``, which
    they get in turn, in the order of their names (null last).  No document is taken more
    than ``most_copies`` times; a source too small for its share leaves the rest to the others.
    Entropy balancing gives each document a rate (``balance_sources``), and the rates are rounded
    to whole copies (``round_rates``).  The result depends on ids and texts alone, so reruns agree.

    One row per input row: the id, ``size``, ``source_size``, ``target`` (of its source),
    ``copies`` and ``taken`` (``copies * size``).  Null, empty and blank texts have size 0 and are taken
    once.  Repeated rows count each on their own.  An empty table gives an empty result.  Other
    columns are ignored.
    """
    words = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("long")
    rows = store_rows(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                                  words.alias("size")), "sizes")
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sources = number_sources(counts.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size")))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights)).cast("int") + 1)
    sources = store_rows(capped_targets(sources.withColumn("weight", turn), most_copies), "targets")

    named = sources.select(F.col("source").alias("name"), "position")
    numbered = lambda df: df.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    sizes = store_rows(numbered(counts), "size-counts")
    sliced = numbered(rows).withColumn("hash", F.xxhash64("id")).withColumn("slice", F.pmod("hash", F.lit(SLICES)))
    copies = round_rates(sliced, sizes, balance_sources(sizes, sources, most_copies), most_copies)
    return copies.join(sources, "position").select(
        F.col("id").alias(id_column), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each text of the ``documents`` table."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
