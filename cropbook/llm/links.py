"""Join links between rows into groups, and compare all rows of a group in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropbook.session import store_rows


def local_groups(size: int, links: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """The smallest row number of each row's group, for ``(row, rows it links with)`` within one task."""
    parent = np.arange(size)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for row, others in links:
        if len(others):
            roots = {root(i) for i in (row, *np.unique(parent[others]).tolist())}
            parent[others] = parent[list(roots)] = parent[row] = min(roots)
    return np.array([root(i) for i in range(size)], "i8")


def star_links(ids: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """One link from each row to the first row of its group."""
    linked = np.flatnonzero((groups != np.arange(len(groups))) & (ids != ids[groups]))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[groups[linked]])], ["a", "b"])


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """``(id, component_id)`` for every id in the links ``(a, b)``: the smallest id it reaches.

    Large-star and small-star steps by turns point every id at smaller
    neighbours until each points at the smallest of its component.  The steps
    are joins and aggregations, so no component has to fit into a task, and the
    rows never outnumber the links.
    """
    pair = lambda u, v: F.struct(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
    edges = store_rows(links.where("a != b").select(pair("a", "b").alias("e")).select("e.*").distinct(), purpose)
    while not edges.join(edges.select(F.col("b").alias("root")), F.col("a") == F.col("root"), "left_semi").isEmpty() \
            or not edges.groupBy("a").count().where("count > 1").isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = store_rows(large.distinct(), purpose)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = store_rows(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), purpose)
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        roots.withColumn("component_id", F.col("id")))


def compare_in_blocks(rows: DataFrame, block_rows: int, compare: Callable[[pa.Table], pa.Table],
                      schema: str) -> DataFrame:
    """Call ``compare`` so that any two rows of a ``component_id`` meet exactly once.

    Large groups are dealt into blocks of about ``block_rows`` rows by id, and
    each pair of blocks is a task's group of its own.  ``compare`` gets rows
    with their ``block``, and ``x`` and ``y``, the two blocks that meet; where
    ``x`` and ``y`` differ, rows of the same block have met elsewhere.
    """
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    sizes = rows.groupBy("component_id").agg(F.count("*").alias("members")).where("members > 1")
    dealt = (rows.join(sizes, "component_id")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("members")
             .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("other"))
    return dealt.groupBy("component_id", "x", "y").applyInArrow(compare, schema)
