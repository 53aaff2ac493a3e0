"""Find embeddings that point nearly the same way, by sorting them along random projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.llm.links import compare_in_blocks, connected_components, local_groups, star_links
from cropbook.operators.catalog import broadcast_if_small
from cropbook.session import store_rows
from cropbook.sources.tables import read_table

MIN_COSINE = 0.93
WINDOW = 64
RECALL = 0.995
BLOCK_ROWS = 512
#: Passes that are sorted together, which bounds the disk that sorting takes.
PASSES_AT_ONCE = 32


def passes_needed(vectors: int, min_cosine: float, window: int, recall: float) -> int:
    """Sorted passes after which a pair at the smallest cosine has met, if vectors are spread evenly.

    Two vectors share a random hyperplane's side with probability
    ``1 - angle / pi``; they come within the window when they share about as many
    leading hashes as it takes to tell ``vectors / window`` places apart.
    """
    same_side = 1 - acos(min_cosine) / pi
    meet = same_side ** max(1.0, log2(max(2, vectors) / window))
    return max(2, ceil(log(1 - recall) / log(1 - meet)))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), -1)
    flat /= np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _add_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the unit vectors of each label and size, for every batch."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            labels = rows["label"].dictionary_encode()
            of = labels.indices.to_numpy()
            sums = np.zeros((len(labels.dictionary), size))
            np.add.at(sums, of, unit_rows(rows["embedding"]))
            yield pa.RecordBatch.from_arrays(
                [labels.dictionary, pa.array(np.full(len(sums), size, "i4")), pa.array(np.bincount(of)),
                 pa.array(list(sums), pa.list_(pa.float64()))], ["label", "size", "n", "total"])


def _with_centres(usable: DataFrame, label: str) -> DataFrame:
    """The vectors with the mean unit vector of their label and size."""
    sums = usable.select("label", "size", "embedding").mapInArrow(
        _add_units, f"label {label}, size int, n long, total array<double>")
    means = (sums.select("label", "size", "n", F.posexplode("total").alias("at", "x"))
             .groupBy("label", "size", "at").agg((F.sum("x") / F.sum("n")).alias("x"))
             .groupBy("label", "size").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("c"))
             .select("label", "size", F.col("c.x").alias("centre")))
    return usable.join(broadcast_if_small(store_rows(means, "vector-centres")), ["label", "size"]).select(
        "id", "label", "embedding", "size", "centre")


def _sorted_passes(numbers: range):
    """Each vector once per pass, with 63 hyperplane sides of that pass as its place in the order.

    The hyperplanes go through the label's centre, so they also part vectors that all point one way.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units = unit_rows(rows["embedding"]) - rows["centre"].flatten().to_numpy().reshape(len(rows), -1)
                for number in numbers:
                    planes = np.random.default_rng([number, int(size)]).standard_normal((int(size), 63))
                    place = ((units @ planes) > 0) @ (1 << np.arange(62, -1, -1, dtype="i8"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, "i4")), pa.array(place), *rows.columns[:-1]],
                        ["pass", "place", *rows.schema.names[:-1]])
    return project


def _linked_neighbours(min_cosine: float, window: int):
    """Within a sorted partition, compare each vector with the next ones of its pass, label and size."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.table(batch) if kept is None else pa.concat_tables([kept, pa.table(batch)])
            table = table.combine_chunks()
            kept = table.slice(max(0, len(table) - window))
            keys = np.stack([table[c].to_numpy() for c in ("pass", "label", "size")])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
            ids = table["id"].to_numpy()
            for start, end in zip(starts, np.r_[starts[1:], len(table)]):
                if end - start > 1:
                    units = unit_rows(table["embedding"].slice(start, end - start).combine_chunks())
                    links = star_links(ids[start:end], local_groups(len(units), _matches(units, min_cosine, window)))
                    same = table.select(["label", "size"]).slice(start, len(links)).combine_chunks()
                    yield from pa.table([*links.columns, *same.columns], ["a", "b", "label", "size"]).to_batches()
    return compare


def _matches(units: np.ndarray, min_cosine: float, window: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(units), window):
        near = units[max(0, start - window):start + window]
        first = start - max(0, start - window)
        close = near[first:] @ near.T >= min_cosine
        for i, row in enumerate(close):
            at = first + i
            yield start + i, start - first + np.flatnonzero(row[max(0, at - window):at]) + max(0, at - window)


def _count_links(min_cosine: float):
    def count(table: pa.Table) -> pa.Table:
        block, x, y = table["block"].to_numpy(), table["x"][0].as_py(), table["y"][0].as_py()
        units = unit_rows(table["embedding"].combine_chunks())
        a, b = np.flatnonzero(block == x), np.flatnonzero(block == y)
        close = units[a] @ units[b].T >= min_cosine
        counts = np.zeros(len(table), "i8")
        counts[a] = close.sum(1) - (np.diag(close) if x == y else 0)
        if x != y:
            counts[b] = close.sum(0)
        return pa.table({"id": table["id"], "links": counts})
    return count


def _unfinished(links: DataFrame, groups: DataFrame, recall: float) -> DataFrame:
    """Labels and sizes of which too many of the links join groups that were apart.

    A group whose links are found again counts once, however large it is.
    """
    group_of = lambda end: groups.select(F.col("id").alias(end), F.col("component_id").alias(f"{end}_group"))
    ends = [F.coalesce(f"{end}_group", end) for end in ("a", "b")]
    met = links.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").select(
        "label", "size", F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).distinct()
    return (met.groupBy("label", "size").agg(F.avg((F.col("x") != F.col("y")).cast("int")).alias("new"))
            .where(F.col("new") > 1 - recall).select("label", "size"))


def _search(vectors: DataFrame, label: str, passes: int, min_cosine: float, window: int, recall: float) -> DataFrame:
    """Groups of linked vectors, from as many passes as each label takes.

    Every round has as many passes as all before it.  A label is done when the
    links of its last round were known already, but for the share that ``recall``
    leaves.  What a pass misses, in dense places or where two partitions meet, is
    thereby measured and not assumed.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    done, groups = 0, None
    while True:
        links = None
        for first in range(done, done + passes, PASSES_AT_ONCE):
            numbers = range(first, min(first + PASSES_AT_ONCE, done + passes))
            found = store_rows(
                vectors.mapInArrow(_sorted_passes(numbers),
                                   f"pass int, place long, id long, label {label}, embedding {kind}, size int")
                .repartitionByRange("pass", "label", "size", "place", "id")
                .sortWithinPartitions("pass", "label", "size", "place", "id")
                .mapInArrow(_linked_neighbours(min_cosine, window), f"a long, b long, label {label}, size int"),
                "vector-links")
            links = found if links is None else links.unionByName(found)
        ends = links.select("a", "b")
        if groups is None:
            groups = store_rows(connected_components(ends), "vector-groups")
        else:
            unfinished = store_rows(_unfinished(links, groups, recall), "vector-labels")
            known = groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
            groups = store_rows(connected_components(ends.unionByName(known)), "vector-groups")
            if unfinished.isEmpty():
                return groups
            vectors = vectors.join(broadcast_if_small(unfinished), ["label", "size"], "left_semi").select(vectors.columns)
        done += passes
        passes = done


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW,
                 recall: float = RECALL) -> DataFrame:
    """Groups of vectors of one label whose cosine reaches ``min_cosine``.

    Each pass sorts the vectors by the sides of random hyperplanes they lie on
    and compares every vector with the ``window`` before it.  Pairs that reach
    the cosine, in double precision, are united across passes.  Passes are added
    to a label until they hardly find new links, as the wanted ``recall`` asks.
    All vectors of a group are then compared in blocks, so ``n_links`` is exact
    within it.

    A vector that is null, empty, zero or holds null or non-finite components, or whose
    label is null, links with nothing; nor do vectors of different lengths.
    Rows that repeat a ``vec_id`` are one vector, the smallest of them.  Other
    columns are ignored.

    Columns: ``vec_id``, ``n_links``, ``component_id`` (the smallest id reached
    by links), ``kept`` (true for that id).
    """
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select(
        F.col("vec_id").alias("id"), "v.*")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = store_rows(
        one.where(F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
        .withColumn("size", F.size("embedding")), "vectors")
    passes = passes_needed(usable.count(), min_cosine, window, recall)
    label = usable.schema["label"].dataType.simpleString()
    groups = _search(_with_centres(usable, label), label, ceil(passes / 2), min_cosine, window, recall)
    counts = compare_in_blocks(usable.join(groups, "id"), BLOCK_ROWS, _count_links(min_cosine), "id long, links long")
    return (one.select("id").join(groups, "id", "left")
            .join(counts.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the vectors of the ``embeddings`` table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
