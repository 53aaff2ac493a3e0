"""Link documents whose sets of word shingles are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cropbook.llm.links import compare_in_blocks, connected_components, local_groups, star_links
from cropbook.operators.catalog import broadcast_if_small
from cropbook.session import store_keyed, store_rows
from cropbook.sources.tables import read_table

#: Chance that a pair at the threshold shares none of the listed shingles.
MISS = 1e-12
BLOCK_ROWS = 256
CACHED_WORDS = 400_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    """A fixed shuffle of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words lie between ASCII white space, with A-Z lower-cased.  A shorter text
    is a single shingle, one without words has none.
    """
    split = text.encode().lower().split()
    if not split:
        return np.zeros(0, "u8")
    found = np.fromiter(map(hashes.__getitem__, split), "u8", len(split))
    size = min(words, len(found))
    shingles = np.full(len(found) - size + 1, size, "u8")
    for i in range(size):
        shingles = _mixed(shingles * _MIX[0] + found[i:len(found) - size + 1 + i])
    return np.unique(shingles)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash bucket: whether it holds an odd number of shingles.

    Bits that differ between two sets never outnumber the shingles that do.
    There are about as many bits as shingles; folding halves gives those of fewer buckets.
    """
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(size)).astype("i8"), minlength=size) & 1
    return np.packbits(odd.astype("u1"), bitorder="little").view("u8")


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, words), 0)


def _most_different(total, percent: int):
    """The largest number of shingles in one set only, for two linked sets of ``total`` shingles."""
    return (100 - percent) * total // (100 + percent)


def _signatures(words: int, listed: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                sets = [shingle_set(t, words, hashes) for t in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows["id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:listed].astype("i8") for s in sets], pa.list_(pa.int64())),
                    pa.array([parity_bits(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                    ["id", "n", "same", "lowest", "bits"])
    return sign


def _run_matches(n: np.ndarray, position: np.ndarray, packed: list[bytes], percent: int
                 ) -> Iterator[tuple[int, np.ndarray]]:
    """Possible links within one index list, sorted by set size.

    Sets before the first that is large enough are skipped as a block.  The
    shingles before the listed one bound what two sets can share, and so do
    their parity bits.
    """
    words = min(map(len, packed)) // 8
    bits = np.stack([_fold(np.frombuffer(b, "u8"), words) for b in packed])
    first = np.searchsorted(n * 100, n * percent)
    for i in range(1, len(n)):
        start = first[i]
        if start < i:
            total = n[start:i] + n[i]
            allowed = _most_different(total, percent)
            before = position[start:i] - position[i]
            differ = np.abs(before) + np.abs(n[start:i] - n[i] - before)
            near = np.flatnonzero(differ <= allowed)
            if len(near):
                apart = np.bitwise_count(bits[start + near] ^ bits[i]).sum(1, dtype="i8")
                yield i, start + near[apart <= allowed[near]]


def _candidate_links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.table(batch) if kept is None else pa.concat_tables([kept, pa.table(batch)])
            table = table.combine_chunks()
            shingle, band, n, ids, position = (
                table[c].to_numpy() for c in ("shingle", "band", "n", "id", "position"))
            starts = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (band[1:] != band[:-1])])
            ends = np.r_[starts[1:], len(table)]
            for k in np.flatnonzero(ends - starts > 1):
                a, b = starts[k], ends[k]
                packed = table["bits"].slice(a, b - a).to_pylist()
                yield star_links(ids[a:b], local_groups(b - a, _run_matches(n[a:b], position[a:b], packed, percent)))
            # Later rows of the last list can only link with sets that are large enough.
            last = max(starts[-1], np.searchsorted(n[starts[-1]:] * 100, n[-1] * percent) + starts[-1])
            kept = table.slice(last)
    return link


def _exact_links(words: int, percent: int):
    """Links between the sets of two blocks, each set's answers made from the set's before it.

    ``shared`` counts the shingles that the current set shares with every
    other.  For the next set only the lists of shingles that it gained or lost
    are read, which are few among near copies.
    """
    def link(table: pa.Table) -> pa.Table:
        hashes = _WordHashes()
        table = table.sort_by([("n", "ascending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        sets = [shingle_set(t, words, hashes) for t in table["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        names, of = np.unique(np.concatenate(sets), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        members = rows[np.argsort(of, kind="stable")]
        ends = np.cumsum(np.bincount(of, minlength=len(names)))
        lists = np.split(members, ends[:-1])
        sets = np.split(of, np.cumsum(sizes)[:-1])

        def matches() -> Iterator[tuple[int, np.ndarray]]:
            shared, before = np.zeros(len(sets), "i8"), np.zeros(0, "i8")
            for i, own in enumerate(sets):
                for change, sign in ((np.setdiff1d(own, before, True), 1), (np.setdiff1d(before, own, True), -1)):
                    if len(change):
                        shared += sign * np.bincount(np.concatenate([lists[x] for x in change]), minlength=len(sets))
                before = own
                union = sizes[i] + sizes[:i] - shared[:i]
                yield i, np.flatnonzero(100 * shared[:i] >= percent * union)

        return pa.Table.from_batches([star_links(ids, local_groups(len(sets), matches()))])
    return link


def link_shingle_sets(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` hundredths or more.

    1. Documents with equal sets are joined at once; one of them goes on.
    2. An index lists sets under their lowest shingle hashes, split by set
       size.  So many are listed that a pair at the threshold misses all common
       ones once in 10^12 times.  Within a list, sets of other sizes are skipped in
       blocks, and counts that bound the common part rule out most others.
    3. Sets joined by possible links form small groups.  All pairs of a group
       are compared exactly, in blocks, each set's answers derived from those of the
       similar set before it.

    Null and empty texts, and those without words, link with nothing.  Rows that
    repeat an id and text give repeated rows.  Other columns are ignored.

    Columns: the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    similarity = percent / 100
    listed = ceil(log(MISS) / log(1 - similarity)) if percent < 100 else 1
    signed = store_rows(texts.mapInArrow(
        _signatures(words, listed), "id long, n long, same binary, lowest array<long>, bits binary"), "shingle-sets")
    equal = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    single = signed.join(equal.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    band = F.floor(F.log("n") / -log(similarity)).cast("int") if percent < 100 else F.col("n").cast("int")
    postings = (single.select("id", "n", "bits", F.explode(F.array(band, band + 1)).alias("band"), "lowest")
                .select("id", "n", "bits", "band", F.posexplode("lowest").alias("position", "shingle")))
    possible = (postings.repartition("shingle", "band").sortWithinPartitions("shingle", "band", "n", "id")
                .mapInArrow(_candidate_links(percent), "a long, b long"))
    groups = connected_components(possible, "possible-links")
    members = broadcast_if_small(store_rows(groups.join(single.select("id", "n"), "id"), "possible-groups"))
    links = compare_in_blocks(texts.join(members, "id"), BLOCK_ROWS, _exact_links(words, percent), "a long, b long")
    joined = connected_components(links, "links")
    firsts = equal.join(joined.withColumnRenamed("id", "first"), "first", "left").select(
        "same", F.coalesce("component_id", "first").alias("component_id"))
    return (signed.select("id", "n", "same").join(firsts, "same", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest id of each group; all columns stay as they are.

    Exactly one row of a group stays, also where ids are repeated or null; one
    without an id only if no other row of its group has one.
    """
    rows = store_keyed(docs, "documents")
    groups = link_shingle_sets(rows.select("row", "document.text"), words, percent, "row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = (groups.join(rows.select("row", "document.doc_id"), "row")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that share nine tenths of their three-word shingles."""
    return link_shingle_sets(read_table(spark, tables_dir, "documents"), words=3, percent=90)
