"""Remove passages that stand in more than one place, found by merging Burrows-Wheeler transforms.

A passage is a run of ``PASSAGE`` bytes.  Every such run holds an anchor: the
shorter run within it that has the smallest hash.  Equal passages have equal
anchors, so only text around anchors that occur twice is looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.operators.catalog import broadcast_if_small
from cropbook.session import store_rows
from cropbook.sources.tables import read_table

PASSAGE = 200
#: Places an anchor can have in a passage; a passage start fits into one bit of a long.
PLACES = 64
ANCHOR = PASSAGE - PLACES + 1
SIDE = PLACES - 1
#: An anchor's surroundings, with the anchor itself written as its 8-byte hash.
SURROUNDINGS = 2 * SIDE + 8
#: A byte that UTF-8 never uses, where a text begins or ends.
OUTSIDE = b"\xff"
STEP = 1 << 20
#: Short texts that are hashed together; their arrays stay in the processor's cache.
TEXTS = 32
SHARD = 128
SHARDS = 4
#: Surroundings of one anchor that are merged in one task; more are counted by hash.
LARGEST_GROUP = 20_000

_ALL = np.uint64(2**64 - 1)
_ODD = 0x9E3779B97F4A7C15
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class _RunHashes:
    """Hashes of any run of bytes of a buffer, from running sums."""

    _powers = _inverses = np.ones(1, "u8")

    def __init__(self, data: bytes):
        size = len(data) + 1
        if size > len(self._powers):
            for name, base in (("_powers", _ODD), ("_inverses", pow(_ODD, -1, 1 << 64))):
                table = np.full(size, base, "u8")
                table[0] = 1
                setattr(_RunHashes, name, np.multiply.accumulate(table))
        values = np.frombuffer(data, "u1").astype("u8") + np.uint64(1)
        self._sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(values * self._powers[:len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._inverses[start])


def _slide(x: np.ndarray, size: int, pick) -> np.ndarray:
    """The smallest or largest of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x, done = pick(x[:-step], x[step:]), done + step
    return x


def find_anchors(texts: list[bytes]) -> Iterator[tuple]:
    """``(text number, positions, anchor hashes, hashes of the surroundings, passages)``, each position once.

    Bit k of ``passages`` says that the passage starting k bytes before the anchor lies within the text.
    """
    short = [i for i, t in enumerate(texts) if PASSAGE <= len(t) <= STEP]
    for k in range(0, len(short), TEXTS):
        chosen = short[k:k + TEXTS]
        yield from _anchors_of([(i, texts[i], 0, len(texts[i]) - PASSAGE + 1, 0, len(texts[i])) for i in chosen])
    for i, text in enumerate(texts):
        seen = np.zeros(0, "i8")
        for start in range(0, len(text) - PASSAGE + 1 if len(text) > STEP else 0, STEP):
            low, high = max(0, start - SIDE), min(len(text), start + STEP + PASSAGE + SIDE)
            end = min(start + STEP, len(text) - PASSAGE + 1)
            for _, at, *columns in _anchors_of([(i, text[low:high], start - low, end - low, low, len(text))]):
                new = ~np.isin(at, seen)
                seen = at
                yield i, at[new], *(c[new] for c in columns)


def _anchors_of(parts: list[tuple]) -> Iterator[tuple]:
    data = b"".join(p[1] for p in parts)
    hashes = _RunHashes(data)
    keys = hashes.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
    least = _slide(keys, PLACES, np.minimum)
    wanted, begin = np.zeros(len(least), bool), 0
    for _, part, start, end, _, _ in parts:
        wanted[begin + start:begin + end] = True
        begin += len(part)
    edge = np.zeros(SIDE, "u8")
    picked = _slide(np.concatenate([edge, np.where(wanted, least, np.uint64(0)), edge]), PLACES, np.maximum)
    anchors, begin = np.flatnonzero(picked == keys), 0
    for number, part, _, _, low, size in parts:
        own = anchors[np.searchsorted(anchors, begin):np.searchsorted(anchors, begin + len(part))]
        left, right = np.minimum(SIDE, own - begin + low), np.minimum(SIDE, size - (own - begin + low) - ANCHOR)
        around = hashes.of(own - left, own + ANCHOR + right) ^ _mixed((left * PLACES + right + 1).astype("u8"))
        whole = (_ALL >> (SIDE - left).astype("u8")) & (_ALL << (SIDE - right).astype("u8"))
        yield number, own - begin + low, keys[own], around, whole
        begin += len(part)


def _anchor_rows(columns: list[str]):
    """The named columns of all anchors, a batch for some hundred texts."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = part["row"].to_numpy()
                found = [(np.full(len(at), rows[number]), at.astype("i4"), *hashes)
                         for number, at, *hashes in find_anchors(part["text"].to_pylist())]
                if found:
                    row, at, *hashes = map(np.concatenate, zip(*found))
                    table = dict(zip(["row", "at", "anchor", "around", "passages"],
                                     (row, at, *(h.view("i8") for h in hashes))))
                    yield pa.RecordBatch.from_arrays([pa.array(table[c]) for c in columns], columns)
    return rows_of


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            anchors, around, shown = [], [], []
            for text, places in zip(*(batch.slice(start, 256)[c].to_pylist() for c in ("text", "places"))):
                for p in places:
                    at, key = p["at"], p["anchor"]
                    left, right = text[max(0, at - SIDE):at], text[at + ANCHOR:at + ANCHOR + SIDE]
                    anchors.append(key)
                    around.append(p["around"])
                    shown.append(left.rjust(SIDE, OUTSIDE) + key.to_bytes(8, "little", signed=True)
                                 + right.ljust(SIDE, OUTSIDE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(around, pa.int64()), pa.array(shown, pa.binary())],
                ["anchor", "around", "shown"])


def shard_transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all rotations of a shard's strings: the sorted order, the transform and its last-to-first steps."""
    count, size = strings.shape
    rank, step = np.zeros((count, size), "u8"), 8
    for i in range(step):
        rank = rank << np.uint64(8) | np.roll(strings, -i, 1)
    while True:
        order = np.argsort(rank, axis=None)
        ranked = rank.ravel()[order]
        place = np.empty(len(order), "i8")
        place[order] = np.concatenate([np.zeros(1, "i8"), np.cumsum(ranked[1:] != ranked[:-1])])
        if step >= size or place.max() == len(place) - 1:
            break
        rank = place.reshape(count, size)
        rank = rank * len(place) + np.roll(rank, -step, 1)
        step *= 2
    before = order - 1 + size * (order % size == 0)
    place[order] = np.arange(len(order))
    return order, strings.ravel()[before], place[before]


def repeated_places(strings: np.ndarray) -> np.ndarray:
    """Per string, a bit for every passage start whose passage another string also holds.

    Each shard's transform is sorted alone.  The interleave of all shards starts as
    one after the other; each refinement deals the rows out by the two symbols
    before them and so sorts by two symbols more.  Rows part into blocks where their
    prefixes first differ; after as many steps as a passage has symbols, a block
    of several rows is a repeated passage.
    """
    count, size = strings.shape
    shards = [shard_transform(strings[i:i + SHARD]) for i in range(0, count, SHARD)]
    starts = np.cumsum([0] + [len(s[0]) for s in shards[:-1]])
    source = np.concatenate([s[0] + b for s, b in zip(shards, starts)])
    symbols = np.concatenate([s[1] for s in shards]).astype("u2")
    steps = np.concatenate([s[2] + b for s, b in zip(shards, starts)])
    pairs, two_steps = symbols[steps] << 8 | symbols, steps[steps]
    interleave, block = np.arange(len(source)), np.zeros(len(source), "i4")
    depth = 0
    while depth < SIDE + 8:
        single = (SIDE + 8 - depth) % 2
        symbol = (symbols if single else pairs)[interleave]
        order = np.argsort(symbol, kind="stable")
        symbol, block, interleave = symbol[order], block[order], (steps if single else two_steps)[interleave[order]]
        new = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([np.zeros(1, "i4"), np.cumsum(new, dtype="i4")])
        depth += 2 - single
    found = source[interleave[np.bincount(block)[block] > 1]]
    string, offset = found // size, found % size
    passage = offset <= SIDE
    masks = np.zeros(count, "u8")
    np.bitwise_or.at(masks, string[passage], np.uint64(1) << (SIDE - offset[passage]).astype("u8"))
    return masks


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge whole anchors together, about ``SHARD * SHARDS`` strings at a time."""
    waiting, rows = [], 0

    def merged(table: pa.Table) -> pa.RecordBatch:
        around = table["around"].to_numpy()
        table = table.filter(pa.array(np.r_[True, around[1:] != around[:-1]])).combine_chunks()
        strings = np.frombuffer(b"".join(table["shown"].to_pylist()), "u1").reshape(-1, SURROUNDINGS)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["around"].combine_chunks(),
             pa.array(repeated_places(strings).view("i8"))], ["anchor", "around", "places"])

    for batch in batches:
        waiting.append(pa.table(batch))
        rows += batch.num_rows
        if rows > SHARD * SHARDS:
            table = pa.concat_tables(waiting).combine_chunks()
            keys = table["anchor"].to_numpy()
            ends, start = np.flatnonzero(keys[1:] != keys[:-1]) + 1, 0
            while len(left := ends[ends > start]) and len(table) - start > SHARD * SHARDS:
                within = left[left <= start + SHARD * SHARDS]
                end = int(within[-1] if len(within) else left[0])
                yield merged(table.slice(start, end - start))
                start = end
            waiting, rows = [table.slice(start)], len(table) - start
    if rows:
        yield merged(pa.concat_tables(waiting))


def _count_by_hash(shown: DataFrame) -> DataFrame:
    """The same result as merging, for anchors with very many surroundings: one hash per passage."""
    places = (shown.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SIDE))))
              .withColumn("passage", F.sha2(F.expr(f"substring(shown, {SIDE} - place + 1, {SIDE + 8})"), 256)))
    repeated = places.groupBy("passage").count().where("count > 1")
    return (places.join(repeated, "passage", "left_semi").groupBy("anchor", "around")
            .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places")))


def _join_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the repeated passages of each text into runs of bytes."""
    bits = np.arange(PLACES)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = []
        ends = batch["found"].offsets.to_numpy()
        all_at, all_places = (c.to_numpy() for c in batch["found"].values.flatten())
        for first, end in zip(ends, ends[1:]):
            at, places = all_at[first:end], all_places[first:end]
            row, bit = np.nonzero((places[:, None] >> bits) & 1)
            starts = np.unique(at[row] - bit)
            gaps = np.flatnonzero(np.diff(starts) > PASSAGE)
            firsts, lasts = starts[np.r_[0, gaps + 1]].tolist(), starts[np.r_[gaps, -1]].tolist()
            spans.append([{"start": a, "end": b + PASSAGE} for a, b in zip(firsts, lasts)])
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(spans, kind)], ["row", "spans"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part, kept = batch.slice(start, 256), []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                cuts = [0, *(x for s in spans or () for x in (s["start"], s["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(map(len, part["text"].to_pylist()), pa.int64()), part["spans"],
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Cut every byte that a run of 200 bytes covers which also starts elsewhere, in this text or another.

    1. Anchors that occur once are dropped; counting them is a plain aggregation.
    2. Surroundings that are equal as a whole are repeated passages throughout.
    3. The distinct surroundings of an anchor meet in one task, which merges
       the Burrows-Wheeler transforms of their shards.  Anchors with more than
       ``largest_group`` surroundings are counted by passage hash instead, with
       the same result, so that no group has to fit into a task.

    Null texts count as empty; texts under 200 bytes stay whole.  Rows that
    repeat an id and text are places of their own, so each loses its passages.
    Other columns are ignored.

    Columns: the id, ``n_bytes`` (of the text in UTF-8), ``spans`` (``start`` and
    ``end`` of each removed run in bytes, in order; null for none) and ``kept``, the
    other bytes.
    """
    text = F.encode(F.coalesce(text_column, F.lit("")), "utf-8")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("row"))
    long_texts = texts.where(F.length("text") >= PASSAGE).select("row", "text")
    kinds = {"row": "long", "at": "int", "anchor": "long", "around": "long", "passages": "long"}
    list_anchors = lambda *names: long_texts.mapInArrow(
        _anchor_rows([*names]), ", ".join(f"{n} {kinds[n]}" for n in names))
    repeated = store_rows(list_anchors("anchor").groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    found = store_rows(list_anchors(*kinds).join(broadcast_if_small(repeated), "anchor", "left_semi"), "anchor-places")

    distinct = store_rows(
        found.groupBy("anchor", "around").agg(
            F.count("*").alias("times"), F.min("passages").alias("passages"), F.min(F.struct("row", "at")).alias("first"))
        .select("anchor", "around", "times", "passages", "first.*"), "surroundings")
    unlike = store_rows(
        distinct.groupBy("anchor").agg(F.count("*").alias("members"), F.min("times").alias("fewest"))
        .where("members > 1 and fewest = 1").select("anchor", "members"), "unlike-surroundings")
    wanted = store_rows(
        distinct.join(unlike, "anchor").groupBy("row")
        .agg(F.collect_list(F.struct("anchor", "around", "at")).alias("places")), "surroundings-by-text")
    shown = store_rows(
        long_texts.join(broadcast_if_small(wanted), "row").select("text", "places")
        .mapInArrow(_cut_surroundings, "anchor long, around long, shown binary"), "surroundings-shown")
    large = unlike.where(F.col("members") > largest_group).select("anchor")
    merged = (shown.join(large, "anchor", "left_anti")
              .repartition("anchor").sortWithinPartitions("anchor", "around")
              .mapInArrow(_merge_groups, "anchor long, around long, places long"))
    counted = _count_by_hash(shown.join(large, "anchor", "left_semi").distinct())
    partly = merged.unionByName(counted)

    places = F.when(F.col("times") > 1, F.col("passages")).otherwise(F.col("places").bitwiseAND(F.col("passages")))
    places = store_rows(
        distinct.select("anchor", "around", "times", "passages").join(partly, ["anchor", "around"], "left")
        .select("anchor", "around", places.alias("places")).where("places != 0"), "repeated-places")
    spans = store_rows(
        found.select("row", "at", "anchor", "around").join(places, ["anchor", "around"])
        .groupBy("row").agg(F.collect_set(F.struct("at", "places")).alias("found"))
        .mapInArrow(_join_passages, "row long, spans array<struct<start:int,end:int>>"), "removed-spans")
    kind = docs.schema[id_column].dataType.simpleString()
    return (texts.join(broadcast_if_small(spans), "row", "left").select("id", "text", "spans")
            .mapInArrow(_without_spans, f"id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_column))


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ``documents`` table loses with its repeated passages, and a digest of what stays."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
