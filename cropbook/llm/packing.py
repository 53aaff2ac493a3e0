"""Pack tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 1
CACHED_WORDS = 400_000
#: A piece may leave this share of its place in a sequence empty before it is cut further.
SLACK = 1 / 64
PIECES_PER_BATCH = 4096


class ByteBpe:
    """A byte-level vocabulary read from a ``tokenizers`` JSON file, with a cache of words.

    Ids of such a vocabulary follow the order of its merges, so they serve as ranks.
    """

    words = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    #: A single space between other characters always starts a new word.
    _between_words = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Bytes that aren't printable stand as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        as_byte = {chr(b): b for b in shown} | {
            chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(shown)))}
        ranks = {bytes(map(as_byte.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self._encode = tiktoken.Encoding("bytes", pat_str=self.words, mergeable_ranks=ranks,
                                         special_tokens=special).encode
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words, known = self._between_words.split(text), self._known
        found = list(map(known.get, words))
        if None in found:
            if len(known) >= CACHED_WORDS:
                known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    found[i] = known[word] = array("I", self._encode(word, allowed_special="all")).tobytes()
        return b"".join(found)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteBpe:
    """The tokenizer, read once in each worker process."""
    return ByteBpe(path)


@lru_cache(maxsize=None)
def cut_lengths(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """How to cut a document's rest, shorter than a sequence, into pieces.

    A piece of class k fills at most a k-th of a sequence.  Where it would
    leave much of that empty, a piece that fills the next smaller class is cut off.
    """
    if not length:
        return ()
    k = capacity // length
    smaller = capacity // (k + 1)
    if capacity / k - length <= max(1, length * SLACK) or smaller < 8:
        return (length,)
    return smaller, *cut_lengths(length - smaller, capacity)


class HarmonicPacker:
    """Fills sequences class by class: those of class k take exactly k pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // 4, ids, total, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        full, rest = divmod(total, self.capacity)
        start = 0
        for length in (*[self.capacity] * full, *cut_lengths(rest, self.capacity)):
            k = self.capacity // length
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(pieces) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Lay what is left in a row and cut it into full sequences, the end into powers of two."""
        left, pieces = sum(len(p[2]) // 4 for k in self.open for p in self.open[k]), []
        room = size = min(self.capacity, 1 << max(0, left.bit_length() - 1))
        for k in sorted(self.open):
            for doc, start, ids, total in self.open[k]:
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    pieces.append((doc, start, part, total))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        yield from self._close(pieces)
                        left, pieces = left - size, []
                        room = size = min(self.capacity, 1 << max(0, left.bit_length() - 1))
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens, a power of two.

    Each document ends with an end token.  Lengths fall into classes by the
    reciprocal of the capacity: a sequence of class k takes k pieces, each at
    most a k-th of it.  Each task packs its own rows, so nothing is shuffled,
    and no document or source can overload a task.  Sequences left open at the
    end of a task are laid in a row and cut into full ones, the last into powers of two.

    Null and empty texts are a single end token.  Repeated rows are packed each
    on their own.  An empty table gives no sequences.  Other columns are ignored.

    One row per piece: the id, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    """
    if capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    kind = docs.schema[id_column].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        made, types = [], None

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                for doc, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
                    made += packer.add(doc, encode(text) + end)
                    if len(made) >= PIECES_PER_BATCH:
                        yield batch_of(made)
                        made = []
        made += packer.finish()
        if made:
            yield batch_of(made)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(
        pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_column)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences, with a checksum of each piece's tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
