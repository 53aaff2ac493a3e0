"""Byte-pair encoding of texts with a public vocabulary, and decoding."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropbook.sources.tables import read_table

#: Entries of each word cache, about 100 bytes each, before it starts anew.
CACHED_WORDS = 400_000
ROWS_PER_BATCH = 256


class WordBpe:
    """A byte-pair vocabulary whose splitter drops white space, read from a ``tokenizers`` JSON file.

    The file's own normaliser and splitter cut a text into words; merging is done here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.added).items()}
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.ranks = {self.vocab[a] << 32 | self.vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._specials = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self._words: dict[str, tuple[int, ...]] = {}
        self._chunks: dict[str, bytes] = {}

    def merge_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word: the lowest-ranked pair merges first, the leftmost of equals.

        The symbols form a doubly linked list.  The queue keeps entries of
        pairs that a later merge broke up; they are skipped when they surface.
        """
        symbols = [*word[:-1], word[-1] + self.suffix]
        vocab, rank_of, merged = self.vocab, self.ranks.get, self.merged
        ids = [vocab[s] for s in symbols if s in vocab]
        end = len(ids)
        queue = [r << 32 | i for i in range(end - 1) if (r := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        if not queue:
            return tuple(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, new = entry & 0xFFFFFFFF, merged[entry >> 32]
            j, left = after[i], ids[i]
            if left < 0 or j == end or (r := rank_of(left << 32 | ids[j])) is None or merged[r] != new:
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := rank_of(new << 32 | ids[k])) is not None:
                    heappush(queue, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := rank_of(ids[h] << 32 | new)) is not None:
                heappush(queue, r << 32 | h)
        return tuple([i for i in ids if i >= 0])

    def _word(self, word: str) -> tuple[int, ...]:
        found = self._words.get(word)
        if found is None:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            found = self._words[word] = self.merge_word(word)
        return found

    def _encode_whole(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self._specials.split(text):
            if part in self.added:
                ids.append(self.added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._word(word)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks that lie between spaces and keep their ids."""
        if len(self._chunks) + len(chunks) > CACHED_WORDS:
            self._chunks.clear()
        plain = [c for c in chunks if c.split() == [c] and not self._specials.search(c)]
        line = self._normalize(" ".join(plain))
        shown = line.split(" ")
        if len(shown) != len(plain):
            plain = shown = []
        else:
            found: list[list[int]] = [[] for _ in plain]
            place, end = 0, len(shown[0])
            for word, (start, _) in self._split(line):
                while start >= end:
                    place += 1
                    end += 1 + len(shown[place])
                found[place] += self._word(word)
            self._chunks.update((c, np.array(ids, "<u4").tobytes()) for c, ids in zip(plain, found))
        for chunk in chunks.difference(plain):
            self._chunks[chunk] = self._encode_whole(chunk)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        No word reaches over a space, so what lies between spaces is encoded
        once and kept.
        """
        split = [t.split(" ") for t in texts]
        new = set().union(*split).difference(self._chunks)
        if new:
            kept = {} if len(self._chunks) + len(new) <= CACHED_WORDS else {
                c: ids for c in set().union(*split) if (ids := self._chunks.get(c)) is not None}
            self._learn(new)
            self._chunks.update(kept)
        return [b"".join(map(self._chunks.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings in a row with a space between, as the library writes this vocabulary."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> WordBpe:
    """The vocabulary, read once in each worker process."""
    return WordBpe(path)


def _convert(batches: Iterator[pa.RecordBatch], source: str, names: list[str], convert) -> Iterator[pa.RecordBatch]:
    """The batches with one more column, in small parts, so that long texts don't fill the memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            rows = batch.slice(start, ROWS_PER_BATCH)
            made = convert(rows[source].to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.select(names[:-1]).columns, made], names)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: one row per input row, with its id and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have none.  Repeated rows are encoded alike; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def encode(batches):
        bpe = load_vocabulary(vocabulary)
        return _convert(batches, "text", ["id", "ids"], lambda texts: pa.array(bpe.encode(texts), pa.binary()))

    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Decode what ``encode_texts`` returns: its columns, and ``decoded``."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def decode(batches):
        bpe = load_vocabulary(vocabulary)
        return _convert(batches, "ids", ["id", "ids", "decoded"],
                        lambda ids: pa.array(map(bpe.decode, ids), pa.string()))

    return encoded.select(F.col(id_column).alias("id"), "ids").mapInArrow(
        decode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ``documents`` table, encoded and decoded again."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
