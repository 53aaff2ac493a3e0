"""Align the tokens of two vocabularies, and find which tokens stand for each other across a corpus.

One vocabulary is a byte-level one of the ``tokenizers`` library, the other a ``sentencepiece``
model.  Both say which span of the text each token covers.  These spans are coarse: tokens
that share a character all name the whole character, so there the tokens' own bytes tell
where each ends.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropbook.session import store_rows
from cropbook.sources.tables import read_table

CACHED_WORDS = 400_000
#: Longer words, such as sentences written without spaces, are aligned anew each time.
LONGEST_CACHED_WORD = 64
WORDS_PER_CALL = 200
#: Documents are handed on in blocks of about this many different links per document.
BLOCK_LINKS = 4_000_000

#: Number of tokens of both vocabularies, groups, groups as text, and links as ``first id << 32 | second id``.
Aligned = tuple[int, int, int, str, bytes]
#: Stands for a word that a vocabulary can't spell out.
UNKNOWN: Aligned = (0, 0, 0, "", b"")


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def refine_ends(coarse: np.ndarray, whole: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: at the coarse end if they end with a character, else their bytes further than the last."""
    last = np.maximum.accumulate(np.where(whole, np.arange(len(whole)), -1))
    reached = np.cumsum(sizes)
    return np.where(last < 0, reached, coarse[last] + reached - reached[last])


class SpanAligner:
    """Aligns texts word by word, and remembers the words."""

    #: A single space between other characters starts a new word.
    _between_words = re.compile(r" (?<=\S )(?=\S)")
    _joins = re.compile(r"\S(.*\S)?", re.DOTALL).fullmatch

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.first = Tokenizer.from_file(byte_vocabulary)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        as_byte = byte_level_characters()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(as_byte.get, token)) if as_byte.keys() >= set(token) else b""
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.second.get_piece_size()) for piece in [self.second.id_to_piece(i)]]
        self.first_sizes, self.second_sizes = (
            np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes))
        #: Each id as text with what follows it in a list of groups: ``a1,a2|b1,b2;``.
        self._shown = np.array([f"{i}{end}" for tokens, ends in ((self.first_bytes, ",|"), (self.second_bytes, ",;"))
                                for end in ends for i in range(len(tokens))], object)
        #: Whether no token of either vocabulary reaches from one word into the next.
        self.splits = not any(re.search(r"\S ", token.decode(errors="replace"))
                              for token in (*self.first_bytes, *self.second_bytes))
        #: Words met lately, and those met before; words in use move on, others are forgotten.
        self._known: dict[str, Aligned] = {}
        self._older: dict[str, Aligned] = {}

    def align_words(self, words: list[str]) -> list[Aligned]:
        """Align words, each with a space before it; UNKNOWN for those that a vocabulary can't spell out."""
        text = " " + " ".join(words)
        raw = text.encode()
        first, second = self.first.encode(text, add_special_tokens=False), self.second.encode(
            text[1:], return_type="proto").pieces
        first_ids = np.array(first.ids)
        spans = np.fromiter(chain.from_iterable(first.offsets), "i8", 2 * len(first_ids)).reshape(-1, 2)
        fields = chain.from_iterable(map(attrgetter("id", "begin", "end"), second))
        second_ids, starts, stops = np.fromiter(fields, "i8", 3 * len(second)).reshape(-1, 3).T
        if b"".join(map(self.first_bytes.__getitem__, first.ids)) != raw or \
                b"".join(map(self.second_bytes.__getitem__, second_ids.tolist())) != raw:
            half = len(words) // 2
            return self.align_words(words[:half]) + self.align_words(words[half:]) if half else [UNKNOWN]

        # The first spans count characters, and tokens that share one all name it whole.
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_at = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        whole = spans[:, 1] <= np.append(spans[1:, 0], len(text))
        ends = refine_ends(byte_at[spans[:, 1]], whole, self.first_sizes[first_ids])
        # The second spans count bytes after the first space; of a character's bytes only the last has a span.
        second_ends = refine_ends(stops + 1, stops > starts, self.second_sizes[second_ids])

        # Wherever a token ends, one pair of tokens that share bytes ends.
        merged = np.sort(np.concatenate([ends, second_ends]), kind="stable")
        again = merged[1:] == merged[:-1]
        cuts, common = merged[np.append(True, ~again)], merged[1:][again]
        links = first_ids[np.searchsorted(ends, cuts)] << 32 | second_ids[np.searchsorted(second_ends, cuts)]
        group, second_group = np.searchsorted(common, ends), np.searchsorted(common, second_ends)
        order = np.argsort(np.concatenate([2 * group, 2 * second_group + 1]), kind="stable")
        n, m = len(self.first_bytes), len(self.second_bytes)
        shown = np.concatenate([first_ids + n * (common[group] == ends),
                                2 * n + second_ids + m * (common[second_group] == second_ends)])
        groups = self._shown[shown[order]].tolist()

        word_ends = np.cumsum([1 + len(word.encode()) for word in words])
        a, b, c, d = ([0, *np.searchsorted(e, word_ends, "right").tolist()] for e in (ends, second_ends, common, cuts))
        links = links.astype("<i8").tobytes()
        return [(a[i] - a[i - 1], b[i] - b[i - 1], c[i] - c[i - 1], "".join(groups[a[i - 1] + b[i - 1]:a[i] + b[i]]),
                 links[8 * d[i - 1]:8 * d[i]]) for i in range(1, len(a))]

    def align(self, texts: list[str]) -> Iterator[list[Aligned] | None]:
        """Each text's words, aligned; None for empty texts and those that a vocabulary can't spell out."""
        if len(self._known) >= CACHED_WORDS:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        split = self._between_words.split if self.splits else lambda text: [text]
        texts = [split(text) if text else [] for text in texts]
        new = set(chain.from_iterable(texts)).difference(known)
        if older:
            seen = new.intersection(older)
            known.update(zip(seen, map(older.__getitem__, seen)))
            new -= seen
        # Words with white space at an end can't stand side by side without becoming other words.
        joined = [word for word in new if self.splits and self._joins(word)]
        calls = [joined[i:i + WORDS_PER_CALL] for i in range(0, len(joined), WORDS_PER_CALL)]
        for words in (*calls, *([word] for word in new.difference(joined))):
            known.update(zip(words, self.align_words(words)))
        for words in texts:
            found = list(map(known.__getitem__, words))
            yield None if not found or UNKNOWN in found else found
        for word in new:
            if len(word) > LONGEST_CACHED_WORD:
                del known[word]


@lru_cache(maxsize=2)
def load_aligner(byte_vocabulary: str, piece_model: str) -> SpanAligner:
    """The aligner, read once in each worker process."""
    return SpanAligner(byte_vocabulary, piece_model)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align_rows(byte_vocabulary: str, piece_model: str, block_links: int):
    """A task's documents in blocks: a row for each, then one with the block's different links.

    A document names its links by their place in the block's sorted list, so common
    links are counted over a block before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = load_aligner(byte_vocabulary, piece_model).align
        block, held, rows, codes, id_type = TaskContext.get().partitionId() << 32, 0, [], [], None

        def close() -> Iterator[pa.RecordBatch]:
            pairs, places = np.unique(np.concatenate(codes), return_inverse=True)
            cuts = np.cumsum([len(c) for c in codes])[:-1]
            links = [part.astype("<u4").tobytes() for part in np.split(places, cuts)]
            ids, counts, digests, times = zip(*rows)
            columns = [pa.array([block] * len(rows), pa.int64()), pa.array(ids, id_type),
                       *[pa.array(c, pa.int64()) for c in zip(*counts)], pa.array(digests, pa.string()),
                       pa.array(links, pa.binary()), pa.array(times, pa.binary())]
            names = ["block", "id", *_COUNTS, "groups_sha256", "links", "times"]
            none = [pa.nulls(len(rows), pa.binary())] * 2
            for start in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_arrays(columns + none, names + ["pairs", "docs"]).slice(start, 1024)
            last = {"pairs": pairs.tobytes(), "docs": np.bincount(places, minlength=len(pairs)).astype("<u4").tobytes()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), *[pa.nulls(1, c.type) for c in columns[1:]],
                 *[pa.array([c], pa.binary()) for c in last.values()]], names + [*last])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for doc, aligned in zip(part["id"].to_pylist(), align(part["text"].to_pylist())):
                    if aligned is None:
                        rows.append((doc, (0, 0, 0, 0), "", b""))
                        codes.append(np.zeros(0, "<i8"))
                    else:
                        n_a, n_b, n_groups, groups, links = zip(*aligned)
                        links = np.frombuffer(b"".join(links), "<i8")
                        different, times = np.unique(links, return_counts=True)
                        rows.append((doc, (sum(n_a), sum(n_b), sum(n_groups), len(links)),
                                     hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(),
                                     times.astype("<u4").tobytes()))
                        codes.append(different)
                    held += len(codes[-1]) + 16
                    if held >= block_links:
                        yield from close()
                        block, held, rows, codes = block + 1, 0, [], []
        if rows:
            yield from close()
    return run


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of blocks as rows, each with its place and the number of documents that hold it."""
    for batch in batches:
        for block, pairs, docs in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "docs"))):
            pairs, docs = np.frombuffer(pairs, "<i8"), np.frombuffer(docs, "<u4")
            for start in range(0, len(pairs), 100_000):
                part = pairs[start:start + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(part), block), "place": np.arange(start, start + len(part), dtype="i4"),
                    "a": (part >> 32).astype("i4"), "b": (part & 0xFFFFFFFF).astype("i4"),
                    "docs": docs[start:start + 100_000].astype("i8")})


def _rate_documents(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up, for one block's documents, how common their links are."""
    count, best = np.zeros(pairs.num_rows, "i8"), np.zeros(pairs.num_rows, "i8")
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["docs"].to_numpy(), pairs["best"].to_numpy()
    sums = []
    for links, times in zip(docs["links"].to_pylist(), docs["times"].to_pylist()):
        links, times = np.frombuffer(links, "<u4"), np.frombuffer(times, "<u4").astype("i8")
        sums.append((int(times @ best[links]), int(times @ count[links])))
    kept = docs.select(["id", *_COUNTS])
    for name, values in zip(("n_best", "count_sum"), zip(*sums)):
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept.append_column("groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id",
                 text_column: str = "text", block_links: int = BLOCK_LINKS) -> tuple[DataFrame, DataFrame]:
    """Align each text's tokens of two vocabularies; returns the documents and the corpus's links.

    Both vocabularies encode the text with a space before it.  Where tokens of both end at
    the same byte, a group ends.  Two tokens are linked where they share bytes.

    Documents: the id, ``n_a`` and ``n_b`` (tokens of either vocabulary), ``n_groups``,
    ``n_links``, ``n_best`` (links that no other link of the first token beats, by the number
    of documents that hold them), ``count_sum`` (those numbers, summed over all links) and
    ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``: the groups' ids).  Links: ``a``, ``b``,
    ``docs`` (documents that hold it) and ``best``.

    Null and empty texts, and those that a vocabulary can't give back exactly, have no
    tokens: their numbers are 0 and the digest is empty.  Repeated rows count each on their
    own.  An empty table gives empty results.  Other columns are ignored.

    A task counts links over blocks of its documents first, so only a block's different
    links are shuffled, and no link or source can overload a task.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    aligned = store_rows(rows.mapInArrow(
        _align_rows(byte_vocabulary, piece_model, block_links),
        f"block long, id {kind}, {counts}, groups_sha256 string, links binary, times binary, pairs binary, docs binary"),
        "aligned-tokens")
    pairs = aligned.where("pairs is not null").select("block", "pairs", "docs").mapInArrow(
        _block_pairs, "block long, place int, a int, b int, docs long")
    # A first token has at most as many links as the second vocabulary has entries.
    of_token = Window.partitionBy("a")
    links = store_rows(pairs.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
                       .withColumn("best", F.col("docs") == F.max("docs").over(of_token)), "token-links")
    rated = pairs.drop("docs").join(links, ["a", "b"]).select("block", "place", "docs", F.col("best").cast("int"))
    rows = aligned.where("pairs is null").drop("pairs", "docs")
    result = rows.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(
        _rate_documents, f"id {kind}, {counts}, n_best long, count_sum long, groups_sha256 string")
    return result.withColumnRenamed("id", id_column), links


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies match in each text of the ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))[0]
