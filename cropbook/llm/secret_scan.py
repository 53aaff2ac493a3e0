"""Find credentials in texts: known forms by pattern, others by how hard they are to guess."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import log10
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.sources.tables import read_table

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

#: Words before a value that say it is a credential.
CONTEXT = re.compile(r"""(?ai)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key"""
                     r"""|credentials?|bearer)["']?(?:\x20*[:=]+>?\x20*|\x20+is\x20+)(?:"([^"\n]+)"|'([^'\n]+)'"""
                     r"""|([^\s"',;<>]*[^\s"',;<>)\]}]))""")
#: Guesses, as a power of ten, from which a value counts as a secret.
HARD_TO_GUESS = 10.0
#: Words of the corpus that count as easy to guess, at most; about 10 MB in each Python worker.
DICTIONARY_WORDS = 100_000
LONGEST_WORD = 32
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]{2,}")

#: Words that people use in passwords, the most common first.
COMMON_WORDS = """password love welcome admin login master dragon monkey sunshine princess football baseball
    shadow michael jordan superman batman trustno hello freedom whatever letmein secret token user test guest
    root default changeme example summer winter spring autumn monday friday company office home computer server
    database access system service account private public please enter your here none null true false change""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
_SEGMENT = log10(2)


def _is_date(digits: str) -> bool:
    """A year from 1900 to 2099, or a day, month and year in any usual order."""
    if len(digits) == 4:
        return digits[:2] in ("19", "20")
    day_first, year_first = digits[:4], digits[-4:]
    years = digits[4:], digits[:-4]
    return any((len(year) == 2 or year[:2] in ("19", "20")) and _is_day(rest)
               for rest, year in zip((day_first, year_first), years))


def _is_day(digits: str) -> bool:
    a, b = int(digits[:2]), int(digits[2:])
    return 1 <= min(a, b) <= 12 and max(a, b) <= 31


def _brute_force(char: str) -> float:
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    taken = lambda: pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "docs"])
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(set(WORD.findall(CONTEXT.sub(" ", text).lower())))
            if len(counts) >= COUNTED_WORDS:
                yield taken()
                counts.clear()
    yield taken()


def rank_words(docs: DataFrame, text_column: str = "text", size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The words that most documents have, and those common in passwords, with their place in the order.

    Every document is counted.  Values after a credential word are left out, so
    that a password that many documents repeat doesn't become a common word;
    nor does a word that only one document has.
    """
    counts = (docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
              .mapInArrow(_count_words, "word string, docs long")
              .where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("docs").alias("docs")))
    words = counts.where("docs > 1").orderBy(F.desc("docs"), "word").limit(size).select("word").toArrow()["word"]
    ranks = {word: rank for rank, word in enumerate(words.to_pylist(), 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _RANKS.items()}


def guess_cost(value: str, ranks: Mapping[str, int] = _RANKS) -> float:
    """The power of ten of the guesses that the cheapest way to build the value takes.

    The value is cut into words with a rank, dates, repeats, keyboard walks and
    characters tried one by one; dynamic programming finds the cheapest cut.
    """
    n, lower = len(value), value.lower()
    best = [0.0] + [float("inf")] * n
    walk, repeats = 1, [0] * 9
    for end in range(1, n + 1):
        best[end] = best[end - 1] + _brute_force(value[end - 1])
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if rank := ranks.get(lower[start:end]):
                capitals = 0 if value[start:end].islower() else 1
                best[end] = min(best[end], best[start] + log10(rank) + _SEGMENT * (1 + capitals))
        for size, guesses in ((4, 200), (6, 73_000), (8, 73_000)):
            digits = value[end - size:end] if end >= size else ""
            if digits.isascii() and digits.isdigit() and _is_date(digits):
                best[end] = min(best[end], best[end - size] + log10(guesses) + _SEGMENT)
        walk = walk + 1 if end > 1 and lower[end - 2:end] in _NEXT_KEYS else 1
        if walk >= 3:
            best[end] = min(best[end], best[end - walk] + log10(50 * walk) + _SEGMENT)
        for size in range(1, 9):
            same = end > size and value[end - 1] == value[end - 1 - size]
            repeats[size] = repeats[size] + 1 if same else 0
            if repeats[size] >= max(2, size):
                start = end - repeats[size] - size
                unit = sum(map(_brute_force, value[start:start + size]))
                best[end] = min(best[end], best[start] + unit + log10(repeats[size] + size) + _SEGMENT)
    return best[n]


def find_spans(text: str, ranks: Mapping[str, int] = _RANKS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then in the order of ``KINDS``.

    Spans of the fixed patterns always count.  Values after a credential word
    are added where no such span covers them whole and they are hard to guess.
    Values without quotes end before markup and closing brackets.  The time taken grows with the text's length.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans.sort(key=itemgetter(1))
    starts, reached, found = [a for _, a, _ in spans], list(accumulate((b for *_, b in spans), max)), []
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        before = bisect_right(starts, start)
        covered = before and reached[before - 1] >= end
        if end - start >= 6 and not covered and guess_cost(m[m.lastindex], ranks) >= HARD_TO_GUESS:
            found.append(("guess", start, end))
    return sorted(spans + found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shared_ranks(docs: DataFrame, text_column: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(rank_words(docs, text_column))


def redact(text: str, ranks: Mapping[str, int] = _RANKS, label: str = "[SECRET]") -> str:
    """The text with every span, overlapping ones together, replaced by a label."""
    parts, at = [], 0
    for start, end in _joined(find_spans(text, ranks)):
        parts += text[at:start], label
        at = end
    return "".join(parts) + text[at:]


def _joined(spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    start = end = -1
    for _, a, b in spans:
        if a >= end:
            if end > 0:
                yield start, end
            start = a
        end = max(end, b)
    if end > 0:
        yield start, end


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with the ``spans`` of secrets in its whole text.

    The words of all rows are counted first, to tell plain words from
    credentials.  Null and empty texts have no spans.  Repeated rows are scanned
    alike; other columns are ignored.
    """
    ranks = _shared_ranks(docs, text_column)

    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, ranks.value)] for t in texts])

    spans = F.pandas_udf(listed, "array<struct<kind:string,start:int,end:int>>")
    return docs.select(id_column, spans(F.coalesce(text_column, F.lit(""))).alias("spans"))


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``[SECRET]``; null texts and other columns stay."""
    ranks = _shared_ranks(docs, text_column)

    def hidden(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, ranks.value) for t in texts], dtype=object)

    text, redacted = F.col(text_column), F.pandas_udf(hidden, "string")
    return docs.withColumn(text_column, F.when(text.isNotNull(), redacted(F.coalesce(text, F.lit("")))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of each known form, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
