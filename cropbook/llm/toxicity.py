"""Score texts for toxicity with a linear classifier that ignores which group a text names."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.sources.tables import read_table

#: Labelled rows to learn from, at most: the sample's features are fitted on one machine.
TRAINING_ROWS = 8_000
FEATURES = 1 << 20
CACHED_WORDS = 400_000
PENALTY = 2e-4
#: Weight of the squared score change when a text names another group.
SWAP_PENALTY = 1.0

#: Words for groups of people; a word is swapped for one of another group of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "citizens"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("africans", "europeans", "americans", "chinese", "mexicans", "indians"),
)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&$-_~|/\\"
_SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of the word and of its first four to six letters, which its inflected forms share."""
    word = word.lower().strip(PUNCTUATION)
    if not word:
        return ()
    stems = {word[:n] for n in (4, 5, 6) if len(word) > n}
    return tuple(crc32(x.encode()) % FEATURES for x in [word + " ", *stems])


def text_features(text: str) -> np.ndarray:
    found = {f for word in set(text.split()) for f in word_features(word)}
    return np.array(sorted(found), "i4")


def swap_identity(text: str) -> str | None:
    """The text with every group word swapped for another group's, or null if it names none."""
    words = text.split()
    bare = [w.strip(PUNCTUATION) for w in words]
    swapped = [w.replace(b, _SWAPS[b.lower()]) if b.lower() in _SWAPS else w for w, b in zip(words, bare)]
    return " ".join(swapped) if swapped != words else None


@dataclass(frozen=True)
class ToxicityModel:
    """``score = sigmoid(bias + sum of the weights of the features that a text has)``."""

    weights: dict[int, float]
    bias: float

    def score_column(self, text: Column) -> Column:
        """Scores from 0 to 1; higher means more likely toxic.  Null counts as empty."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, tuple[int, ...]] = {}
            for texts in batches:
                logits = []
                for text in texts:
                    words = set(text.split())
                    new = words.difference(known)
                    if len(known) + len(new) > CACHED_WORDS:
                        known.clear()
                        new = words
                    for word in new:
                        known[word] = tuple(f for f in word_features(word) if f in weights)
                    found = {f for features in map(known.__getitem__, words) if features for f in features}
                    logits.append(bias + sum(weights[f] for f in sorted(found)))
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, "f8"), -30, 30))))

        return score(F.coalesce(text, F.lit("")))


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[ends] - sums[ends - sizes]


def fit_model(features: list[np.ndarray], toxic: np.ndarray, swapped: list[np.ndarray | None],
              steps: int = 400) -> ToxicityModel:
    """Logistic regression with weights of zero or more, an L1 penalty and the swap penalty.

    Weights start at zero and a feature only enters if toxic texts have it more
    than twice as often as others, so neutral words can't add up in long texts.
    Without labels of both classes nothing tells toxic texts apart, and every
    text scores near 0.
    """
    y = np.asarray(toxic, "f8")
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, -6.0)
    counts = np.zeros((2, FEATURES), "i4")
    for found, label in zip(features, y):
        counts[int(label), found] += 1
    toxic_share, other_share = counts[1] / y.sum(), counts[0] / (len(y) - y.sum())
    used = np.flatnonzero((toxic_share > 2 * other_share) & (counts.sum(0) >= 3))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))

    def matrix(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [p[p >= 0] for p in (place[f] for f in lists)]
        return np.concatenate(kept) if kept else np.zeros(0, "i8"), np.array([len(k) for k in kept], "i8")

    (x, n), pairs = matrix(features), [i for i, s in enumerate(swapped) if s is not None]
    (xa, na), (xb, nb) = matrix([features[i] for i in pairs]), matrix([swapped[i] for i in pairs])
    row_of, pair_a, pair_b = (np.repeat(np.arange(len(k)), k) for k in (n, na, nb))
    w, bias, ahead, ahead_bias, t = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0, 1.0
    step = 4.0 / (1 + np.mean(n) + 8 * SWAP_PENALTY * (np.mean(na) if pairs else 0))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(ahead_bias + _row_sums(ahead[x], n), -30, 30)))
        gradient = np.bincount(x, (p - y)[row_of], len(used)) / len(y)
        if pairs:
            change = 2 * SWAP_PENALTY * (_row_sums(ahead[xa], na) - _row_sums(ahead[xb], nb)) / len(pairs)
            gradient += np.bincount(xa, change[pair_a], len(used)) - np.bincount(xb, change[pair_b], len(used))
        new = np.maximum(0, ahead - step * (gradient + PENALTY))
        new_bias = ahead_bias - step * np.mean(p - y)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, ahead_bias = new + (t - 1) / t_new * (new - w), new_bias + (t - 1) / t_new * (new_bias - bias)
        w, bias, t = new, new_bias, t_new
    return ToxicityModel({int(used[i]): float(w[i]) for i in np.flatnonzero(w)}, float(bias))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _features(texts: pd.Series) -> pd.DataFrame:
    swapped = [swap_identity(t) for t in texts]
    return pd.DataFrame({"own": [text_features(t) for t in texts],
                         "swapped": [None if s is None else text_features(s) for s in swapped]})


def train_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on labelled documents outside the held-out fifth.

    At most ``training_rows`` labels, picked by a hash of the id, are used, so
    what the driver gathers is bounded.  Rows without a label are skipped.
    With no labels, or one class only, every text scores near 0, so none is dropped.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    features = F.pandas_udf(_features, "struct<own:array<int>,swapped:array<int>>")
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", features("text").alias("f")).select("doc_id", "toxic", "f.*")
            .toArrow().sort_by("doc_id"))
    as_arrays = lambda name: [x.values.to_numpy() if x.is_valid else None for x in rows[name]]
    return fit_model(as_arrays("own"), rows["toxic"].to_numpy(), as_arrays("swapped"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold; all columns stay as they are."""
    return docs.where(model.score_column(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every row of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        model.score_column(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
