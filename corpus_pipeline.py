"""Prepare a corpus for training: drop toxic texts and copies, hide secrets, pack token sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.llm.exact_copies import drop_exact_copies
from cropbook.llm.packing import pack_documents
from cropbook.llm.secret_scan import redact_secrets
from cropbook.llm.shingle_join import drop_near_copies
from cropbook.llm.toxicity import drop_toxic, train_toxicity
from cropbook.session import store_rows
from cropbook.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier, learnt from the ``labels`` table, doesn't call toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def reject_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every text, white space aside."""
    return drop_exact_copies(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", reject_exact_copies),
    ("near copies", reject_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's rows are stored before the next reads them."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store_rows(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
