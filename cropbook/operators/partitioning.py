"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


SHEET_ROW_KEYS = ("path", "sheet_name", "row_no")


def spread_for_cpu(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows over the cluster's parallelism before CPU-heavy work.

    Only when the input arrives in fewer partitions than there are cores (a
    few large files or row groups); large inputs already split into many
    partitions are left as they are.  Apply it to a table scan: counting the
    partitions of a scan only plans the file splits.  Hashing on the given keys is
    deterministic, so a lost partition is rebuilt with the same rows, and a
    single file holding many rows is spread as well.
    """
    if not needs_spreading(df):
        return df
    return spread(df, *keys)


def needs_spreading(scan: DataFrame) -> bool:
    """True when a table scan yields fewer partitions than the cluster has cores."""
    return scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition over the cluster's parallelism on the given keys."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
