"""Relational databases: read catalogues and facts, append ingest output.

Reads are split into parallel range queries on a numeric column when one is
given; writes go in batches of ``batchsize`` rows per executor connection.
A JDBC append is not atomic across partitions: a failed append can leave part
of its rows, so the store's ledger-last protocol should be applied to the
exported tables as well (export the facts first, the ledger last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_sql_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   partition_column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table or ``(subquery) alias`` of a database, read in parallel when partitioned."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_sql_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Append rows to a database table in batches of ``batch_size``."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
