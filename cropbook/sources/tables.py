"""Read the named tables of a folder: ``<folder>/<name>.parquet`` or ``<folder>/<name>/``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    local = folder.removeprefix("file:")
    if "://" in folder and not folder.startswith("file:"):
        return f"{folder}/{name}.parquet"
    if os.path.exists(f"{local}/{name}.parquet"):
        return f"{folder}/{name}.parquet"
    return f"{folder}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
