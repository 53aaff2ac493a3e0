"""Catalogue joins: product checks and name look-ups.

Catalogues do not grow with the facts, but their size is still checked before
a broadcast hint is given: the optimizer's size estimate of the side (an upper
bound built from file sizes) must be under the limit.  Above it the join is
left to the planner, and AQE picks broadcast or sort-merge from the sizes it
measures at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side hinted for broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of a DataFrame's size, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when the estimated size is under ``max_bytes``."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def join_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name; a null or unknown category drops the product.

    Category ids are unique in the catalogue, so the join never repeats a product.
    """
    cats = categories.select("category_id", "category_name")
    return (products.select("product_code", "product_name", "category_id")
            .join(broadcast_if_small(cats), "category_id", "inner")
            .select("product_code", "product_name", "category_id", "category_name"))


def catalogue_codes(df: DataFrame) -> DataFrame:
    """Distinct codes of a catalogue, for semi joins that never multiply rows."""
    return df.select("product_code").where(F.col("product_code").isNotNull()).distinct()


def semi_join_codes(rows: DataFrame, catalogue: DataFrame, code: str = "product_code") -> DataFrame:
    """Rows whose code equals a catalogue code exactly."""
    codes = broadcast_if_small(catalogue_codes(catalogue).withColumnRenamed("product_code", code))
    return rows.join(codes, code, "left_semi").select(*rows.columns)


def named_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per categorised product code with its product and category names."""
    return (join_product_categories(products, categories)
            .select("product_code", "product_name", "category_name")
            .dropDuplicates(["product_code"]))


def lookup_product_names(codes: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Names for each code; ``matched`` is false when no categorised entry exists."""
    names = broadcast_if_small(named_products(products, categories)
                               .withColumn("matched", F.lit(True)))
    return (codes.join(names, "product_code", "left")
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))))
