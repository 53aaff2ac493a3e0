"""Maintenance jobs over stored facts: backfills and data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.functions.names import stamp_to_date
from cropbook.operators import checks
from cropbook.plans.store import FACT_TABLES, FactStore, VersionedTable
from cropbook.session import fresh_work_dir
from cropbook.sources.tables import Tables

HARVEST_COLUMNS = ("row_id", "file_id", "stamp", "farm", "product_code", "sheet", "plot",
                   "harvest_date", "picker", "harvest_kg", "residue_kg", "production_order_no",
                   "area")


def backfill_harvest_date(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rewrite every stored harvest line's date as the date of its stamp.

    A scan and a projection with no shuffle; repeated lines stay.  The result
    is published as a new version of the harvest table (``VersionedTable``),
    so readers switch from the old table to the new one at once.  Returns the
    published version read back.
    """
    harvest = Tables(spark, tables_dir).harvest_lines
    table = VersionedTable(spark, output or fresh_work_dir(spark, "harvest-lines"))
    table.publish(checks.backfill_harvest_date(harvest))
    return table.read().select(*HARVEST_COLUMNS)


def compact_stored_facts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the fact tables without the copies of retried appends, in few files per report day.

    Works on the warehouse that the ingest and the reports use, so they read the new
    files from then on.  Lines with different row ids all stay.  Returns the rows of each table
    and day before and after.
    """
    store = FactStore(spark, warehouse or fresh_work_dir(spark, "warehouse"), base_dir=tables_dir)
    counts = []

    def count_days(column: str) -> None:
        for name in FACT_TABLES:
            counts.append(store.read(name).groupBy(stamp_to_date("stamp").alias("report_date"))
                          .agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(name)))

    count_days("rows_before")
    store.compact()
    count_days("rows_after")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return merged.groupBy("table_name", "report_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")])


def find_retried_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids stored more than once, per fact table, with their number of copies."""
    t = Tables(spark, tables_dir)
    return checks.find_retried_appends({"harvest_lines": t.harvest_lines,
                                        "movement_lines": t.movement_lines,
                                        "forecast_lines": t.forecast_lines})


def farm_submission_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and day: number of submissions and first and last stamps."""
    return checks.farm_submission_timeline(Tables(spark, tables_dir).file_ledger)


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks that reached the landing folder 24 hours or more after their stamp."""
    return checks.late_uploads(Tables(spark, tables_dir).landing_files)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each farm's forecast for tomorrow against the harvest it reported the next day."""
    t = Tables(spark, tables_dir)
    return checks.forecast_accuracy(t.forecast_lines, t.harvest_lines)


def transfer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods sent and received per transfer number, with the unexplained gap."""
    return checks.transfer_reconciliation(Tables(spark, tables_dir).movement_lines)


def stock_carryover_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's opening stock against the previous day's closing stock."""
    return checks.stock_carryover(Tables(spark, tables_dir).movement_lines)


def sheet_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines whose typed sheet total differs from the sum of its parts."""
    return checks.sheet_total_mismatch(Tables(spark, tables_dir).movement_lines)


def cross_sheet_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions in which two sheets report the same kilograms differently."""
    return checks.cross_sheet_check(Tables(spark, tables_dir).movement_lines)


def monthly_farm_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily latest harvest rolled up to farm, month and product category."""
    t = Tables(spark, tables_dir)
    return checks.monthly_farm_harvest(t.harvest_lines, t.products, t.categories)


def missing_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farms that submitted on one day and not on the next."""
    return checks.missing_submissions(Tables(spark, tables_dir).file_ledger)


def product_stock_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing stock per product over all farms, with its day-over-day change."""
    t = Tables(spark, tables_dir)
    return checks.product_stock_trend(t.movement_lines, t.forecast_lines)
