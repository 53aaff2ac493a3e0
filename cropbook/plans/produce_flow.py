"""Jobs over stored facts that follow produce to buyers, losses, corrections and recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropbook.operators import produce_flow as P
from cropbook.sources.tables import Tables


def buyer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group-sales buyer's monthly purchases by channel: VIP, catering and gift."""
    return P.buyer_sales(Tables(spark, tables_dir).movement_lines)


def produce_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each farm loses per month and product, from field waste to transport, against its harvest."""
    t = Tables(spark, tables_dir)
    return P.produce_loss(t.harvest_lines, t.movement_lines)


def resubmission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What farms changed when they submitted again on the same day, left-out products included."""
    t = Tables(spark, tables_dir)
    return P.resubmission_changes(t.file_ledger, t.harvest_lines, t.movement_lines, t.forecast_lines)


def supply_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all farms together expect to deliver per day and product, by their newest forecasts."""
    return P.supply_outlook(Tables(spark, tables_dir).forecast_lines)


def stock_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when the produce in each farm's stores has been lying there."""
    return P.stock_by_age(Tables(spark, tables_dir).movement_lines)


def trace_recalled_produce(spark: SparkSession, tables_dir: str, farm: str = "北京",
                           stamp: str = "2016041500") -> DataFrame:
    """Every place a farm's produce may have reached through transfers, with the sales orders to call back."""
    return P.trace_produce(Tables(spark, tables_dir).movement_lines, farm, stamp)
