"""Where produce goes: sales to buyers, losses, stores, forecasts, changed submissions and recalls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropbook.functions import names
from cropbook.functions.cells import trim_text
from cropbook.operators import report as R
from cropbook.session import store_rows
from cropbook.templates import FARM_SUFFIX

SUM = R.SUM_TYPE
CHANNELS = ("vip", "catering", "gift")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
LOSSES = ("harvest_kg", "waste_kg", "expired_kg", "transfer_loss_kg")
COMPARED = ("harvest_kg", "premium_stock_kg", "premium_out_kg", "commercial_stock_kg", "commercial_out_kg",
            "forecast_kg")


def _present(text: str) -> Column:
    return F.when(F.col(text) != "", F.col(text))


def buyer_sales(movements: DataFrame) -> DataFrame:
    """Each group-sales buyer's purchases per month and channel, from a day's latest submissions.

    Quantities that are null or 0 are no sale; null and blank names are one buyer, null.
    The window that finds the latest stamp covers one farm's lines of one product and day.
    """
    lines = R.count_once(
        movements.where(F.col("sheet_no") == 9)
        .select("row_id", "farm", "stamp", F.rtrim("product_code").alias("product_code"), "sales_order_no",
                *[f"{c}_kg" for c in CHANNELS], *[f"{c}_buyer" for c in CHANNELS]))
    same_day = Window.partitionBy("farm", "product_code", F.substring("stamp", 1, 8))
    latest = (lines.withColumn("date", names.stamp_to_date("stamp")).where(F.col("date").isNotNull())
              .withColumn("last", F.max("stamp").over(same_day)).where(F.col("stamp") == F.col("last")))
    sales = latest.select("date", "sales_order_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_kg").alias("kg"), F.col(f"{c}_buyer").alias("buyer"))
        for c in CHANNELS])).alias("sale")).select("date", "sales_order_no", "sale.*").where(F.col("kg") != 0)
    return (sales.withColumn("buyer", trim_text("buyer")).withColumn("buyer", _present("buyer"))
            .groupBy("buyer", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(*[F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("kg"))), F.lit(0)).cast(SUM).alias(f"{c}_kg")
                   for c in CHANNELS],
                 F.count_distinct(_present("sales_order_no")).alias("orders")))


def produce_loss(harvest: DataFrame, movements: DataFrame) -> DataFrame:
    """Waste, expiry and transport loss per farm, month and product, beside the harvest.

    Per farm, product, day and sheet the latest submission counts.  Lines are summed per
    submission first, so only sums are compared and shuffled.
    """
    grown = R.count_once(harvest.select("row_id", "farm", "stamp", "product_code", "harvest_kg", "residue_kg"))
    moved = R.count_once(movements.where(F.col("sheet_no").isin(3, 4, 5, 7)).select(
        "row_id", "farm", "stamp", "product_code", "sheet_no", "residue_kg", "expired_kg", "transfer_loss_kg"))
    sheet = F.col("sheet_no")
    lines = (grown.withColumn("sheet_no", F.lit(1)).withColumnRenamed("residue_kg", "waste_kg")
             .unionByName(moved.select(
                 "row_id", "farm", "stamp", "product_code", "sheet_no",
                 F.when(sheet == 3, F.col("residue_kg")).alias("waste_kg"),
                 F.when(sheet == 4, F.col("expired_kg")).alias("expired_kg"),
                 F.when(sheet.isin(5, 7), F.col("transfer_loss_kg")).alias("transfer_loss_kg")),
                 allowMissingColumns=True)
             .withColumn("product_code", F.rtrim("product_code"))
             .withColumn("date", names.stamp_to_date("stamp")).where(F.col("date").isNotNull()))
    keys = ("farm", "product_code", "date", "sheet_no")
    latest = (lines.groupBy(*keys, "stamp").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LOSSES])
              .groupBy(*keys).agg(F.max(F.struct("stamp", *LOSSES)).alias("last")))
    totals = (latest.groupBy("farm", F.date_format("date", "yyyy-MM").alias("month"), "product_code")
              .agg(*[F.sum(f"last.{c}").cast(SUM).alias(c) for c in LOSSES]))
    lost = (F.col("waste_kg") + F.col("expired_kg") + F.col("transfer_loss_kg")).cast(SUM)
    return totals.withColumn("lost_kg", lost).withColumn("loss_share", F.when(
        F.col("harvest_kg") > 0, F.col("lost_kg").cast("double") / F.col("harvest_kg").cast("double")))


def resubmission_changes(ledger: DataFrame, harvest: DataFrame, movements: DataFrame,
                         forecast: DataFrame) -> DataFrame:
    """Figures that differ between a farm's submission and its previous one of the same day.

    Each submission's figures are handed to itself as new and to its successor as old, and
    one aggregation brings both together; a product that either left out has nulls there.
    """
    same_day = Window.partitionBy("farm", F.substring("stamp", 1, 8)).orderBy("stamp")
    pairs = (ledger.select("farm", "stamp").distinct()
             .withColumn("previous_stamp", F.lag("stamp").over(same_day))
             .where(F.col("previous_stamp").isNotNull()))
    figures = R.sum_harvest_per_submission(harvest).unionByName(
        R.build_submission_summary(movements, forecast).select("farm", "stamp", "product_code", *COMPARED[1:]),
        allowMissingColumns=True)
    new = figures.join(pairs, ["farm", "stamp"]).select(
        "farm", "stamp", "previous_stamp", "product_code", *[F.col(m).alias(f"new_{m}") for m in COMPARED])
    old = figures.withColumnRenamed("stamp", "previous_stamp").join(pairs, ["farm", "previous_stamp"]).select(
        "farm", "stamp", "previous_stamp", "product_code", *[F.col(m).alias(f"old_{m}") for m in COMPARED])
    both = (new.unionByName(old, allowMissingColumns=True)
            .groupBy("farm", "stamp", "previous_stamp", "product_code")
            .agg(*[F.max(f"{side}_{m}").alias(f"{side}_{m}") for m in COMPARED for side in ("old", "new")]))
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_kg"), F.col(f"new_{m}").alias("new_kg"))
        for m in COMPARED])).alias("m")
    return (both.select("farm", "stamp", "product_code", "previous_stamp", measures)
            .select("farm", "stamp", "product_code", "m.measure", "previous_stamp", "m.old_kg", "m.new_kg")
            .where(F.coalesce("old_kg", F.lit(0)) != F.coalesce("new_kg", F.lit(0))))


def supply_outlook(forecast: DataFrame) -> DataFrame:
    """What all farms together expect to deliver per day and product, by their newest forecasts.

    Each line is dealt out over the days it speaks of: one to five days ahead, and the
    weekdays of the next calendar week.  A later submission replaces only the days it
    has a forecast for, so a product it leaves out keeps its earlier one.
    """
    quantities = [f"day{n}_kg" for n in range(1, 6)] + [f"{day}_kg" for day in WEEKDAYS]
    lines = (R.count_once(forecast.select("row_id", "farm", "stamp", F.rtrim("product_code").alias("product_code"),
                                          *quantities))
             .withColumn("date", names.stamp_to_date("stamp")).where(F.col("date").isNotNull()))
    monday = F.next_day("date", "Mon")
    # A Sunday's forecast for tomorrow is also next week's Monday.
    on_monday = F.when(F.col("day1_kg").isNull() | (F.date_add("date", 1) != monday), F.col("mon_kg"))
    targets = ([(F.date_add("date", n), F.col(f"day{n}_kg")) for n in range(1, 6)]
               + [(F.date_add(monday, n), F.col(f"{day}_kg") if n else on_monday) for n, day in enumerate(WEEKDAYS)])
    dealt = (lines.select("farm", "stamp", "product_code", F.explode(F.array(*[
        F.struct(day.alias("target_date"), kg.alias("kg")) for day, kg in targets])).alias("t"))
        .select("farm", "stamp", "product_code", "t.*").where(F.col("kg").isNotNull()))
    keys = ("farm", "product_code", "target_date")
    newest = (dealt.groupBy(*keys, "stamp").agg(F.sum("kg").cast(SUM).alias("kg"))
              .groupBy(*keys).agg(F.max(F.struct("stamp", "kg")).alias("newest")))
    return newest.groupBy("target_date", "product_code").agg(
        F.sum("newest.kg").cast(SUM).alias("forecast_kg"), F.count(F.lit(1)).alias("farms"))


def stock_by_age(movements: DataFrame) -> DataFrame:
    """What each farm's stores still hold, by the day it came in, if the oldest always leaves first.

    Nothing is replayed day by day.  What is left in the end is the largest surplus of inflow
    over outflow that any last stretch of days has, and it consists of the newest arrivals.
    The windows run over one row per day of a farm's product.
    """
    lines = R.count_once(movements.where(F.col("sheet_no").isin(4, 6)).select(
        "row_id", "farm", "sheet_no", F.rtrim("product_code").alias("product_code"), "stamp", "opening_kg",
        "local_in_kg", "transfer_in_kg", "out_kg", "expired_kg"))
    kg = {c: F.coalesce(F.sum(c), F.lit(0)) for c in
          ("opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "expired_kg")}
    flows = {"opening": kg["opening_kg"], "came": kg["local_in_kg"] + kg["transfer_in_kg"],
             "left": kg["out_kg"] + kg["expired_kg"]}
    store = ("farm", "sheet_no", "product_code")
    days = (lines.withColumn("entry_date", names.stamp_to_date("stamp")).where(F.col("entry_date").isNotNull())
            .groupBy(*store, "entry_date", "stamp")
            .agg(*[F.greatest(flow, F.lit(0)).cast(SUM).alias(name) for name, flow in flows.items()])
            .groupBy(*store, "entry_date").agg(F.max(F.struct("stamp", *flows)).alias("last"))
            .select(*store, "entry_date", *[f"last.{name}" for name in flows]))
    whole = Window.partitionBy(*store)
    onwards = whole.orderBy(F.desc("entry_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = F.col("entry_date") == F.min("entry_date").over(whole)
    lots = days.withColumn("came", F.col("came") + F.when(first_day, F.col("opening")).otherwise(0))
    surplus = lots.withColumns({"surplus": F.sum(F.col("came") - F.col("left")).over(onwards),
                                "later": F.sum("came").over(onwards) - F.col("came")})
    rest = F.max("surplus").over(whole) - F.col("later")
    return (surplus.withColumn("left_kg", F.least("came", rest).cast(SUM)).where(F.col("left_kg") > 0)
            .select(*store, "entry_date", "left_kg"))


def _place(name: Column) -> Column:
    """A place's name without the farm suffix and outer white space; null if nothing is left."""
    cleaned = trim_text(F.replace(name, F.lit(FARM_SUFFIX), F.lit("")))
    return F.when(cleaned != "", cleaned)


def trace_produce(movements: DataFrame, farm: str, stamp: str) -> DataFrame:
    """Every place a farm's produce may have reached since a stamp, with the sales orders there.

    Each round follows the transfers that leave the places reached, or reached earlier, in
    the round before; it ends when a round changes nothing.  Rounds are stored, so a lost
    executor repeats one round at most.
    """
    sheet = F.col("sheet_no")
    sent = sheet.isin(10, 12) & (F.col("transfer_out_kg") > 0)
    received = sheet.isin(5, 7) & (F.col("transfer_in_kg") > 0)
    lines = movements.withColumn("product_code", F.rtrim("product_code")).withColumn("farm", _place(F.col("farm")))
    transfers = store_rows(
        lines.where((sent | received) & (F.col("stamp") >= stamp))
        .select("product_code", F.when(sent, F.col("farm")).otherwise(_place(F.col("origin"))).alias("place"),
                F.when(sent, _place(F.col("destination"))).otherwise(F.col("farm")).alias("next_place"), "stamp")
        .dropna().distinct(), "transfers")
    reached = store_rows(lines.select("product_code", _place(F.lit(farm)).alias("place"),
                                      F.lit(stamp).alias("first_stamp")).distinct(), "reached")
    changed = reached
    while not changed.isEmpty():
        arrivals = (transfers.join(changed, ["product_code", "place"])
                    .where(F.col("stamp") >= F.col("first_stamp"))
                    .groupBy("product_code", F.col("next_place").alias("place")).agg(F.min("stamp").alias("arrival")))
        changed = store_rows(
            arrivals.join(reached, ["product_code", "place"], "left")
            .where(F.col("first_stamp").isNull() | (F.col("arrival") < F.col("first_stamp")))
            .select("product_code", "place", F.col("arrival").alias("first_stamp")), "arrivals")
        reached = store_rows(reached.unionByName(changed).groupBy("product_code", "place")
                             .agg(F.min("first_stamp").alias("first_stamp")), "reached")
    orders = (lines.where(sheet.isin(9, 13) & (F.col("sales_order_no") != ""))
              .select("product_code", F.col("farm").alias("place"), "stamp", "sales_order_no"))
    called_back = (orders.join(reached, ["product_code", "place"]).where(F.col("stamp") >= F.col("first_stamp"))
                   .groupBy("product_code", "place")
                   .agg(F.sort_array(F.collect_set("sales_order_no")).alias("sales_orders")))
    return (reached.join(called_back, ["product_code", "place"], "left")
            .withColumn("sales_orders", F.coalesce("sales_orders", F.array().cast("array<string>"))))
