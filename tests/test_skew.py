"""The report's harvest side when one farm and product hold a third of all lines."""

import random
from decimal import Decimal

import pandas as pd

from cropbook.operators import report as R


def brute_force(lines: pd.DataFrame) -> dict:
    """Latest stamp per farm and product within the day, summed over farms."""
    once = lines.drop_duplicates("row_id")
    day = once[once.stamp.between("2016041500", "2016041524")].copy()
    day["product_code"] = day.product_code.str.rstrip(" ")
    per_sub = day.groupby(["farm", "stamp", "product_code"], as_index=False).harvest_kg.sum()
    latest = per_sub.sort_values("stamp").groupby(["farm", "product_code"]).tail(1)
    return latest.groupby("product_code").harvest_kg.sum().to_dict()


def test_hot_key_report_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    farms = ["北京", "上海", "广州", "成都"]
    for i in range(6000):
        if i % 3 == 0:
            farm, code = "北京", "1007"
        else:
            farm, code = rng.choice(farms), f"{1000 + rng.randrange(1, 60):04d}"
        hour = rng.choice(["08", "12", "21", "24"])
        day = rng.choice(["20160415", "20160415", "20160414"])
        code = code + (" " if rng.random() < 0.05 else "")
        kg = Decimal(rng.randrange(-500, 50000)) / 1000
        rows.append((f"r{i}", farm, day + hour, code, kg))
    # Retried appends: some lines stored twice with the same row id.
    rows += [rows[i] for i in range(0, 6000, 97)]
    schema = "row_id string, farm string, stamp string, product_code string, harvest_kg decimal(18,3)"
    df = spark.createDataFrame(rows, schema).repartition(8)
    got = {r.product_code: r.harvest_kg for r in
           R.harvest_side(R.filter_day(df, "2016-04-15")).collect()}
    expected = brute_force(pd.DataFrame(rows, columns=["row_id", "farm", "stamp", "product_code",
                                                       "harvest_kg"]))
    assert got == expected
    assert "1007" in got
