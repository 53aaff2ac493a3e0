from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from cropbook.operators import produce_flow as F
from cropbook.plans import produce_flow as P
from cropbook.plans import produce_flow_sql as S
from cropbook.sources.tables import Tables
from tests.helpers import assert_same

CASES = [
    (P.buyer_sales, S.BUYER_SALES_SQL),
    (P.produce_loss_report, S.PRODUCE_LOSS_REPORT_SQL),
    (P.resubmission_changes, S.RESUBMISSION_CHANGES_SQL),
    (P.supply_outlook, S.SUPPLY_OUTLOOK_SQL),
    (P.trace_recalled_produce, S.TRACE_RECALLED_PRODUCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_reference_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same(job(spark, tables), tables, sql)


def _transfers(spark, rows):
    """Movement lines of (sheet, farm, other place or order, stamp), all of one product."""
    columns = ("product_code string, sheet_no int, farm string, stamp string, destination string, origin string, "
               "transfer_out_kg decimal(18,3), transfer_in_kg decimal(18,3), sales_order_no string")
    one = Decimal(1)
    return spark.createDataFrame([
        ("1001 ", sheet, farm, stamp, other if sheet == 10 else None, other if sheet == 5 else None,
         one if sheet == 10 else None, one if sheet == 5 else None, other if sheet == 9 else None)
        for sheet, farm, other, stamp in rows], columns)


def test_a_recall_follows_time_and_circles(spark):
    rows = _transfers(spark, [
        (10, "A", "B农场", "2016041502"), (5, "C", " B ", "2016041503"), (10, "C", "A", "2016041504"),
        (10, "B", "D", "2016041501"),  # left before the produce came
        (10, "A", "E", "2016041509"), (10, "C", "E", "2016041505"),  # the longer way is the earlier one
        (9, "E", "S-2", "2016041506"), (9, "E", "S-1", "2016041507"), (9, "E", "S-0", "2016041504")])
    got = {r.place: (r.first_stamp, r.sales_orders) for r in F.trace_produce(rows, "A农场", "2016041500").collect()}
    assert got == {"A": ("2016041500", []), "B": ("2016041502", []), "C": ("2016041503", []),
                   "E": ("2016041505", ["S-1", "S-2"])}


def _oldest_first(rows):
    """What is left of each day's lot, by replaying every store day by day."""
    submitted = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for r in {r.row_id: r for r in rows if r.sheet_no in (4, 6)}.values():
        try:
            day = datetime.strptime(r.stamp[:8], "%Y%m%d").date()
        except ValueError:
            continue
        flows = submitted[r.farm, r.sheet_no, r.product_code.rstrip(" "), day][r.stamp]
        for i, parts in enumerate(((r.opening_kg,), (r.local_in_kg, r.transfer_in_kg), (r.out_kg, r.expired_kg))):
            flows[i] += sum(p or 0 for p in parts)
    stores = defaultdict(dict)
    for (*store, day), stamps in submitted.items():
        stores[tuple(store)][day] = [max(0, kg) for kg in stamps[max(stamps)]]
    left = {}
    for store, days in stores.items():
        lots = {}
        for day in sorted(days):
            opening, came, out = days[day]
            lots[day] = came + (0 if lots else opening)
            for lot in sorted(lots):
                taken = min(lots[lot], out)
                lots[lot], out = lots[lot] - taken, out - taken
        left |= {(*store, day): kg for day, kg in lots.items() if kg > 0}
    return left


def test_stores_empty_the_oldest_lots_first(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = Tables(spark, tables).movement_lines.collect()
        got = {tuple(r)[:4]: r.left_kg for r in P.stock_by_age(spark, tables).collect()}
        assert got and got == _oldest_first(rows)
