"""Reference SQL (DuckDB dialect) for the produce flow jobs."""

from cropbook.plans.report_sql import SUBMISSION_SUMMARY_SQL, SUM_HARVEST_PER_SUBMISSION_SQL

_DATE = ("CASE WHEN regexp_full_match(substr(stamp, 1, 8), '[0-9]{8}') "
         "THEN CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) END")
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

BUYER_SALES_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (row_id) *, rtrim(product_code, ' ') AS code, {_DATE} AS day FROM movement_lines WHERE sheet_no = 9
), latest AS (
  SELECT * FROM l WHERE day IS NOT NULL AND stamp = (
    SELECT max(stamp) FROM l o
    WHERE o.farm IS NOT DISTINCT FROM l.farm AND o.code IS NOT DISTINCT FROM l.code AND o.day = l.day)
), sales AS (
  SELECT vip_buyer AS buyer, day, sales_order_no, vip_kg, 0 AS catering_kg, 0 AS gift_kg FROM latest WHERE vip_kg <> 0
  UNION ALL
  SELECT catering_buyer, day, sales_order_no, 0, catering_kg, 0 FROM latest WHERE catering_kg <> 0
  UNION ALL
  SELECT gift_buyer, day, sales_order_no, 0, 0, gift_kg FROM latest WHERE gift_kg <> 0
)
SELECT nullif(trim(buyer, {_SPACE}), '') AS buyer, strftime(day, '%Y-%m') AS month,
       CAST(sum(vip_kg) AS DECIMAL(38,3)) AS vip_kg, CAST(sum(catering_kg) AS DECIMAL(38,3)) AS catering_kg,
       CAST(sum(gift_kg) AS DECIMAL(38,3)) AS gift_kg, count(DISTINCT nullif(sales_order_no, '')) AS orders
FROM sales GROUP BY 1, 2
"""

PRODUCE_LOSS_REPORT_SQL = f"""
WITH l AS (
  SELECT farm, stamp, product_code, 1 AS sheet_no, harvest_kg, residue_kg AS waste_kg, 0 AS expired_kg,
         0 AS transfer_loss_kg
  FROM (SELECT DISTINCT ON (row_id) * FROM harvest_lines)
  UNION ALL
  SELECT farm, stamp, product_code, sheet_no, 0, CASE WHEN sheet_no = 3 THEN residue_kg END,
         CASE WHEN sheet_no = 4 THEN expired_kg END, CASE WHEN sheet_no IN (5, 7) THEN transfer_loss_kg END
  FROM (SELECT DISTINCT ON (row_id) * FROM movement_lines WHERE sheet_no IN (3, 4, 5, 7))
), d AS (
  SELECT * REPLACE (rtrim(product_code, ' ') AS product_code), {_DATE} AS day FROM l WHERE {_DATE} IS NOT NULL
), latest AS (
  SELECT * FROM d QUALIFY stamp = max(stamp) OVER (PARTITION BY farm, product_code, day, sheet_no)
), t AS (
  SELECT farm, strftime(day, '%Y-%m') AS month, product_code,
         CAST(coalesce(sum(harvest_kg), 0) AS DECIMAL(38,3)) AS harvest_kg,
         CAST(coalesce(sum(waste_kg), 0) AS DECIMAL(38,3)) AS waste_kg,
         CAST(coalesce(sum(expired_kg), 0) AS DECIMAL(38,3)) AS expired_kg,
         CAST(coalesce(sum(transfer_loss_kg), 0) AS DECIMAL(38,3)) AS transfer_loss_kg
  FROM latest GROUP BY ALL
), s AS (
  SELECT *, CAST(waste_kg + expired_kg + transfer_loss_kg AS DECIMAL(38,3)) AS lost_kg FROM t
)
SELECT *, CASE WHEN harvest_kg > 0 THEN CAST(lost_kg AS DOUBLE) / CAST(harvest_kg AS DOUBLE) END AS loss_share FROM s
"""

RESUBMISSION_CHANGES_SQL = f"""
WITH summary AS ({SUBMISSION_SUMMARY_SQL}), figures AS (
  SELECT farm, stamp, product_code, 'harvest_kg' AS measure, harvest_kg AS kg FROM ({SUM_HARVEST_PER_SUBMISSION_SQL})
  UNION ALL
  SELECT farm, stamp, product_code, measure, kg FROM (
    UNPIVOT (SELECT * EXCLUDE (premium_processed_kg, commercial_processed_kg) FROM summary)
    ON premium_stock_kg, premium_out_kg, commercial_stock_kg, commercial_out_kg, forecast_kg
    INTO NAME measure VALUE kg)
), pairs AS (
  SELECT farm, stamp, (SELECT max(p.stamp) FROM file_ledger p WHERE p.farm = s.farm AND p.stamp < s.stamp
                       AND substr(p.stamp, 1, 8) = substr(s.stamp, 1, 8)) AS previous_stamp
  FROM (SELECT DISTINCT farm, stamp FROM file_ledger) s
), old AS (
  SELECT p.farm, p.stamp, p.previous_stamp, f.product_code, f.measure, f.kg
  FROM pairs p JOIN figures f ON f.farm = p.farm AND f.stamp = p.previous_stamp
), new AS (
  SELECT p.farm, p.stamp, p.previous_stamp, f.product_code, f.measure, f.kg
  FROM pairs p JOIN figures f ON f.farm = p.farm AND f.stamp = p.stamp WHERE p.previous_stamp IS NOT NULL
)
SELECT farm, stamp, product_code, measure, previous_stamp, old.kg AS old_kg, new.kg AS new_kg
FROM old FULL JOIN new USING (farm, stamp, product_code, measure, previous_stamp)
WHERE coalesce(old.kg, 0) <> coalesce(new.kg, 0)
"""

_WEEK = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_TARGETS = "\n  UNION ALL ".join(
    [f"SELECT farm, code, stamp, day + {n} AS target_date, day{n}_kg AS kg FROM l" for n in range(1, 6)]
    + [f"SELECT farm, code, stamp, day + CAST({n} + 8 - isodow(day) AS INTEGER), {name}_kg FROM l"
       + (" WHERE day1_kg IS NULL OR isodow(day) <> 7" if name == "mon" else "") for n, name in enumerate(_WEEK)])

SUPPLY_OUTLOOK_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (row_id) *, rtrim(product_code, ' ') AS code, CAST({_DATE} AS DATE) AS day
  FROM forecast_lines WHERE {_DATE} IS NOT NULL
), t AS (
  SELECT * FROM ({_TARGETS}) WHERE kg IS NOT NULL
  QUALIFY stamp = max(stamp) OVER (PARTITION BY farm, code, target_date)
)
SELECT CAST(target_date AS DATE) AS target_date, code AS product_code,
       CAST(sum(kg) AS DECIMAL(38,3)) AS forecast_kg, count(DISTINCT farm) AS farms
FROM t GROUP BY ALL
"""


def _place(column: str) -> str:
    return f"nullif(trim(replace({column}, '农场', ''), {_SPACE}), '')"


TRACE_RECALLED_PRODUCE_SQL = f"""
WITH RECURSIVE l AS (
  SELECT *, rtrim(product_code, ' ') AS code, {_place('farm')} AS place FROM movement_lines
), sends AS (
  SELECT code, place AS sender, {_place('destination')} AS receiver, stamp FROM l
  WHERE sheet_no IN (10, 12) AND transfer_out_kg > 0
  UNION
  SELECT code, {_place('origin')}, place, stamp FROM l WHERE sheet_no IN (5, 7) AND transfer_in_kg > 0
), arrivals AS (
  SELECT DISTINCT code, '北京' AS place, '2016041500' AS stamp FROM l
  UNION
  SELECT s.code, s.receiver, s.stamp FROM arrivals a
  JOIN sends s ON s.code = a.code AND s.sender = a.place AND s.stamp >= a.stamp WHERE s.receiver IS NOT NULL
), reached AS (
  SELECT code, place, min(stamp) AS first_stamp FROM arrivals GROUP BY ALL
)
SELECT r.code AS product_code, r.place, r.first_stamp,
       coalesce(list_sort(list(DISTINCT l.sales_order_no) FILTER (l.sales_order_no IS NOT NULL)), []) AS sales_orders
FROM reached r LEFT JOIN l ON l.code = r.code AND l.place = r.place AND l.sheet_no IN (9, 13)
  AND l.sales_order_no <> '' AND l.stamp >= r.first_stamp
GROUP BY ALL
"""
