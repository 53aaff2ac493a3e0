"""Reference SQL (DuckDB dialect) for the maintenance and check jobs."""

_DATE8 = ("CASE WHEN regexp_full_match(substr({s}, 1, 8), '[0-9]{{8}}') "
          "THEN CAST(try_strptime(substr({s}, 1, 8), '%Y%m%d') AS DATE) END")


def _date8(s: str) -> str:
    return _DATE8.format(s=s)


BACKFILL_HARVEST_DATE_SQL = f"""
SELECT row_id, file_id, stamp, farm, product_code, sheet, plot, {_date8('stamp')} AS harvest_date,
       picker, harvest_kg, residue_kg, production_order_no, area
FROM harvest_lines
"""

FIND_RETRIED_APPENDS_SQL = """
SELECT 'harvest_lines' AS table_name, row_id, count(*) AS copies FROM harvest_lines GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'movement_lines', row_id, count(*) FROM movement_lines GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'forecast_lines', row_id, count(*) FROM forecast_lines GROUP BY row_id HAVING count(*) > 1
"""

COMPACT_STORED_FACTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, {_date8('stamp')} AS report_date, count(*) AS rows_before,
       count(DISTINCT row_id) AS rows_after
FROM {table} GROUP BY ALL
""" for table in ("harvest_lines", "movement_lines", "forecast_lines"))

FARM_SUBMISSION_TIMELINE_SQL = f"""
SELECT farm, {_date8('stamp')} AS report_date, count(*) AS submissions, min(stamp) AS first_stamp,
       max(stamp) AS last_stamp
FROM file_ledger WHERE {_date8('stamp')} IS NOT NULL GROUP BY ALL
"""

LATE_UPLOAD_REPORT_SQL = """
WITH f AS (
  SELECT path, modified_at, regexp_extract(path, '[^/]*$') AS n FROM landing_files
), s AS (
  SELECT path, modified_at,
         CASE WHEN instr(n, '每') > 10 THEN substr(n, instr(n, '每') - 10, 10) END AS stamp
  FROM f
), v AS (
  SELECT *, CAST(floor((epoch(modified_at) - epoch(CAST(strptime(stamp, '%Y%m%d%H') AS TIMESTAMP)))
         / 3600) AS BIGINT) AS late_hours
  FROM s WHERE regexp_full_match(stamp, '[0-9]{10}') AND try_strptime(stamp, '%Y%m%d%H') IS NOT NULL
)
SELECT path, stamp, modified_at, late_hours FROM v WHERE late_hours >= 24
"""

_LATEST_HARVEST_BY_DAY = """
SELECT substr(stamp, 1, 8) AS d, farm, product_code, arg_max(harvest_kg, stamp) AS harvest_kg
FROM (SELECT farm, stamp, rtrim(product_code, ' ') AS product_code, sum(harvest_kg) AS harvest_kg
      FROM (SELECT DISTINCT ON (row_id) * FROM harvest_lines) GROUP BY ALL)
WHERE length(stamp) >= 10 AND substr(stamp, 9) BETWEEN '00' AND '24'
GROUP BY ALL
"""

FORECAST_ACCURACY_SQL = f"""
WITH fs AS (
  SELECT farm, stamp, product_code, sum(day1_kg) AS forecast_kg FROM forecast_lines GROUP BY ALL
), fl AS (
  SELECT farm, product_code, {_date8('min(stamp)')} + 1 AS target_date,
         arg_max(forecast_kg, stamp) AS forecast_kg
  FROM fs GROUP BY farm, product_code, substr(stamp, 1, 8)
), a AS (
  SELECT farm, product_code, {_date8('d')} AS target_date, harvest_kg AS actual_kg
  FROM ({_LATEST_HARVEST_BY_DAY})
)
SELECT fl.farm, fl.product_code, fl.target_date, CAST(fl.forecast_kg AS DECIMAL(38,3)) AS forecast_kg,
       CAST(a.actual_kg AS DECIMAL(38,3)) AS actual_kg,
       CAST(a.actual_kg - fl.forecast_kg AS DECIMAL(38,3)) AS error_kg
FROM fl JOIN a ON a.farm = fl.farm AND a.product_code = fl.product_code AND a.target_date = fl.target_date
WHERE fl.target_date IS NOT NULL
"""

TRANSFER_RECONCILIATION_SQL = """
WITH m AS (
  SELECT DISTINCT ON (row_id) * FROM movement_lines
  WHERE sheet_no IN (5, 7, 10, 12) AND transfer_no IS NOT NULL AND transfer_no <> ''
), s AS (
  SELECT transfer_no,
    CAST(coalesce(sum(CASE WHEN sheet_no IN (10, 12) THEN coalesce(transfer_out_kg, 0) END), 0) AS DECIMAL(38,3)) AS sent_kg,
    CAST(coalesce(sum(CASE WHEN sheet_no IN (5, 7) THEN coalesce(transfer_in_kg, 0) END), 0) AS DECIMAL(38,3)) AS received_kg,
    CAST(coalesce(sum(CASE WHEN sheet_no IN (5, 7) THEN coalesce(transfer_loss_kg, 0) END), 0) AS DECIMAL(38,3)) AS loss_kg
  FROM m GROUP BY transfer_no
)
SELECT *, CAST(sent_kg - received_kg - loss_kg AS DECIMAL(38,3)) AS gap_kg FROM s
"""

STOCK_CARRYOVER_CHECK_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (row_id) * FROM movement_lines WHERE sheet_no IN (4, 6)
), s AS (
  SELECT farm, stamp, product_code, sheet_no, sum(coalesce(opening_kg, 0)) AS opening_kg,
         sum(coalesce(closing_kg, 0)) AS closing_kg
  FROM m GROUP BY ALL
), l AS (
  SELECT farm, product_code, sheet_no, {_date8('stamp')} AS report_date, stamp, opening_kg, closing_kg
  FROM s
), k AS (
  SELECT farm, product_code, sheet_no, report_date, arg_max(opening_kg, stamp) AS opening_kg,
         arg_max(closing_kg, stamp) AS closing_kg
  FROM l WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT t.farm, t.product_code, t.sheet_no, t.report_date,
       CAST(p.closing_kg AS DECIMAL(38,3)) AS previous_closing_kg,
       CAST(t.opening_kg AS DECIMAL(38,3)) AS opening_kg,
       CAST(t.opening_kg - p.closing_kg AS DECIMAL(38,3)) AS diff_kg
FROM k t JOIN k p ON p.farm = t.farm AND p.product_code = t.product_code
  AND p.sheet_no = t.sheet_no AND p.report_date = t.report_date - 1
"""

SHEET_TOTAL_MISMATCH_SQL = """
WITH m AS (SELECT DISTINCT ON (row_id) * FROM movement_lines WHERE sheet_no IN (2, 8, 11)),
t AS (
  SELECT row_id, sheet_no, farm, stamp, product_code,
    CAST(CASE sheet_no
      WHEN 2 THEN coalesce(premium1_kg, 0) + coalesce(premium2_kg, 0) + coalesce(premium3_kg, 0)
      WHEN 8 THEN coalesce(picked_out_kg, 0) + coalesce(group_out_kg, 0) + coalesce(transfer_out_kg, 0)
      ELSE coalesce(direct_out_kg, 0) + coalesce(transfer_out_kg, 0) END AS DECIMAL(38,3)) AS parts_kg,
    CAST(CASE sheet_no WHEN 2 THEN coalesce(processed_kg, 0) ELSE coalesce(out_kg, 0) END
      AS DECIMAL(38,3)) AS total_kg
  FROM m
)
SELECT *, CAST(total_kg - parts_kg AS DECIMAL(38,3)) AS diff_kg FROM t WHERE parts_kg <> total_kg
"""

MONTHLY_FARM_HARVEST_SQL = f"""
SELECT l.farm, strftime({_date8('l.d')}, '%Y-%m') AS month, c.category_name,
       CAST(sum(l.harvest_kg) AS DECIMAL(38,3)) AS harvest_kg
FROM ({_LATEST_HARVEST_BY_DAY}) l
JOIN products p ON p.product_code = l.product_code
JOIN categories c ON c.category_id = p.category_id
WHERE {_date8('l.d')} IS NOT NULL
GROUP BY ALL
"""

MISSING_SUBMISSIONS_SQL = f"""
WITH d AS (
  SELECT farm, {_date8('stamp')} AS report_date, max(stamp) AS last_stamp
  FROM file_ledger WHERE {_date8('stamp')} IS NOT NULL GROUP BY ALL
)
SELECT p.farm, CAST(p.report_date + 1 AS DATE) AS report_date, p.last_stamp
FROM d p
WHERE p.report_date + 1 <= (SELECT max(report_date) FROM d)
  AND NOT EXISTS (SELECT 1 FROM d n WHERE n.farm = p.farm AND n.report_date = p.report_date + 1)
"""

PRODUCT_STOCK_TREND_SQL = """
WITH mv AS (
  SELECT DISTINCT ON (row_id) * FROM movement_lines WHERE sheet_no IN (2, 3, 4, 6, 8, 11)
), parts AS (
  SELECT farm, stamp, product_code,
         CASE WHEN sheet_no = 4 THEN coalesce(closing_kg, 0) ELSE 0 END AS ps,
         CASE WHEN sheet_no = 6 THEN coalesce(closing_kg, 0) ELSE 0 END AS cs
  FROM mv
  UNION ALL SELECT farm, stamp, product_code, 0, 0 FROM forecast_lines
), s AS (
  SELECT substr(stamp, 1, 8) AS d, farm, stamp, product_code, sum(ps) AS ps, sum(cs) AS cs
  FROM parts WHERE length(stamp) >= 10 AND substr(stamp, 9) BETWEEN '00' AND '24' GROUP BY ALL
), l AS (
  SELECT d, farm, product_code, arg_max(ps, stamp) AS ps, arg_max(cs, stamp) AS cs FROM s GROUP BY ALL
), t AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END
           AS report_date, product_code,
         CAST(sum(ps) AS DECIMAL(38,3)) AS premium_stock_kg, CAST(sum(cs) AS DECIMAL(38,3)) AS commercial_stock_kg
  FROM l GROUP BY ALL
)
SELECT report_date, product_code, premium_stock_kg, commercial_stock_kg,
  CAST(premium_stock_kg - lag(premium_stock_kg) OVER (PARTITION BY product_code ORDER BY report_date)
       AS DECIMAL(38,3)) AS premium_stock_change_kg,
  CAST(commercial_stock_kg - lag(commercial_stock_kg) OVER (PARTITION BY product_code ORDER BY report_date)
       AS DECIMAL(38,3)) AS commercial_stock_change_kg
FROM t WHERE report_date IS NOT NULL
"""


def _side(sheet: int, column: str) -> str:
    return f"coalesce(sum({column}) FILTER (sheet_no = {sheet}), 0)"


_SHEET_PAIRS = (
    ("premium processed", _side(2, "processed_kg"), _side(4, "local_in_kg")),
    ("commercial processed", _side(3, "processed_kg"), _side(6, "local_in_kg")),
    ("premium received", _side(5, "transfer_in_kg"), _side(4, "transfer_in_kg")),
    ("commercial received", _side(7, "transfer_in_kg"), _side(6, "transfer_in_kg")),
    ("premium out", _side(8, "out_kg"), _side(4, "out_kg")),
    ("commercial out", _side(11, "out_kg"), _side(6, "out_kg")),
    ("group sales", f"{_side(9, 'vip_kg')} + {_side(9, 'catering_kg')} + {_side(9, 'gift_kg')}",
     _side(8, "group_out_kg")),
    ("premium sent", _side(10, "transfer_out_kg"), _side(8, "transfer_out_kg")),
    ("commercial sent", _side(12, "transfer_out_kg"), _side(11, "transfer_out_kg")),
    ("direct sales", _side(13, "direct_out_kg"), _side(11, "direct_out_kg")),
)

CROSS_SHEET_CHECK_SQL = "WITH l AS (SELECT DISTINCT ON (row_id) * FROM movement_lines)" + "\nUNION ALL\n".join(f"""
SELECT farm, stamp, rtrim(product_code, ' ') AS product_code, '{name}' AS check_name, {first} AS first_kg,
       {second} AS second_kg, first_kg - second_kg AS diff_kg
FROM l GROUP BY 1, 2, 3 HAVING {first} <> {second}
""" for name, first, second in _SHEET_PAIRS)
