"""Reference SQL (DuckDB dialect) for the report jobs at their default parameters.

Each statement reads the stored tables by name and states the job's result
independently of the DataFrame code, for comparison in tests.
"""

_DAY_LO = "'2016041500'"
_DAY_HI = "'2016041524'"

SUBMISSION_SUMMARY_SQL = """
WITH mv AS (
  SELECT DISTINCT ON (row_id) row_id, farm, stamp, product_code, sheet_no,
         processed_kg, closing_kg, out_kg
  FROM movement_lines WHERE sheet_no IN (2, 3, 4, 6, 8, 11)
), parts AS (
  SELECT farm, stamp, product_code,
         CASE WHEN sheet_no = 2 THEN coalesce(processed_kg, 0) ELSE 0 END AS premium_processed_kg,
         CASE WHEN sheet_no = 3 THEN coalesce(processed_kg, 0) ELSE 0 END AS commercial_processed_kg,
         CASE WHEN sheet_no = 4 THEN coalesce(closing_kg, 0) ELSE 0 END AS premium_stock_kg,
         CASE WHEN sheet_no = 8 THEN coalesce(out_kg, 0) ELSE 0 END AS premium_out_kg,
         CASE WHEN sheet_no = 6 THEN coalesce(closing_kg, 0) ELSE 0 END AS commercial_stock_kg,
         CASE WHEN sheet_no = 11 THEN coalesce(out_kg, 0) ELSE 0 END AS commercial_out_kg,
         0 AS forecast_kg
  FROM mv
  UNION ALL
  SELECT farm, stamp, product_code, 0, 0, 0, 0, 0, 0, coalesce(day1_kg, 0) FROM forecast_lines
)
SELECT farm, stamp, product_code,
       CAST(sum(premium_processed_kg) AS DECIMAL(38,3)) AS premium_processed_kg,
       CAST(sum(commercial_processed_kg) AS DECIMAL(38,3)) AS commercial_processed_kg,
       CAST(sum(premium_stock_kg) AS DECIMAL(38,3)) AS premium_stock_kg,
       CAST(sum(premium_out_kg) AS DECIMAL(38,3)) AS premium_out_kg,
       CAST(sum(commercial_stock_kg) AS DECIMAL(38,3)) AS commercial_stock_kg,
       CAST(sum(commercial_out_kg) AS DECIMAL(38,3)) AS commercial_out_kg,
       CAST(sum(forecast_kg) AS DECIMAL(38,3)) AS forecast_kg
FROM parts GROUP BY farm, stamp, product_code
"""

SUM_HARVEST_PER_SUBMISSION_SQL = """
SELECT farm, stamp, rtrim(product_code, ' ') AS product_code,
       CAST(sum(harvest_kg) AS DECIMAL(38,3)) AS harvest_kg
FROM (SELECT DISTINCT ON (row_id) * FROM harvest_lines)
GROUP BY farm, stamp, rtrim(product_code, ' ')
"""

LATEST_PER_FARM_PRODUCT_SQL = f"""
WITH s AS ({SUM_HARVEST_PER_SUBMISSION_SQL})
SELECT farm, product_code, max(stamp) AS stamp,
       CAST(arg_max(harvest_kg, stamp) AS DECIMAL(38,3)) AS harvest_kg
FROM s WHERE stamp BETWEEN {_DAY_LO} AND {_DAY_HI}
GROUP BY farm, product_code
"""

SUM_HARVEST_BY_PRODUCT_SQL = f"""
SELECT product_code, CAST(sum(harvest_kg) AS DECIMAL(38,3)) AS harvest_kg
FROM ({LATEST_PER_FARM_PRODUCT_SQL}) GROUP BY product_code
"""

SUM_STOCK_BY_PRODUCT_SQL = f"""
WITH s AS ({SUBMISSION_SUMMARY_SQL}),
latest AS (
  SELECT farm, product_code,
         arg_max(premium_processed_kg, stamp) AS premium_processed_kg,
         arg_max(commercial_processed_kg, stamp) AS commercial_processed_kg,
         arg_max(premium_stock_kg, stamp) AS premium_stock_kg,
         arg_max(premium_out_kg, stamp) AS premium_out_kg,
         arg_max(commercial_stock_kg, stamp) AS commercial_stock_kg,
         arg_max(commercial_out_kg, stamp) AS commercial_out_kg,
         arg_max(forecast_kg, stamp) AS forecast_kg
  FROM s WHERE stamp BETWEEN {_DAY_LO} AND {_DAY_HI}
  GROUP BY farm, product_code
)
SELECT product_code,
       CAST(sum(premium_processed_kg) AS DECIMAL(38,3)) AS premium_processed_kg,
       CAST(sum(commercial_processed_kg) AS DECIMAL(38,3)) AS commercial_processed_kg,
       CAST(sum(premium_stock_kg) AS DECIMAL(38,3)) AS premium_stock_kg,
       CAST(sum(premium_out_kg) AS DECIMAL(38,3)) AS premium_out_kg,
       CAST(sum(commercial_stock_kg) AS DECIMAL(38,3)) AS commercial_stock_kg,
       CAST(sum(commercial_out_kg) AS DECIMAL(38,3)) AS commercial_out_kg,
       CAST(sum(forecast_kg) AS DECIMAL(38,3)) AS forecast_kg
FROM latest GROUP BY product_code
"""

JOIN_PRODUCT_CATEGORIES_SQL = """
SELECT p.product_code, p.product_name, p.category_id, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id
"""

LEFT_JOIN_MEASURES_SQL = f"""
SELECT d.product_code, d.product_name, d.category_name, h.harvest_kg,
       s.premium_stock_kg, s.premium_out_kg, s.commercial_stock_kg, s.commercial_out_kg,
       s.forecast_kg
FROM ({JOIN_PRODUCT_CATEGORIES_SQL}) d
LEFT JOIN ({SUM_HARVEST_BY_PRODUCT_SQL}) h ON h.product_code = d.product_code
LEFT JOIN ({SUM_STOCK_BY_PRODUCT_SQL}) s ON s.product_code = d.product_code
"""

_MEASURES = ("harvest_kg", "premium_stock_kg", "premium_out_kg", "commercial_stock_kg",
             "commercial_out_kg", "forecast_kg")
_MEASURE_LIST = ", ".join(_MEASURES)
_MEASURE_SUM = " + ".join(_MEASURES)

ZERO_IF_NULL_SQL = f"""
SELECT product_code, {", ".join(f"CAST(coalesce({m}, 0) AS DECIMAL(38,3)) AS {m}" for m in _MEASURES)}
FROM ({LEFT_JOIN_MEASURES_SQL})
"""

FILTER_REPORTABLE_PRODUCTS_SQL = f"""
SELECT product_code, {_MEASURE_LIST} FROM ({LEFT_JOIN_MEASURES_SQL})
WHERE {_MEASURE_SUM} > 0
"""

DAILY_PRODUCT_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_code) AS INTEGER) AS seq,
       product_code, product_name, category_name, {_MEASURE_LIST}
FROM ({LEFT_JOIN_MEASURES_SQL})
WHERE {_MEASURE_SUM} > 0
"""

SORT_REPORT_SQL = f"SELECT * FROM ({DAILY_PRODUCT_REPORT_SQL}) ORDER BY product_code"

DAILY_REPORT_TOTALS_SQL = f"""
SELECT {", ".join(f"CAST(sum({m}) AS DECIMAL(38,3)) AS {m}" for m in _MEASURES)}
FROM ({DAILY_PRODUCT_REPORT_SQL})
"""

COUNT_REPORT_PAGES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages
FROM ({DAILY_PRODUCT_REPORT_SQL})
"""

PAGINATE_REPORT_SQL = f"SELECT * FROM ({DAILY_PRODUCT_REPORT_SQL}) WHERE seq BETWEEN 1 AND 10"

DISTINCT_REPORT_ROWS_SQL = f"""
SELECT DISTINCT product_code, product_name, category_name, {_MEASURE_LIST}
FROM ({DAILY_PRODUCT_REPORT_SQL})
"""

NUMBER_REPORT_ROWS_SQL = f"SELECT product_code, seq FROM ({DAILY_PRODUCT_REPORT_SQL})"

FORMAT_QUANTITY_SQL = f"""
SELECT product_code,
       {", ".join(f"CAST(CAST(coalesce({m}, 0) AS DECIMAL(38,3)) AS VARCHAR) AS {m}" for m in _MEASURES)}
FROM ({DAILY_PRODUCT_REPORT_SQL})
"""

FILTER_DAY_SQL = f"""
SELECT DISTINCT row_id, stamp FROM harvest_lines WHERE stamp BETWEEN {_DAY_LO} AND {_DAY_HI}
"""

FILTER_FARM_SQL = "SELECT DISTINCT row_id, farm FROM harvest_lines WHERE farm = '北京'"

FILTER_CATEGORY_SQL = f"""
SELECT product_code, category_name FROM ({JOIN_PRODUCT_CATEGORIES_SQL}) WHERE category_name = '叶菜'
"""

REBUILD_DAILY_REPORTS_SQL = """
WITH h AS (
  SELECT substr(stamp, 1, 8) AS d, farm, stamp, rtrim(product_code, ' ') AS product_code,
         sum(harvest_kg) AS harvest_kg
  FROM (SELECT DISTINCT ON (row_id) * FROM harvest_lines)
  WHERE length(stamp) >= 10 AND substr(stamp, 9) BETWEEN '00' AND '24'
  GROUP BY ALL
), hl AS (
  SELECT d, farm, product_code, arg_max(harvest_kg, stamp) AS harvest_kg FROM h GROUP BY ALL
), hs AS (SELECT d, product_code, sum(harvest_kg) AS harvest_kg FROM hl GROUP BY ALL),
mv AS (
  SELECT DISTINCT ON (row_id) * FROM movement_lines WHERE sheet_no IN (2, 3, 4, 6, 8, 11)
), parts AS (
  SELECT farm, stamp, product_code,
         CASE WHEN sheet_no = 4 THEN coalesce(closing_kg, 0) ELSE 0 END AS premium_stock_kg,
         CASE WHEN sheet_no = 8 THEN coalesce(out_kg, 0) ELSE 0 END AS premium_out_kg,
         CASE WHEN sheet_no = 6 THEN coalesce(closing_kg, 0) ELSE 0 END AS commercial_stock_kg,
         CASE WHEN sheet_no = 11 THEN coalesce(out_kg, 0) ELSE 0 END AS commercial_out_kg,
         0 AS forecast_kg
  FROM mv
  UNION ALL
  SELECT farm, stamp, product_code, 0, 0, 0, 0, coalesce(day1_kg, 0) FROM forecast_lines
), s AS (
  SELECT substr(stamp, 1, 8) AS d, farm, stamp, product_code,
         sum(premium_stock_kg) AS premium_stock_kg, sum(premium_out_kg) AS premium_out_kg,
         sum(commercial_stock_kg) AS commercial_stock_kg, sum(commercial_out_kg) AS commercial_out_kg,
         sum(forecast_kg) AS forecast_kg
  FROM parts WHERE length(stamp) >= 10 AND substr(stamp, 9) BETWEEN '00' AND '24'
  GROUP BY ALL
), sl AS (
  SELECT d, farm, product_code, arg_max(premium_stock_kg, stamp) AS premium_stock_kg,
         arg_max(premium_out_kg, stamp) AS premium_out_kg,
         arg_max(commercial_stock_kg, stamp) AS commercial_stock_kg,
         arg_max(commercial_out_kg, stamp) AS commercial_out_kg,
         arg_max(forecast_kg, stamp) AS forecast_kg
  FROM s GROUP BY ALL
), ss AS (
  SELECT d, product_code, sum(premium_stock_kg) AS premium_stock_kg,
         sum(premium_out_kg) AS premium_out_kg, sum(commercial_stock_kg) AS commercial_stock_kg,
         sum(commercial_out_kg) AS commercial_out_kg, sum(forecast_kg) AS forecast_kg
  FROM sl GROUP BY ALL
), r AS (
  SELECT try_strptime(hs.d, '%Y%m%d')::DATE AS report_date, hs.product_code, p.product_name,
         c.category_name,
         CAST(hs.harvest_kg AS DECIMAL(38,3)) AS harvest_kg,
         CAST(ss.premium_stock_kg AS DECIMAL(38,3)) AS premium_stock_kg,
         CAST(ss.premium_out_kg AS DECIMAL(38,3)) AS premium_out_kg,
         CAST(ss.commercial_stock_kg AS DECIMAL(38,3)) AS commercial_stock_kg,
         CAST(ss.commercial_out_kg AS DECIMAL(38,3)) AS commercial_out_kg,
         CAST(ss.forecast_kg AS DECIMAL(38,3)) AS forecast_kg
  FROM hs JOIN ss ON hs.d = ss.d AND hs.product_code = ss.product_code
  JOIN products p ON p.product_code = hs.product_code
  JOIN categories c ON c.category_id = p.category_id
  WHERE hs.harvest_kg + ss.premium_stock_kg + ss.premium_out_kg + ss.commercial_stock_kg
        + ss.commercial_out_kg + ss.forecast_kg > 0
    AND regexp_full_match(hs.d, '[0-9]{8}') AND try_strptime(hs.d, '%Y%m%d') IS NOT NULL
)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY product_code) AS INTEGER) AS seq,
       product_code, product_name, category_name, harvest_kg, premium_stock_kg, premium_out_kg,
       commercial_stock_kg, commercial_out_kg, forecast_kg
FROM r
"""
