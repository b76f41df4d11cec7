"""DuckDB SQL equivalents of the data quality plans."""

from tallyhouse.plans.common_sql import (
    LOADED_EXPORT,
    parse_iso_date,
    month,
    number,
    parse_short_year_date,
    parse_us_date,
)
from tallyhouse.schema import TYPED_FIELDS

CLEAN_AMOUNTS = f"""
WITH {LOADED_EXPORT}
SELECT record_no, loaded.sales, loaded.quantity, loaded.discount, loaded.profit,
       CASE WHEN contains(sent.profit, '(') THEN -abs(loaded.profit) ELSE loaded.profit END AS signed_profit,
       CASE WHEN contains(sent.discount, '%') THEN loaded.discount
            ELSE try_cast({number("sent.discount")} AS DECIMAL(9, 6)) END AS discount_fraction
FROM loaded JOIN sales_export AS sent USING (record_no)
"""

_PARSED_DATE_COLUMNS = ", ".join(
    f"coalesce({parse_us_date(name)}, {parse_iso_date(name)}, {parse_short_year_date(name)}) AS {name}"
    for name in ("order_date", "ship_date")
)

CLEAN_DATES = f"""
SELECT *, {month()} AS order_month, (ship_date - order_date)::INTEGER AS ship_days
FROM (SELECT record_no, {_PARSED_DATE_COLUMNS} FROM sales_export)
"""

VALIDATE_STRICT = f"""
WITH {LOADED_EXPORT},
outcomes AS (
    SELECT record_no,
           coalesce(trim(order_id, ' '), '') = '' AS order_id_blank,
           coalesce(trim(customer_id, ' '), '') = '' AS customer_id_blank,
           coalesce(trim(product_id, ' '), '') = '' AS product_id_blank,
           order_date IS NULL AS order_date_missing, ship_date IS NULL AS ship_date_missing,
           sales IS NULL AS sales_missing, quantity IS NULL AS quantity_missing,
           discount IS NULL AS discount_missing, profit IS NULL AS profit_missing,
           coalesce(segment, '') NOT IN ('Consumer', 'Corporate', 'Home Office') AS segment_invalid,
           ship_date < order_date AS ship_before_order,
           discount < 0 OR discount > 1 AS discount_out_of_range
    FROM loaded)
SELECT record_no, rule_name
FROM (UNPIVOT outcomes ON COLUMNS(* EXCLUDE (record_no)) INTO NAME rule_name VALUE fails)
WHERE fails
"""

_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sent.{name}, '') AS cell, loaded.{name} IS NOT NULL AS is_read,
        loaded.profit, loaded.discount FROM loaded JOIN sales_export AS sent USING (record_no)"""
    for name in TYPED_FIELDS
)

CLEANING_LOSS_REPORT = f"""
WITH {LOADED_EXPORT}, cells AS ({_CELLS})
SELECT column_name, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell <> '' AND NOT is_read) AS n_unreadable, count(*) FILTER (is_read) AS n_read,
       count(*) FILTER (column_name = 'profit' AND contains(cell, '(') AND profit > 0
           OR column_name = 'discount' AND NOT contains(cell, '%') AND discount > 0 AND discount < 0.01) AS n_suspect
FROM (SELECT unnest({list(TYPED_FIELDS)}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

LOAD_QUALITY_REPORT = f"""
WITH {LOADED_EXPORT},
summary AS (
    SELECT (SELECT count(*) FROM loaded) AS n_input, count(*) AS n_accepted,
           count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products,
           min(order_date) AS min_order_date, max(order_date) AS max_order_date,
           count(*) - count(sales) AS n_null_sales, count(*) - count(profit) AS n_null_profit,
           min(sales) AS min_sales, max(sales) AS max_sales, avg(sales) AS mean_sales
    FROM accepted)
SELECT n_input, n_accepted, n_input - n_accepted AS n_rejected, 100 * n_accepted / nullif(n_input, 0) AS accepted_pct,
       100 * n_rejected / nullif(n_input, 0) AS rejected_pct, * EXCLUDE (n_input, n_accepted)
FROM summary
"""

_COUNT_WITH_RATE_TEMPLATE = "format('{{:,}} ({{}}%)', n_{0}, coalesce({0}_pct, 0)::DECIMAL(18, 9)::DECIMAL(5, 2)::VARCHAR)"
_CURRENCY_TEMPLATE = "format('${{:,.2f}}', {0}::DECIMAL(28, 9)::DECIMAL(18, 2)::DOUBLE)"

FORMATTED_LOAD_REPORT = f"""
SELECT unnest(['Records read', 'Accepted', 'Rejected', 'Customers', 'Products', 'Order dates',
               'Lowest sales', 'Highest sales', 'Mean sales']) AS item,
       unnest([format('{{:,}}', n_input), {_COUNT_WITH_RATE_TEMPLATE.format("accepted")}, {_COUNT_WITH_RATE_TEMPLATE.format("rejected")},
               format('{{:,}}', n_customers), format('{{:,}}', n_products), min_order_date || ' to ' || max_order_date,
               {_CURRENCY_TEMPLATE.format("min_sales")}, {_CURRENCY_TEMPLATE.format("max_sales")}, {_CURRENCY_TEMPLATE.format("mean_sales")}]) AS figure
FROM ({LOAD_QUALITY_REPORT})
"""

REJECTION_BREAKDOWN = f"""
WITH {LOADED_EXPORT}
SELECT rejection_reasons, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, rejection_reasons) AS place
FROM loaded WHERE is_rejected GROUP BY rejection_reasons
"""

FORMATTED_LOAD_FINDINGS = f"""
WITH {LOADED_EXPORT},
shares AS (
    SELECT segment, count(*) AS n, sum(count(*)) OVER () AS n_all, 1000 * n // n_all AS cut,
           (cut + (2 * (1000 * n % n_all) + cut % 2 > n_all)::INTEGER)::BIGINT AS tenths
    FROM accepted GROUP BY segment)
SELECT 'rejections' AS section, rejection_reasons AS item, place AS line_no,
       rejection_reasons || ': ' || n_rows || ' records' AS line_text
FROM ({REJECTION_BREAKDOWN})
UNION ALL SELECT 'warnings', 'Sales', 1, 'Sales: ' || count(*) - count(sales) || ' nulls (allowed)' FROM accepted
UNION ALL SELECT 'warnings', 'Profit', 2, 'Profit: ' || count(*) - count(profit) || ' nulls (allowed)' FROM accepted
UNION ALL SELECT 'segments', segment, row_number() OVER (ORDER BY n DESC, segment NULLS FIRST),
                 format('{{}}: {{:,}} ({{}}.{{}}%)', coalesce(segment, 'None'), n, tenths // 10, tenths % 10)
FROM shares
"""

_STAGE_CHECKS = """count(*) AS n_rows, (count(*) = 0)::BIGINT AS row_count,
    count(*) - count(order_id) AS order_id_not_null, count(*) - count(customer_id) AS customer_id_not_null,
    count(*) - count(product_id) AS product_id_not_null, count(*) - count(sales) AS sales_not_null,
    count(*) - count(profit) AS profit_not_null,
    count(*) FILTER (segment NOT IN ('Consumer', 'Corporate', 'Home Office')) AS segment_valid"""

CHECK_REPORT = f"""
WITH {LOADED_EXPORT},
stages AS (
    SELECT 'input' AS stage, {_STAGE_CHECKS} FROM loaded UNION ALL SELECT 'accepted', {_STAGE_CHECKS} FROM accepted)
SELECT stage, check_name, n_rows, n_failed,
       CASE WHEN n_failed = 0 THEN 'PASS' WHEN check_name IN ('sales_not_null', 'profit_not_null') THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE (stage, n_rows)) INTO NAME check_name VALUE n_failed)
"""

SEGMENT_DISTRIBUTION = f"""
WITH {LOADED_EXPORT}
SELECT segment, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct FROM accepted GROUP BY segment
"""

LOAD_PREVIEW = f"""
WITH {LOADED_EXPORT}
SELECT record_no, is_rejected, row_id, order_id, customer_id, product_id, segment, sales, profit, rejection_reasons
FROM loaded QUALIFY row_number() OVER (PARTITION BY is_rejected ORDER BY record_no) <= 5
"""

DAILY_QUALITY_TREND = f"""
WITH {LOADED_EXPORT}
SELECT *, 100 * n_rejected / n_input AS rejected_pct,
       100 * sum(n_rejected) OVER so_far / sum(n_input) OVER so_far AS running_rejected_pct
FROM (SELECT landed_at::DATE AS landed_day, count(*) AS n_input, count(*) FILTER (is_rejected) AS n_rejected,
             count(*) - count(order_id) AS n_no_order_id, count(*) - count(customer_id) AS n_no_customer_id,
             count(*) - count(order_date) AS n_no_order_date, count(*) - count(product_id) AS n_no_product_id,
             count(*) FILTER (segment NOT IN ('Consumer', 'Corporate', 'Home Office')) AS n_bad_segment
      FROM loaded GROUP BY landed_day)
WINDOW so_far AS (ORDER BY landed_day)
"""

FEED_LATENESS = """
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS n_rows, count(*) - count(sent_at) AS n_unstamped,
       count(*) FILTER (delay > 120) AS n_late, quantile_cont(delay, 0.5) AS median_lag,
       quantile_cont(delay, 0.95) AS p95_lag, max(delay) AS max_lag
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS delay FROM sales_feed)
GROUP BY arrival_hour
"""
