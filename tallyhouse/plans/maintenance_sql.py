"""DuckDB reference queries for the maintenance plans."""

from tallyhouse.plans.common_sql import (
    BRANCH_RECORDS,
    FIELD_LIST,
    LINE_TOTALS,
    LOADED_EXPORT,
    REJECTION_REASONS_EXPR,
    VALID_FEED_CTES,
    ascii_lower,
    parse_iso_date,
    loaded,
    month,
    total,
)

WAREHOUSE_HEALTH_CHECK = """
SELECT count(*) AS n_rows, count(*) FILTER (order_date >= DATE '2025-06-23') AS n_recent, count(*) > 0 AS has_data
FROM sales_history
"""

UPSERT_FEED_LINES = f"""
WITH {VALID_FEED_CTES}
SELECT {FIELD_LIST}, 'kept' AS outcome FROM sales_history ANTI JOIN latest USING (order_id, product_id)
UNION ALL SELECT {FIELD_LIST}, 'updated' FROM latest SEMI JOIN sales_history USING (order_id, product_id)
UNION ALL SELECT {FIELD_LIST}, 'inserted' FROM latest ANTI JOIN sales_history USING (order_id, product_id)
"""

APPEND_TO_MONTHLY_TABLE = f"""
WITH {VALID_FEED_CTES}
SELECT {month()} AS order_month, count(*) FILTER (feed_seq IS NULL) AS n_before, count(feed_seq) AS n_added,
       {LINE_TOTALS}
FROM (SELECT * FROM sales_history UNION ALL BY NAME SELECT * FROM usable)
GROUP BY order_month
"""

COMBINE_SOURCES = f"""
WITH {LOADED_EXPORT}, {BRANCH_RECORDS}, {VALID_FEED_CTES}
SELECT source_name, {month()} AS order_month, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       {total("sales")} AS sales, {total("profit")} AS profit, avg(discount) AS mean_discount
FROM (SELECT 'history' AS source_name, {FIELD_LIST} FROM sales_history
      UNION ALL SELECT 'export', {FIELD_LIST} FROM accepted
      UNION ALL SELECT 'branch', {FIELD_LIST} FROM ({loaded("records")}) WHERE NOT is_rejected
      UNION ALL SELECT 'feed', {FIELD_LIST} FROM usable)
GROUP BY source_name, order_month
"""

DEDUPE_ORDER_LINES = f"""
SELECT *, count(*) OVER copies AS n_copies
FROM sales_export
WINDOW copies AS (PARTITION BY {FIELD_LIST})
QUALIFY record_no = min(record_no) OVER copies
"""

QUARANTINE_WITH_RAW_TEXT = f"""
WITH {LOADED_EXPORT}
SELECT sales_export.*, rejection_reasons FROM sales_export JOIN loaded USING (record_no) WHERE is_rejected
"""

REPROCESS_REJECTED = f"""
WITH {LOADED_EXPORT},
repaired AS (
    SELECT loaded.* REPLACE (
        coalesce(loaded.order_date, {parse_iso_date("sent.order_date")}) AS order_date,
        CASE {ascii_lower("trim(sent.segment, ' ')")}
            WHEN 'consumer' THEN 'Consumer' WHEN 'corporate' THEN 'Corporate' WHEN 'home office' THEN 'Home Office'
            ELSE loaded.segment END AS segment)
    FROM loaded JOIN sales_export AS sent USING (record_no)
    WHERE is_rejected)
SELECT record_no, rejection_reasons AS reasons_before, order_date, segment, {REJECTION_REASONS_EXPR} AS reasons_after,
       reasons_after = '' AS recovered
FROM repaired
"""

MAINTAIN_WAREHOUSE = f"""
WITH {LOADED_EXPORT}, {VALID_FEED_CTES},
recovered AS (
    SELECT loaded.* REPLACE (retried.order_date AS order_date, retried.segment AS segment)
    FROM loaded JOIN ({REPROCESS_REJECTED}) AS retried USING (record_no) WHERE retried.recovered),
stage_1 AS (SELECT {FIELD_LIST} FROM sales_history),
stage_2 AS (FROM stage_1 UNION ALL SELECT {FIELD_LIST} FROM accepted),
stage_3 AS (FROM stage_2 UNION ALL SELECT {FIELD_LIST} FROM recovered),
stage_4 AS (
    SELECT {FIELD_LIST} FROM stage_3 ANTI JOIN latest USING (order_id, product_id)
    UNION ALL SELECT {FIELD_LIST} FROM latest)
SELECT stage_no, {month()} AS order_month, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       {total("sales")} AS sales, {total("profit")} AS profit
FROM ({" UNION ALL ".join(f"SELECT {stage_no} AS stage_no, * FROM stage_{stage_no}" for stage_no in range(1, 5))})
GROUP BY stage_no, order_month
"""
