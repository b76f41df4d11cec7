"""DuckDB reference queries for the streaming plans' output once all rows have arrived."""

from tallyhouse.plans.common_sql import (
    FIELD_LIST,
    HISTORY_MODEL,
    LINE_TOTALS,
    LOADED_EXPORT,
    PREDICTION,
    VALID_FEED_CTES,
    fitted_model,
    margin,
    month,
    unpivot,
    total,
)
from tallyhouse.plans.loading_sql import LOAD_SALES
from tallyhouse.schema import ENTITY_KEYS

STREAM_LOAD_SALES = LOAD_SALES

STREAM_QUALITY = f"""
WITH {LOADED_EXPORT}
SELECT rejection_reasons, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM loaded GROUP BY rejection_reasons
"""

STREAM_DEDUPE_FEED = f"SELECT DISTINCT sent_at, {FIELD_LIST} FROM sales_feed"

STREAM_UPSERT_LINES = f"""
WITH {VALID_FEED_CTES} SELECT feed_seq, sent_at, {FIELD_LIST} FROM sales_feed SEMI JOIN latest USING (feed_seq)
"""

STREAM_DASHBOARD_TOTALS = f"""
WITH {VALID_FEED_CTES}
SELECT category, region, segment, {month()} AS order_month, {LINE_TOTALS}, {margin()} AS margin_pct
FROM usable GROUP BY category, region, segment, order_month
"""

STREAM_WINDOW_SALES = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, region, {LINE_TOTALS}
FROM (SELECT *, time_bucket(INTERVAL 2 MINUTE, sent_at) - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start
      FROM sales_feed WHERE sent_at IS NOT NULL)
GROUP BY window_start, region
"""

STREAM_TOP_PRODUCTS = f"""
SELECT sent_day, row_number() OVER (PARTITION BY sent_day ORDER BY sales DESC, product_name)::INTEGER AS place,
       product_name, n_rows, sales
FROM (SELECT sent_at::DATE AS sent_day, product_name, {LINE_TOTALS}
      FROM sales_feed WHERE sent_at IS NOT NULL GROUP BY sent_day, product_name)
QUALIFY place <= 10
"""

STREAM_FEED_SESSIONS = f"""
WITH pauses AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY row_id ORDER BY sent_at) + INTERVAL 120 SECOND AS resumes
    FROM sales_feed WHERE row_id IS NOT NULL AND sent_at IS NOT NULL)
SELECT row_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_rows, {total("sales")} AS sales
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY row_id ORDER BY sent_at) AS stretch FROM pauses)
GROUP BY row_id, stretch
"""

STREAM_CUSTOMER_SUMMARY = f"""
WITH {VALID_FEED_CTES}
SELECT customer_id, count(*) AS purchases, {total("sales")} AS revenue, {total("profit")} AS profit,
       revenue / purchases AS avg_purchase, min(order_date) AS first_order, max(order_date) AS last_order,
       (last_order - first_order)::INTEGER AS days_active
FROM (SELECT * FROM sales_history UNION ALL BY NAME SELECT * FROM usable)
GROUP BY customer_id
"""

STREAM_NEW_KEYS = f"""
SELECT key_name, key_value, min(sent_at) AS first_sent, count(*) AS n_rows, {total("sales")} AS sales
FROM ({unpivot("sales_feed", ENTITY_KEYS, "key_name", "key_value")})
ANTI JOIN ({unpivot("sales_history", ENTITY_KEYS, "key_name", "key_value")}) USING (key_name, key_value)
WHERE key_value <> ''
GROUP BY key_name, key_value
"""

STREAM_PREDICT_PROFIT = f"""
WITH {HISTORY_MODEL}
SELECT feed_seq, sales, quantity, discount, profit, (SELECT {PREDICTION} FROM model) AS predicted_profit
FROM sales_feed
"""

STREAM_PROFIT_MODEL = fitted_model("sales_feed")
