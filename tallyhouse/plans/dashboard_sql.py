"""DuckDB reference queries for the dashboard plans."""

from tallyhouse.plans.common_sql import (
    HISTORY_MODEL,
    LINE_TOTALS,
    LOADED_EXPORT,
    PREDICTION,
    margin,
    month,
    total,
)

_SALES_PROFIT_AGGS = f"{total('sales')} AS sales, {total('profit')} AS profit"
_FILTER_COLUMNS = "category, region, segment, order_month"
_HISTORY_WITH_MONTH = f"(SELECT *, {month()} AS order_month FROM sales_history)"

_VIEW_LINES_CTE = f"""viewed AS (
    SELECT view_id, line.* FROM dashboard_views AS saved JOIN {_HISTORY_WITH_MONTH} AS line
      ON (coalesce(saved.category, '') = '' OR saved.category = line.category)
     AND (coalesce(saved.region, '') = '' OR saved.region = line.region)
     AND (coalesce(saved.segment, '') = '' OR saved.segment = line.segment)
     AND (coalesce(saved.order_month, '') = '' OR saved.order_month = line.order_month))"""

_KPIS = f"""{total("sales")} AS total_sales, {total("profit")} AS total_profit, count(order_id) AS total_orders,
    coalesce(sum(sales) / count(order_id), 0) AS avg_order_value, count(DISTINCT customer_id) AS total_customers"""

_CUSTOMER_AGGS = f"""{total("sales")} AS revenue, count(*) AS purchases, {total("sales")} / count(*) AS avg_purchase,
    {total("profit")} AS profit, (max(order_date) - min(order_date))::INTEGER AS days_active"""


def _format_dollars(amount: str) -> str:
    return f"'$' || format('{{:,}}', round({amount})::BIGINT)"


DASHBOARD_REFRESH = f"""
WITH {_VIEW_LINES_CTE},
tiles AS (SELECT view_id, {_KPIS} FROM dashboard_views LEFT JOIN viewed USING (view_id) GROUP BY view_id)
SELECT view_id, 'kpi' AS widget, label, figure::DOUBLE AS figure
FROM (UNPIVOT tiles ON COLUMNS(* EXCLUDE (view_id)) INTO NAME label VALUE figure)
UNION ALL SELECT view_id, 'category_sales', category, {total("sales")} FROM viewed GROUP BY view_id, category
UNION ALL SELECT view_id, 'monthly_sales', order_month, {total("sales")} FROM viewed GROUP BY view_id, order_month
UNION ALL SELECT view_id, 'region_margin', region, {margin()} FROM viewed GROUP BY view_id, region
UNION ALL SELECT view_id, 'segment_rows', segment, count(*) FROM viewed GROUP BY view_id, segment
"""

SLICE_SALES = f"""
SELECT * FROM sales_history WHERE category = 'Stationery' AND segment = 'Consumer' AND {month()} = '2024-11'
"""

SALES_KPIS = f"SELECT {_KPIS} FROM sales_history"

FORMATTED_KPIS = f"""
SELECT {_format_dollars("total_sales")} AS total_sales, {_format_dollars("total_profit")} AS total_profit,
       format('{{:,}}', total_orders) AS total_orders, {_format_dollars("avg_order_value")} AS avg_order_value,
       format('{{:,}}', total_customers) AS total_customers
FROM ({SALES_KPIS})
"""

SALES_BY_CATEGORY = (
    f"SELECT category, {total('sales')} AS sales FROM sales_history GROUP BY category"
)

MONTHLY_SALES = f"SELECT order_month, {total('sales')} AS sales FROM {_HISTORY_WITH_MONTH} GROUP BY order_month"

SEGMENT_COUNTS = (
    "SELECT segment, count(*) AS n_rows FROM sales_history GROUP BY segment"
)

MARGIN_BY_REGION = f"""
WITH {LOADED_EXPORT}
SELECT region, {_SALES_PROFIT_AGGS}, {margin()} AS margin_pct, {total("signed")} AS signed_profit,
       {margin("signed")} AS signed_margin_pct
FROM (SELECT accepted.*, if(contains(sent.profit, '('), -abs(accepted.profit), accepted.profit) AS signed
      FROM accepted JOIN sales_export AS sent USING (record_no))
GROUP BY region
"""

PRODUCT_SUMMARY = f"""
SELECT product_name, first(category ORDER BY row_id, category) AS category, {LINE_TOTALS}, {margin()} AS margin_pct
FROM sales_history GROUP BY product_name
"""


def _with_formatted_columns(products_query: str) -> str:
    return f"""SELECT *, {_format_dollars("sales")} AS sales_text, {_format_dollars("profit")} AS profit_text,
        format('{{}}{{}}.{{}}%', if(tenths > 0 AND profit < 0, '-', ''), tenths // 10, tenths % 10) AS margin_text,
        if(profit >= 0, 'positive', 'negative') AS profit_label
    FROM (SELECT *, (abs(profit) * 10000)::HUGEINT AS part, (sales * 10000)::HUGEINT AS whole,
                 CASE WHEN sales > 0 THEN (2000 * part + whole) // (2 * whole) ELSE 0 END AS tenths
          FROM ({products_query}))"""


FORMATTED_PRODUCT_REPORT = f"""
SELECT product_name, sales_text, profit_text, margin_text, profit_label FROM ({_with_formatted_columns(PRODUCT_SUMMARY)})
"""

TOP_PRODUCTS = f"""
WITH {HISTORY_MODEL}, {_VIEW_LINES_CTE},
predicted AS (SELECT *, CASE WHEN profit IS NOT NULL THEN (SELECT {PREDICTION} FROM model) END AS expected FROM viewed)
SELECT view_id,
       row_number() OVER (PARTITION BY view_id ORDER BY {total("sales")} DESC, min(row_id), product_name)::INTEGER
           AS place,
       product_name, first(category ORDER BY row_id, category) AS category, {_SALES_PROFIT_AGGS}, {margin()} AS margin_pct,
       avg(expected) AS mean_predicted_profit
FROM predicted GROUP BY view_id, product_name QUALIFY place <= 10
"""

FORMATTED_TOP_PRODUCTS = f"""
SELECT view_id, place, product_name, category, sales_text, profit_text, profit_label, margin_text,
       {_format_dollars("mean_predicted_profit")} AS predicted_profit_text
FROM ({_with_formatted_columns(TOP_PRODUCTS)})
"""

CUSTOMER_SUMMARY = f"""
SELECT customer_id, first(customer_name ORDER BY row_id, customer_name, segment) AS customer_name,
       first(segment ORDER BY row_id, customer_name, segment) AS segment, {_CUSTOMER_AGGS}
FROM sales_history GROUP BY customer_id
"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INTEGER AS place, customer_id,
       coalesce(nullif(customer_name, ''), customer_id) AS display_name, tier,
       CASE tier WHEN 'VIP' THEN 'positive' WHEN 'Regular' THEN 'neutral' ELSE 'negative' END AS badge,
       revenue, purchases, avg_purchase, profit, days_active
FROM (SELECT customer_id, {_CUSTOMER_AGGS} FROM sales_history GROUP BY customer_id)
LEFT JOIN customer_profiles USING (customer_id)
QUALIFY place <= 10
"""

FORMATTED_CUSTOMER_REPORT = f"""
SELECT place, display_name, tier, badge, purchases, {_format_dollars("revenue")} AS revenue_text,
       {_format_dollars("avg_purchase")} AS avg_purchase_text, {_format_dollars("profit")} AS profit_text,
       days_active || ' days' AS days_active_text
FROM ({TOP_CUSTOMERS})
"""

KPI_CUBE = f"""
SELECT grouping({_FILTER_COLUMNS})::INTEGER AS all_mask, {_FILTER_COLUMNS}, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, {_SALES_PROFIT_AGGS}, {total("sales")} / count(*) AS avg_order_value,
       {margin()} AS margin_pct
FROM {_HISTORY_WITH_MONTH} GROUP BY CUBE ({_FILTER_COLUMNS}) HAVING count(*) > 0
"""

TOP_PRODUCTS_CUBE = f"""
SELECT all_mask, {_FILTER_COLUMNS},
       row_number() OVER (PARTITION BY all_mask, {_FILTER_COLUMNS} ORDER BY sales DESC, first_row, product_name)::INTEGER
           AS place,
       product_name, sales, profit
FROM (SELECT grouping({_FILTER_COLUMNS})::INTEGER AS all_mask, {_FILTER_COLUMNS}, product_name, {_SALES_PROFIT_AGGS}, min(row_id) AS first_row
      FROM {_HISTORY_WITH_MONTH} GROUP BY product_name, CUBE ({_FILTER_COLUMNS}))
QUALIFY place <= 10
"""
