"""DuckDB SQL equivalents of the report plans."""

from tallyhouse.plans.common_sql import LINE_TOTALS, margin, month, unpivot, total

CATEGORY_ROLLUP = f"""
WITH levels AS (
    SELECT (2 - grouping(category) - grouping(sub_category))::INTEGER AS depth, category, sub_category, {LINE_TOTALS},
           {margin()} AS margin_pct
    FROM sales_history GROUP BY ROLLUP (category, sub_category) HAVING count(*) > 0)
SELECT * EXCLUDE (parent),
       CASE WHEN depth = 0 THEN NULL WHEN parent > 0 THEN 100 * sales / parent ELSE 0 END AS share_pct
FROM (SELECT *, sum(sales) OVER (PARTITION BY depth, CASE WHEN depth = 2 THEN category END) AS parent FROM levels)
"""

MONTHLY_SALES_TREND = f"""
WITH sold AS (SELECT region, date_trunc('month', order_date) AS first_day, sales FROM sales_history),
calendar AS (
    SELECT region, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM sold GROUP BY region),
series AS (
    SELECT region, first_day, {total("sales")} AS sales
    FROM (SELECT * FROM sold UNION ALL BY NAME SELECT * FROM calendar) GROUP BY region, first_day)
SELECT region, {month("first_day")} AS order_month, sales,
       CASE WHEN month_ago > 0 THEN 100 * (sales - month_ago) / month_ago END AS month_change_pct,
       CASE WHEN year_ago > 0 THEN 100 * (sales - year_ago) / year_ago END AS year_change_pct,
       sum(sales) OVER (PARTITION BY region, year(first_day) ORDER BY first_day)::DECIMAL(28, 4) AS year_to_date
FROM (SELECT *, lag(sales) OVER in_time AS month_ago, lag(sales, 12) OVER in_time AS year_ago
      FROM series WINDOW in_time AS (PARTITION BY region ORDER BY first_day))
"""

ORDER_SUMMARY = f"""
SELECT order_id, min(order_date) AS order_date, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
       count(DISTINCT customer_id) AS n_customers, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       {total("sales")} AS sales, {total("profit")} AS profit, {margin()} AS margin_pct,
       (max(ship_date) - min(order_date))::INTEGER AS ship_days
FROM sales_history GROUP BY order_id
"""

BRANCH_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY order_year, region ORDER BY sales DESC)::INTEGER AS place
FROM (SELECT year(order_date)::INTEGER AS order_year, region, state, city, count(*) AS n_rows,
             count(DISTINCT customer_id) AS n_customers, {total("sales")} AS sales, {total("profit")} AS profit,
             {margin()} AS margin_pct
      FROM sales_history GROUP BY order_year, region, state, city)
"""

DISCOUNT_PROFIT_BANDS = f"""
SELECT category, (10 * floor(10 * discount))::INTEGER AS band_pct, {LINE_TOTALS}, {margin()} AS margin_pct,
       count(*) FILTER (profit < 0) AS n_losses, 100 * n_losses / nullif(count(profit), 0) AS loss_pct
FROM sales_history GROUP BY category, band_pct
"""

_ATTRIBUTES = ("tier", "gender", "newsletter", "voucher", "age_decade")

CUSTOMER_PROFILE_BREAKDOWN = f"""
WITH lines AS (
    SELECT customer_id, order_id, sales, profit, tier, gender, newsletter::VARCHAR AS newsletter,
           voucher::VARCHAR AS voucher, (10 * floor(age / 10))::BIGINT::VARCHAR AS age_decade
    FROM sales_history FULL JOIN customer_profiles USING (customer_id))
SELECT attribute, attribute_value, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS n_buyers, count(order_id) AS purchases,
       {total("sales")} AS revenue, {total("profit")} AS profit, revenue / greatest(purchases, 1) AS avg_purchase
FROM ({unpivot("lines", _ATTRIBUTES, "attribute", "attribute_value")})
GROUP BY attribute, attribute_value
"""

NEW_AND_RETURNING_CUSTOMERS = f"""
WITH lines AS (
    SELECT *, {month()} AS order_month, order_month = min({month()}) OVER (PARTITION BY customer_id) AS is_new
    FROM sales_history)
SELECT *, sum(n_new) OVER (ORDER BY order_month)::BIGINT AS customers_to_date
FROM (SELECT order_month, count(DISTINCT customer_id) FILTER (is_new) AS n_new,
             count(DISTINCT customer_id) FILTER (NOT is_new) AS n_returning,
             {total("if(is_new, sales, 0)")} AS new_sales, {total("if(is_new, 0, sales)")} AS returning_sales
      FROM lines GROUP BY order_month)
"""
