"""DuckDB reference queries for the profit plans. They assume the least-squares solution is unique."""

from tallyhouse.plans.common_sql import (
    COEFFICIENTS,
    HISTORY_MODEL,
    PREDICTION,
    RMSE,
    complete,
    fitted_model,
    least_squares,
    month,
)

FIT_PROFIT_MODEL = fitted_model("sales_history")

PREDICT_PROFIT = f"""
WITH {HISTORY_MODEL} SELECT *, (SELECT {PREDICTION} FROM model) AS predicted_profit FROM sales_history
"""

PREDICTION_ERROR_REPORT = f"""
WITH {HISTORY_MODEL}
SELECT category, sub_category, count(*) AS n_rows, avg(p) AS mean_profit, avg(expected) AS mean_predicted_profit,
       avg(abs(p - expected)) AS mae, sqrt(avg(pow(p - expected, 2))) AS rmse
FROM (SELECT *, (SELECT {PREDICTION} FROM model) AS expected FROM complete)
GROUP BY category, sub_category
"""

BACKTEST_PROFIT_MODEL = f"""
WITH complete AS (SELECT *, {month()} AS order_month FROM ({complete("sales_history")})),
training AS (
    SELECT tested.order_month, s, q, d, p
    FROM (SELECT DISTINCT order_month FROM complete) AS tested
    JOIN complete ON complete.order_month < tested.order_month),
models AS ({least_squares("training", "order_month,")})
SELECT order_month, coalesce(n_rows, 0) AS n_train, count(*) AS n_test,
       CASE WHEN n_rows >= 10 THEN {RMSE} END AS test_rmse,
       CASE WHEN test_rmse IS NOT NULL THEN sqrt(avg(pow(p - mean_p, 2))) END AS baseline_rmse
FROM complete LEFT JOIN models USING (order_month)
GROUP BY order_month, n_rows
"""

BRANCH_PROFIT_MODELS = f"""
WITH complete AS (SELECT *, dense_rank() OVER (ORDER BY state, city) AS branch FROM ({complete("sales_history")})),
models AS (SELECT branch, {COEFFICIENTS} FROM ({least_squares("complete", "branch,")}) WHERE n_rows >= 10)
SELECT state, city, count(*) AS n_rows, {COEFFICIENTS}, {RMSE} AS train_rmse
FROM complete LEFT JOIN models USING (branch)
GROUP BY state, city, {COEFFICIENTS}
"""

BRANCH_FORECAST = """
WITH known AS (
    SELECT state, city, date_diff('month', DATE '2025-06-01', order_date) AS step, sales, profit
    FROM sales_history WHERE order_date <= DATE '2025-06-30'),
calendar AS (
    SELECT state, city, unnest(generate_series((SELECT min(step) FROM known), 0)) AS step, 0 AS sales, 0 AS profit
    FROM (SELECT DISTINCT state, city FROM known)),
series AS (
    SELECT state, city, step, sum(sales) AS sales, sum(profit) AS profit
    FROM (SELECT * FROM known UNION ALL SELECT * FROM calendar) GROUP BY state, city, step),
trends AS (
    SELECT state, city, unnest([1, 2, 3]) AS ahead, avg(step) AS middle,
           avg(sales) AS mean_sales, if(count(*) > 1, regr_slope(sales, step), 0) AS sales_slope,
           avg(profit) AS mean_profit, if(count(*) > 1, regr_slope(profit, step), 0) AS profit_slope
    FROM series GROUP BY state, city)
SELECT state, city, '2025-0' || (6 + ahead) AS forecast_month,
       mean_sales + sales_slope * (ahead - middle) AS forecast_sales,
       mean_profit + profit_slope * (ahead - middle) AS forecast_profit
FROM trends
"""
