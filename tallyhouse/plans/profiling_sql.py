"""DuckDB reference queries for the profiling plans."""

from tallyhouse.plans.common_sql import unpivot, total
from tallyhouse.schema import DIMENSIONS, ENTITY_KEYS, FIELDS, MEASURES, TYPES


def _profile_column(name: str) -> str:
    numeric_expr = f"{name}::DOUBLE" if name in MEASURES else "NULL::DOUBLE"
    date_expr = name if TYPES[name] == "date" else "NULL::DATE"
    string_expr = name if TYPES[name] == "string" else "NULL::VARCHAR"
    return f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
        min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number, avg({numeric_expr}) AS mean_number,
        min({date_expr}) AS min_date, max({date_expr}) AS max_date, max(length({string_expr}))::INTEGER AS max_length
    FROM sales_history"""


COLUMN_PROFILE = " UNION ALL ".join(map(_profile_column, FIELDS))

DIMENSION_VALUES = f"""
SELECT DISTINCT column_name, column_value FROM ({unpivot("sales_history", DIMENSIONS, "column_name", "column_value")})
"""

KEY_FREQUENCIES = f"""
SELECT key_name, key_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY key_name) AS share
FROM ({unpivot("sales_history", ENTITY_KEYS, "key_name", "key_value")})
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
"""

REPEATED_ROW_IDS = f"""
WITH every_row AS (
    SELECT row_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, {total("sales")} AS all_sales
    FROM sales_history GROUP BY row_id),
versions AS (
    SELECT row_id, count(*) AS n_versions, {total("sales")} AS distinct_sales
    FROM (SELECT DISTINCT * FROM sales_history) GROUP BY row_id)
SELECT row_id, n_rows, n_versions, n_orders,
       CASE n_versions WHEN 1 THEN 'copies' WHEN n_rows THEN 'clash' ELSE 'both' END AS kind,
       (all_sales - distinct_sales)::DECIMAL(28, 4) AS surplus_sales
FROM every_row JOIN versions USING (row_id)
WHERE n_rows > 1
"""

ATTRIBUTE_CONFLICTS = """
WITH pairs (key_name, attribute, key_value, held) AS (
    SELECT 'product_name', 'category', product_name, category FROM sales_history
    UNION ALL SELECT 'product_id', 'product_name', product_id, product_name FROM sales_history
    UNION ALL SELECT 'customer_id', 'customer_name', customer_id, customer_name FROM sales_history
    UNION ALL SELECT 'customer_id', 'segment', customer_id, segment FROM sales_history),
votes AS (SELECT *, count(*) AS n FROM pairs WHERE key_value IS NOT NULL AND held IS NOT NULL GROUP BY ALL)
SELECT key_name, attribute, key_value, count(*) AS n_values, sum(n)::BIGINT AS n_rows,
       first(held ORDER BY n DESC, held) AS usual_value, (sum(n) - max(n))::BIGINT AS n_other
FROM votes GROUP BY key_name, attribute, key_value HAVING count(*) > 1
"""

FEED_DRIFT = f"""
WITH both_tables AS (SELECT * FROM sales_history UNION ALL BY NAME SELECT * FROM sales_feed),
counts AS (
    SELECT column_name, column_value, count(*) - count(feed_seq) AS n_history, count(feed_seq) AS n_feed
    FROM ({unpivot("both_tables", DIMENSIONS, "column_name", "column_value")}) GROUP BY column_name, column_value),
shares AS (
    SELECT *, n_history / (SELECT greatest(count(*), 1) FROM sales_history) AS history_share,
           n_feed / (SELECT greatest(count(*), 1) FROM sales_feed) AS feed_share
    FROM counts)
SELECT *, sum(abs(history_share - feed_share)) OVER (PARTITION BY column_name) / 2 AS column_drift FROM shares
"""

LINK_PRODUCT_ALIASES = f"""
WITH RECURSIVE aliases AS (SELECT DISTINCT product_id, product_name FROM sales_history WHERE product_name <> ''),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM sales_history
    UNION
    SELECT other.product_id, origin
    FROM reached JOIN aliases USING (product_id) JOIN aliases AS other USING (product_name)
    WHERE origin < other.product_id),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id),
families AS (
    SELECT family_id, count(DISTINCT product_id) AS n_ids, count(DISTINCT nullif(product_name, '')) AS n_names,
           {total("sales")} AS family_sales
    FROM sales_history JOIN members USING (product_id) GROUP BY family_id)
SELECT * FROM members JOIN families USING (family_id)
"""
