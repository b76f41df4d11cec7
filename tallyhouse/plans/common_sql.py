"""DuckDB expressions and common table expressions (CTEs) shared by the ``_sql`` modules."""

from tallyhouse.schema import FIELDS, TEXT_FIELDS

FIELD_LIST = ", ".join(FIELDS)
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 4)"


def margin(profit: str = "profit", sales: str = "sales") -> str:
    return f"CASE WHEN sum({sales}) > 0 THEN 100 * coalesce(sum({profit}), 0) / sum({sales}) ELSE 0 END"


def month(date: str = "order_date") -> str:
    return f"strftime({date}, '%Y-%m')"


def number(
    text: str, chars_to_remove: str = "", sql_type: str = "DECIMAL(18, 4)"
) -> str:
    cleaned = f"translate({text}, '{chars_to_remove}', '')"
    return f"CASE WHEN regexp_full_match({cleaned}, ' *{DECIMAL_PATTERN} *') THEN try_cast({cleaned} AS {sql_type}) END"


def parse_integer(text: str, sql_type: str) -> str:
    return f"try_cast(trunc({number(text, sql_type='DECIMAL(38, 18)')}) AS {sql_type})"


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({text}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def parse_us_date(text: str) -> str:
    return _parse_date(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def parse_iso_date(text: str) -> str:
    return _parse_date(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def parse_short_year_date(text: str) -> str:
    return _parse_date(text, "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", "%d-%b-%y")


LINE_TOTALS = (
    f"count(*) AS n_rows, {total('sales')} AS sales, {total('profit')} AS profit"
)

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_FIELDS)

REJECTION_REASONS_EXPR = """concat_ws(' | ',
    CASE WHEN order_id IS NULL THEN 'Missing Order ID' END,
    CASE WHEN customer_id IS NULL THEN 'Missing Customer ID' END,
    CASE WHEN order_date IS NULL THEN 'Missing Order Date' END,
    CASE WHEN product_id IS NULL THEN 'Missing Product ID' END,
    CASE WHEN segment NOT IN ('Consumer', 'Corporate', 'Home Office') THEN 'Invalid Segment: ' || segment END)"""


def loaded(raw_table: str) -> str:
    """Build a query that parses and validates a table of raw text records."""
    return f"""SELECT *, {REJECTION_REASONS_EXPR} AS rejection_reasons, rejection_reasons <> '' AS is_rejected
    FROM (SELECT * REPLACE (
        {_EMPTY_AS_NULL},
        {parse_integer("row_id", "BIGINT")} AS row_id,
        {parse_us_date("order_date")} AS order_date,
        {parse_short_year_date("ship_date")} AS ship_date,
        {number("sales", "$,")} AS sales,
        {parse_integer("quantity", "INTEGER")} AS quantity,
        try_cast({number("discount", "%")}::DECIMAL(28, 4) * 0.01 AS DECIMAL(9, 6)) AS discount,
        {number("profit", "$,()")} AS profit)
    FROM {raw_table})"""


LOADED_EXPORT = f"""loaded AS ({loaded("sales_export")}),
accepted AS (SELECT * FROM loaded WHERE NOT is_rejected)"""

TYPED_FEED = f"""SELECT * REPLACE (
    {_EMPTY_AS_NULL}, {parse_iso_date("order_date")} AS order_date, {parse_iso_date("ship_date")} AS ship_date)
FROM sales_feed"""

VALID_FEED_CTES = f"""usable AS (SELECT * FROM ({TYPED_FEED}) WHERE {REJECTION_REASONS_EXPR} = ''),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY sent_at DESC NULLS LAST, feed_seq DESC) = 1)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _parse_csv_line(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AND {line} <> '' THEN
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_FIELDS_BY_HEADER = ", ".join(
    f"nullif(cells[list_position(column_names, '{name}')], '') AS {name}"
    for name in FIELDS
)

BRANCH_RECORDS = f"""headers AS (
    SELECT file_name, header_text, coalesce({_parse_csv_line("bare")}, []) AS names,
           [translate({ascii_lower("name")}, ' /-', '___') FOR name IN names] AS column_names
    FROM (SELECT file_name, line_text AS header_text, regexp_replace(line_text, '^' || chr(65279), '') AS bare
          FROM branch_csv QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name))),
split_lines AS (
    SELECT *, {_parse_csv_line("line_text")} AS cells, len(cells) IS DISTINCT FROM len(names) AS is_malformed
    FROM branch_csv JOIN headers USING (file_name)
    WHERE line_text <> '' AND line_text IS DISTINCT FROM header_text),
records AS (SELECT line_id, file_name, {_FIELDS_BY_HEADER}, is_malformed FROM split_lines)"""


def complete(table: str) -> str:
    """Build a query for rows with all four measures, adding them as doubles ``s``, ``q``, ``d`` and ``p``."""
    return f"""SELECT *, sales::DOUBLE AS s, quantity::DOUBLE AS q, discount::DOUBLE AS d, profit::DOUBLE AS p
    FROM {table} WHERE sales IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL"""


def least_squares(table: str, group_cols: str = "") -> str:
    """Build a query that regresses ``p`` on ``s``, ``q`` and ``d`` using Gaussian elimination.

    Coefficients are null if the solution is not unique.
    ``group_cols`` lists the grouping columns, each followed by a comma.
    """
    return f"""SELECT {group_cols} n_rows, mean_p,
        qq - sq * sq / ss AS qq2, qd - sq * sd / ss AS qd2, dd - sd * sd / ss - qd2 * qd2 / qq2 AS dd3,
        qp - sq * sp / ss AS qp2, dp - sd * sp / ss - qd2 * qp2 / qq2 AS dp3,
        CASE WHEN all_vary AND qq2 > 0 AND qq2 * dd3 / (qq * dd) >= 1e-9 THEN dp3 / dd3 END AS coef_discount,
        (qp2 - qd2 * coef_discount) / qq2 AS coef_quantity,
        (sp - sq * coef_quantity - sd * coef_discount) / ss AS coef_sales,
        mean_p - coef_sales * mean_s - coef_quantity * mean_q - coef_discount * mean_d AS intercept
    FROM (SELECT {group_cols} count(*) AS n_rows, min(s) < max(s) AND min(q) < max(q) AND min(d) < max(d) AS all_vary,
                 avg(s) AS mean_s, avg(q) AS mean_q, avg(d) AS mean_d, avg(p) AS mean_p,
                 var_pop(s) AS ss, var_pop(q) AS qq, var_pop(d) AS dd,
                 covar_pop(s, q) AS sq, covar_pop(s, d) AS sd, covar_pop(q, d) AS qd,
                 covar_pop(s, p) AS sp, covar_pop(q, p) AS qp, covar_pop(d, p) AS dp
          FROM {table} GROUP BY ALL)"""


PREDICTION = "(intercept + coef_sales * sales + coef_quantity * quantity + coef_discount * discount)"
RMSE = f"sqrt(avg(pow(profit - {PREDICTION}, 2)))"
COEFFICIENTS = "intercept, coef_sales, coef_quantity, coef_discount"

HISTORY_MODEL = f"""complete AS ({complete("sales_history")}),
model AS ({least_squares("complete")})"""


def fitted_model(table: str) -> str:
    """Build a query returning one row with the model fitted on all complete cases and its training RMSE."""
    return f"""WITH complete AS ({complete(table)}), model AS ({least_squares("complete")})
    SELECT n_rows, {COEFFICIENTS}, (SELECT {RMSE} FROM complete) AS train_rmse FROM model"""


def unpivot(table: str, columns: tuple[str, ...], name_col: str, value_col: str) -> str:
    """Build a query that unpivots ``columns`` into name and value pairs, keeping the original columns."""
    return " UNION ALL ".join(
        f"SELECT *, '{column}' AS {name_col}, {column} AS {value_col} FROM {table}"
        for column in columns
    )
