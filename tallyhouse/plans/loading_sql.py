"""DuckDB reference queries for the loading plans."""

from tallyhouse.plans.common_sql import (
    BRANCH_RECORDS,
    DECIMAL_PATTERN,
    FIELD_LIST,
    LOADED_EXPORT,
    REJECTION_REASONS_EXPR,
    TYPED_FEED,
    ascii_lower,
    parse_iso_date,
    loaded,
    total,
)
from tallyhouse.schema import FIELDS, MEASURES

LOAD_SALES = f"WITH {LOADED_EXPORT} SELECT record_no, {FIELD_LIST}, rejection_reasons, is_rejected FROM loaded"

LOAD_HEADERLESS_FEED = f"""
SELECT feed_seq, {FIELD_LIST}, {REJECTION_REASONS_EXPR} AS rejection_reasons, rejection_reasons <> '' AS is_rejected
FROM ({TYPED_FEED})
"""

RELOAD_GROWING_FILE = f"""
WITH {LOADED_EXPORT},
appended AS ({loaded("(SELECT COLUMNS(*)::VARCHAR FROM sales_feed)")})
SELECT run_no, rejection_reasons, count(*) AS n_rows
FROM (SELECT 1 AS run_no, rejection_reasons FROM loaded
      UNION ALL SELECT 2, rejection_reasons FROM loaded
      UNION ALL SELECT 2, rejection_reasons FROM appended)
GROUP BY ALL
"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    name if name in ("row_id", *MEASURES) else f"nullif({name}, '') AS {name}"
    for name in FIELDS
)

APPEND_FEED_CSV = f"SELECT feed_seq, {_CSV_ROUND_TRIP_COLUMNS} FROM sales_feed"

READ_SALES_CSV = f"WITH {BRANCH_RECORDS} SELECT * FROM records"

LOAD_BRANCH_FILES = f"""
WITH {BRANCH_RECORDS}, loaded AS ({loaded("records")})
SELECT file_name, count(line_id) AS n_records, count(*) FILTER (is_malformed) AS n_malformed,
       count(*) FILTER (NOT is_rejected) AS n_accepted, count(*) FILTER (is_rejected) AS n_rejected,
       {total("CASE WHEN NOT is_rejected THEN sales END")} AS accepted_sales
FROM headers LEFT JOIN loaded USING (file_name)
GROUP BY file_name
"""

INFER_CSV_TYPES = f"""
WITH {BRANCH_RECORDS},
declared AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS field_no, unnest(names) AS header_name FROM headers),
seen AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT file_name, generate_subscripts(cells, 1)::INTEGER AS field_no, unnest(cells) AS cell
          FROM split_lines WHERE NOT is_malformed)
    WHERE cell <> '')
SELECT file_name, field_no, header_name, count(cell) AS n_values,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}')) THEN 'double'
            WHEN bool_and({parse_iso_date("cell")} IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN seen USING (file_name, field_no)
GROUP BY file_name, field_no, header_name
"""

MATCH_MODEL_COLUMNS = f"""
WITH {BRANCH_RECORDS},
matched AS (
    SELECT file_name, wanted,
           list_last([name FOR name IN names IF {ascii_lower("name")} = lower(wanted)]) AS found_name,
           [name FOR name IN names IF name <> '' AND (
               contains({ascii_lower("name")}, lower(wanted)) OR contains(lower(wanted), {ascii_lower("name")}))
           ] AS alike
    FROM (SELECT *, unnest(['Sales', 'Quantity', 'Discount', 'Profit']) AS wanted FROM headers))
SELECT file_name, wanted, found_name,
       CASE WHEN found_name IS NULL AND len(alike) > 0 THEN array_to_string(alike, ' | ') ELSE '' END AS suggestions,
       bool_or(wanted = 'Profit' AND found_name IS NOT NULL) OVER same_file
           AND count(found_name) OVER same_file > 1 AS can_fit
FROM matched
WINDOW same_file AS (PARTITION BY file_name)
"""
