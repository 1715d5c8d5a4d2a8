"""DuckDB SQL equivalents of `plans.quality`, run against views named after the raw tables."""

from pyspark.sql.types import StructType

from basketlift.functions.csv_text import MISSING_MARKERS
from basketlift.plans.features_sql import CUTOFF, HISTORY
from basketlift.plans.statistics_sql import SUMMARY_AGGREGATES, unpivot_all_features_sql
from basketlift.sources import schemas

TABLES = {
    "loyalty_clients": schemas.CLIENTS,
    "products": schemas.PRODUCTS,
    "purchases": schemas.PURCHASES,
    "uplift_train": schemas.UPLIFT_TRAIN,
    "uplift_test": schemas.UPLIFT_TEST,
}

TABLE_OVERVIEW = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, {len(schema)} AS n_cols,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicates,
    {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS missing_total
FROM {table}""" for table, schema in TABLES.items())

DATA_DICTIONARY = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS dtype,
    count(*) - count({field.name}) AS missing, count(DISTINCT {field.name}) AS n_unique
FROM {table}""" for table, schema in TABLES.items() for field in schema)

RAW_PROFILE = f"""
SELECT table_name, column_name, dtype, missing, n_unique, n_rows, n_cols, missing_total, duplicates AS duplicate_rows
FROM ({DATA_DICTIONARY}) JOIN ({TABLE_OVERVIEW}) USING (table_name)
WHERE table_name <> 'purchases'"""

PURCHASE_DATA_DICTIONARY = f"SELECT * EXCLUDE (table_name) FROM ({DATA_DICTIONARY}) WHERE table_name = 'purchases'"

MISSING_REPORT = f"""
SELECT table_name, column_name AS feature, missing / nullif(n_rows, 0) AS missing_ratio,
    round_even(missing_ratio * 100 * 100, 0) / 100 AS missing_pct,
    row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name)::INT AS position
FROM ({DATA_DICTIONARY}) JOIN ({TABLE_OVERVIEW}) USING (table_name)
WHERE table_name <> 'uplift_test'"""

PURCHASE_NUMERIC_VALUES = unpivot_all_features_sql(
    "FROM purchases",
    [f.name for f in schemas.PURCHASES if f.dataType == schemas.NUMBER],
)

PURCHASE_NUMERIC_SUMMARY = f"SELECT feature, {SUMMARY_AGGREGATES} FROM ({PURCHASE_NUMERIC_VALUES}) GROUP BY feature"

KEY_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, count(*) AS n_rows, count(*) - count({join_key}) AS null_key_rows,
    count(*) FILTER (found) AS matched_rows, count({join_key}) FILTER (NOT found) AS unmatched_rows,
    count(DISTINCT {join_key}) FILTER (NOT found) AS unmatched_keys
FROM (SELECT {join_key}, coalesce({join_key} IN (SELECT {join_key} FROM {target}), false) AS found FROM {source})"""
    for relation, source, target, join_key in [
        ("purchases_to_products", "purchases", "products", "product_id"),
        ("purchases_to_clients", "purchases", "loyalty_clients", "client_id"),
        ("train_to_clients", "uplift_train", "loyalty_clients", "client_id"),
        ("test_to_clients", "uplift_test", "loyalty_clients", "client_id"),
        ("train_to_purchases", "uplift_train", "purchases", "client_id"),
        ("test_to_purchases", "uplift_test", "purchases", "client_id"),
        ("train_to_test", "uplift_train", "uplift_test", "client_id"),
    ]
)

CUTOFF_AUDIT = f"""
SELECT cutoff,
    (SELECT count(*) FROM purchases WHERE transaction_datetime < cutoff) AS lines_before,
    (SELECT count(*) FROM purchases WHERE transaction_datetime >= cutoff) AS lines_after,
    (SELECT count(*) FROM purchases WHERE transaction_datetime IS NULL) AS lines_without_time,
    (
        SELECT count(client_id)
        FROM (SELECT client_id, min(transaction_datetime) AS earliest FROM purchases GROUP BY client_id)
        WHERE earliest >= cutoff
    ) AS clients_only_after,
    (SELECT count(*) FROM loyalty_clients WHERE first_redeem_date >= cutoff) AS redeemed_after,
    (SELECT count(*) FROM loyalty_clients WHERE first_redeem_date < first_issue_date) AS redeemed_before_issue
FROM ({CUTOFF})"""

RECEIPT_SPEND_AUDIT = f"""
WITH numbered AS (
    SELECT *, CASE WHEN transaction_id IS NULL THEN row_number() OVER () END AS own_receipt FROM ({HISTORY})
), per_receipt AS (
    SELECT client_id, count(DISTINCT purchase_sum) AS amounts, sum(purchase_sum) AS summed, max(purchase_sum) AS largest
    FROM numbered
    GROUP BY client_id, transaction_id, own_receipt
)
SELECT client_id, count(*) AS receipts, count(*) FILTER (amounts > 1) AS conflicting_receipts,
    coalesce(sum(summed), 0) AS line_spend, coalesce(sum(largest), 0) AS receipt_spend,
    CASE WHEN round(receipt_spend, 2) <> 0 THEN line_spend / receipt_spend END AS inflation
FROM per_receipt
GROUP BY client_id"""

MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def parsed_files_cte(table: str, schema: StructType) -> str:
    """Build CTEs that parse CSV content: `files` (missing columns in `lacking`) and `records` (string cells)."""
    column_exprs = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in schema.names
    )
    return rf"""
WITH split AS (
    SELECT file_name, [
        [
            if(regexp_full_match(cell, '".*"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(ltrim(coalesce(content, ''), chr(65279)), '\r?\n')
        IF regexp_matches(line, '\S')
    ] AS lines
    FROM {table}
), files AS (
    SELECT file_name, lines[1] AS header, lines[2:] AS body,
        [name FOR name IN {sorted(schema.names)} IF NOT coalesce(list_contains(header, name), false)] AS lacking
    FROM split
), records AS (
    SELECT file_name, len(fields) < len(header) AS is_short, {column_exprs}
    FROM (SELECT file_name, header, unnest(body) AS fields FROM files WHERE len(lacking) = 0)
)"""


def cast_cell_sql(column: str, schema: StructType) -> str:
    """Return a SQL expression that casts a string column of `records` to its schema type."""
    trimmed = f"trim({column}, ' ')"
    if schema[column].dataType == schemas.NUMBER:
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        value = f"try_cast({trimmed} AS DOUBLE)"
        return f"if(regexp_full_match({trimmed}, '{pattern}') AND isfinite({value}), {value}, NULL)"
    if schema[column].dataType == schemas.TIME:
        pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
        return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS TIMESTAMP), NULL)"
    return f"if({column} IN ({MISSING_MARKERS_SQL}), NULL, {column})"


_MISSING_CELL_COUNT = " + ".join(
    f"coalesce({name} IN ({MISSING_MARKERS_SQL}), true)::INT"
    for name in schemas.PURCHASES.names
)
_NULL_CELL_COUNT = " + ".join(
    f"({cast_cell_sql(name, schemas.PURCHASES)} IS NULL)::INT"
    for name in schemas.PURCHASES.names
)

PURCHASE_FILE_VALIDATION = f"""{parsed_files_cte("purchase_files", schemas.PURCHASES)}, checked AS (
    SELECT file_name, is_short, {_MISSING_CELL_COUNT} AS absent, {_NULL_CELL_COUNT} - absent AS bad FROM records
), totals AS (
    SELECT file_name, count(*) FILTER (is_short) AS short_records, coalesce(sum(absent), 0)::BIGINT AS missing_cells,
        coalesce(sum(bad), 0)::BIGINT AS bad_cells, count(*) FILTER (bad > 0) AS bad_records
    FROM files LEFT JOIN checked USING (file_name)
    WHERE len(lacking) = 0
    GROUP BY file_name
)
SELECT file_name,
    CASE WHEN header IS NULL THEN 'empty' WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    if(status = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing_columns,
    len(body) AS records, short_records, missing_cells, bad_cells, bad_records
FROM files LEFT JOIN totals USING (file_name)"""

# Timestamp format name -> (regex that matches it, DuckDB strptime format).
_TIME_FORMATS = {
    "iso": (r"\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "date": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "iso_t": (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?", "%Y-%m-%dT%H:%M:%S"),
    "slashed": (r"\d{4}/\d\d/\d\d \d\d?:\d\d:\d\d", "%Y/%m/%d %H:%M:%S"),
    "dotted": (r"\d\d\.\d\d\.\d{4} \d\d?:\d\d", "%d.%m.%Y %H:%M"),
}

_TIME_PARSE_CASES = " ".join(
    f"WHEN regexp_full_match(trim(cell, ' '), '{pattern}') "
    f"THEN struct_pack(name := '{name}', moment := try_strptime(trim(cell, ' Z'), '{time_format}'))"
    for name, (pattern, time_format) in _TIME_FORMATS.items()
)

TIME_CELLS = " UNION ALL ".join(
    f"({parsed_files_cte(table, schema)} "
    f"SELECT file_name, '{field.name}' AS column_name, {field.name} AS cell FROM records)"
    for table, schema in [
        ("client_files", schemas.CLIENTS),
        ("purchase_files", schemas.PURCHASES),
    ]
    for field in schema
    if field.dataType == schemas.TIME
)

TIME_FORMATS_PER_FILE = f"""
SELECT file_name, column_name,
    CASE WHEN coalesce(cell IN ({MISSING_MARKERS_SQL}), true) THEN 'missing'
        WHEN reading.moment IS NULL THEN 'unreadable' ELSE reading.name END AS layout,
    count(*) AS cells, min(reading.moment) AS earliest, max(reading.moment) AS latest
FROM (SELECT *, CASE {_TIME_PARSE_CASES} END AS reading FROM ({TIME_CELLS}))
GROUP BY ALL"""
