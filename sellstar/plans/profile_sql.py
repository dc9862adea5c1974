"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from sellstar.sources.raw import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


LOAD_AUDIT_SQL = (
    "WITH t AS ("
    + _union(
        [f"SELECT '{t}' AS table_name, true AS found, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES]
    )
    + ") SELECT * FROM t UNION ALL SELECT 'TOTAL', true, SUM(row_count) FROM t"
)

NULL_REPORT_SQL = "SELECT * FROM (" + _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"round(100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*), 2) AS null_pct FROM {t}"
        for t in RAW_TABLES
        for c in RAW_SCHEMAS[t].fieldNames()
    ]
) + ") WHERE null_count > 0"

COLUMN_PROFILE_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, {str(f.nullable).lower()} AS nullable, "
        f"COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
        f"coalesce(round(100.0 * COUNT(*) FILTER (WHERE {f.name} IS NULL) / NULLIF(COUNT(*), 0), 2), 0)"
        f" AS null_pct, COUNT(DISTINCT {f.name}) AS distinct_count, "
        + (
            f"min(length({f.name})) AS min_length, max(length({f.name})) AS max_length"
            if f.dataType.simpleString() == "string"
            else "NULL AS min_length, NULL AS max_length"
        )
        + f" FROM {t}"
        for t in RAW_TABLES
        for i, f in enumerate(RAW_SCHEMAS[t].fields)
    ]
)

DUPLICATE_REPORT_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{k}' AS key_column, COUNT(*) AS total_rows, "
        f"COUNT(DISTINCT {k}) AS distinct_keys, COUNT(*) - COUNT(DISTINCT {k}) AS duplicates FROM {t}"
        for t, k in RAW_KEYS.items()
    ]
)

ORDER_DATE_RANGE_SQL = """
SELECT min(ts) AS earliest_order, max(ts) AS latest_order,
       CAST(CAST(max(ts) AS DATE) - CAST(min(ts) AS DATE) AS BIGINT) AS days_span
FROM (SELECT CAST(order_purchase_timestamp AS TIMESTAMP) AS ts FROM raw_orders) WHERE ts IS NOT NULL
"""

MONTHLY_ORDER_VOLUME_SQL = """
SELECT strftime(CAST(order_purchase_timestamp AS TIMESTAMP), '%Y-%m') AS month, COUNT(*) AS order_count
FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

STATUS_DISTRIBUTION_SQL = """
SELECT order_status, COUNT(*) AS order_count,
       round(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct
FROM raw_orders GROUP BY order_status
"""

PAYMENT_TYPE_DISTRIBUTION_SQL = """
SELECT payment_type, COUNT(*) AS payment_count, round(AVG(payment_value), 2) AS avg_value
FROM raw_order_payments GROUP BY payment_type
"""
