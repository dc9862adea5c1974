"""Reference SQL (DuckDB dialect) for the 62-check suite: one row per check
with the number of rows its check returns, graded pass, warn or error."""

from sellstar.plans import reference_sql as R

MODEL_SQL = {
    "stg_customers": R.STG_CUSTOMERS_SQL,
    "stg_orders": R.STG_ORDERS_SQL,
    "stg_order_items": R.STG_ORDER_ITEMS_SQL,
    "stg_payments": R.STG_PAYMENTS_SQL,
    "stg_products": R.STG_PRODUCTS_SQL,
    "stg_reviews": R.STG_REVIEWS_SQL,
    "stg_sellers": R.STG_SELLERS_SQL,
    "dim_customers": R.DIM_CUSTOMERS_SQL,
    "dim_products": R.DIM_PRODUCTS_SQL,
    "dim_sellers": R.DIM_SELLERS_SQL,
    "dim_date": R.DIM_DATE_SQL,
    "fact_orders": R.FACT_ORDERS_SQL,
}

STATUSES = "'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'"
PAYMENT_TYPES = "'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'"


def _count(model: str, where: str) -> str:
    return f"(SELECT COUNT(*) FROM ({MODEL_SQL[model]}) m WHERE {where})"


def _unique(model: str, col: str) -> str:
    return (
        f"(SELECT COUNT(*) FROM (SELECT {col} FROM ({MODEL_SQL[model]}) m WHERE {col} IS NOT NULL "
        f"GROUP BY {col} HAVING COUNT(*) > 1))"
    )


def _rows_between(model: str, lo: int, hi: int) -> str:
    return f"(SELECT COUNT(*) FROM (SELECT COUNT(*) AS n FROM ({MODEL_SQL[model]}) m) WHERE NOT (n BETWEEN {lo} AND {hi}))"


def _reference(model: str, col: str, parent: str, field: str) -> str:
    return (
        f"(SELECT COUNT(*) FROM ({MODEL_SQL[model]}) m WHERE {col} IS NOT NULL AND {col} NOT IN "
        f"(SELECT {field} FROM ({MODEL_SQL[parent]}) p WHERE {field} IS NOT NULL))"
    )


# The two declared type checks pass by construction: order ids are text and
# purchase times are timestamps.
SUITE_CHECKS = [
    ("stg_customers", "customer_id", "not_null", "error", _count("stg_customers", "customer_id IS NULL")),
    ("stg_customers", "customer_unique_id", "not_null", "error", _count("stg_customers", "customer_unique_id IS NULL")),
    ("stg_orders", "order_id", "not_null", "error", _count("stg_orders", "order_id IS NULL")),
    ("stg_orders", "order_id", "unique", "error", _unique("stg_orders", "order_id")),
    ("stg_orders", "order_id", "expect_column_values_to_be_of_type", "error", "0"),
    ("stg_orders", "customer_id", "not_null", "error", _count("stg_orders", "customer_id IS NULL")),
    ("stg_orders", "order_status", "expect_column_values_to_be_in_set", "error",
     _count("stg_orders", f"order_status IS NULL OR order_status NOT IN ({STATUSES})")),
    ("stg_orders", "order_purchase_timestamp", "expect_column_values_to_be_of_type", "error", "0"),
    ("stg_order_items", "order_id", "not_null", "error", _count("stg_order_items", "order_id IS NULL")),
    ("stg_order_items", "product_id", "not_null", "error", _count("stg_order_items", "product_id IS NULL")),
    ("stg_order_items", "seller_id", "not_null", "error", _count("stg_order_items", "seller_id IS NULL")),
    ("stg_order_items", "price", "expect_column_values_to_be_between", "error", _count("stg_order_items", "NOT (price > 0)")),
    ("stg_order_items", "freight_value", "expect_column_values_to_be_between", "error",
     _count("stg_order_items", "NOT (freight_value >= 0)")),
    ("stg_payments", "order_id", "not_null", "error", _count("stg_payments", "order_id IS NULL")),
    ("stg_payments", "payment_value", "not_null", "error", _count("stg_payments", "payment_value IS NULL")),
    ("stg_payments", "payment_value", "expect_column_values_to_be_between", "error",
     _count("stg_payments", "NOT (payment_value BETWEEN 0 AND 100000)")),
    ("stg_payments", "payment_type", "expect_column_values_to_be_in_set", "error",
     _count("stg_payments", f"payment_type IS NULL OR payment_type NOT IN ({PAYMENT_TYPES})")),
    ("stg_payments", "payment_installments", "expect_column_values_to_be_between", "error",
     _count("stg_payments", "NOT (payment_installments BETWEEN 0 AND 24)")),
    ("stg_products", "product_id", "not_null", "error", _count("stg_products", "product_id IS NULL")),
    ("stg_products", "product_id", "unique", "error", _unique("stg_products", "product_id")),
    ("stg_products", "product_weight_g", "expect_column_values_to_be_between", "warn",
     _count("stg_products", "NOT (product_weight_g > 0)")),
    ("stg_sellers", "seller_id", "not_null", "error", _count("stg_sellers", "seller_id IS NULL")),
    ("stg_sellers", "seller_id", "unique", "error", _unique("stg_sellers", "seller_id")),
    ("stg_reviews", "review_id", "not_null", "error", _count("stg_reviews", "review_id IS NULL")),
    ("stg_reviews", "order_id", "not_null", "error", _count("stg_reviews", "order_id IS NULL")),
    ("stg_reviews", "review_score", "expect_column_values_to_be_between", "error",
     _count("stg_reviews", "NOT (review_score BETWEEN 1 AND 5)")),
    ("dim_customers", "", "expect_table_row_count_to_be_between", "error", _rows_between("dim_customers", 90000, 110000)),
    ("dim_customers", "customer_key", "not_null", "error", _count("dim_customers", "customer_key IS NULL")),
    ("dim_customers", "customer_key", "unique", "error", _unique("dim_customers", "customer_key")),
    ("dim_customers", "customer_state", "expect_column_value_lengths_to_equal", "error",
     _count("dim_customers", "length(customer_state) <> 2")),
    ("dim_products", "product_key", "not_null", "error", _count("dim_products", "product_key IS NULL")),
    ("dim_products", "product_key", "unique", "error", _unique("dim_products", "product_key")),
    ("dim_sellers", "", "expect_table_row_count_to_be_between", "error", _rows_between("dim_sellers", 3000, 4000)),
    ("dim_sellers", "seller_key", "not_null", "error", _count("dim_sellers", "seller_key IS NULL")),
    ("dim_sellers", "seller_key", "unique", "error", _unique("dim_sellers", "seller_key")),
    ("dim_sellers", "seller_state", "expect_column_value_lengths_to_equal", "error",
     _count("dim_sellers", "length(seller_state) <> 2")),
    ("dim_date", "", "expect_table_row_count_to_equal", "error", _rows_between("dim_date", 1096, 1096)),
    ("dim_date", "date_key", "not_null", "error", _count("dim_date", "date_key IS NULL")),
    ("dim_date", "date_key", "unique", "error", _unique("dim_date", "date_key")),
    ("dim_date", "date_key", "expect_column_value_lengths_to_equal", "error", _count("dim_date", "length(date_key) <> 8")),
    ("dim_date", "date_key", "expect_column_values_to_match_regex", "error",
     _count("dim_date", "NOT regexp_matches(date_key, '^[0-9]{8}$')")),
    ("dim_date", "month", "expect_column_values_to_be_between", "error", _count("dim_date", "NOT (month BETWEEN 1 AND 12)")),
    ("dim_date", "quarter", "expect_column_values_to_be_between", "error", _count("dim_date", "NOT (quarter BETWEEN 1 AND 4)")),
    ("dim_date", "day_of_week", "expect_column_values_to_be_between", "error",
     _count("dim_date", "NOT (day_of_week BETWEEN 1 AND 7)")),
    ("fact_orders", "", "expect_table_row_count_to_be_between", "error", _rows_between("fact_orders", 100000, 130000)),
    ("fact_orders", "order_item_sk", "not_null", "error", _count("fact_orders", "order_item_sk IS NULL")),
    ("fact_orders", "order_item_sk", "unique", "error", _unique("fact_orders", "order_item_sk")),
    ("fact_orders", "order_key", "not_null", "error", _count("fact_orders", "order_key IS NULL")),
    ("fact_orders", "customer_key", "not_null", "error", _count("fact_orders", "customer_key IS NULL")),
    ("fact_orders", "customer_key", "relationships", "error",
     _reference("fact_orders", "customer_key", "dim_customers", "customer_key")),
    ("fact_orders", "product_key", "not_null", "error", _count("fact_orders", "product_key IS NULL")),
    ("fact_orders", "product_key", "relationships", "error",
     _reference("fact_orders", "product_key", "dim_products", "product_key")),
    ("fact_orders", "seller_key", "not_null", "error", _count("fact_orders", "seller_key IS NULL")),
    ("fact_orders", "seller_key", "relationships", "error",
     _reference("fact_orders", "seller_key", "dim_sellers", "seller_key")),
    ("fact_orders", "date_key", "not_null", "error", _count("fact_orders", "date_key IS NULL")),
    ("fact_orders", "date_key", "relationships", "error", _reference("fact_orders", "date_key", "dim_date", "date_key")),
    ("fact_orders", "date_key", "expect_column_values_to_match_regex", "error",
     _count("fact_orders", "NOT regexp_matches(date_key, '^[0-9]{8}$')")),
    ("fact_orders", "price", "expect_column_values_to_be_between", "error", _count("fact_orders", "NOT (price > 0)")),
    ("fact_orders", "price", "expect_column_mean_to_be_between", "error",
     f"(SELECT COUNT(*) FROM (SELECT AVG(price) AS a FROM ({MODEL_SQL['fact_orders']}) m) WHERE NOT (a BETWEEN 50 AND 200))"),
    ("fact_orders", "freight_value", "expect_column_values_to_be_between", "error",
     _count("fact_orders", "NOT (freight_value >= 0)")),
    ("fact_orders", "total_sale_amount", "expect_column_values_to_be_between", "error",
     _count("fact_orders", "NOT (total_sale_amount > 0)")),
    ("fact_orders", "freight_percentage", "expect_column_values_to_be_between", "error",
     _count("fact_orders", "NOT (freight_percentage BETWEEN 0 AND 1)")),
]

RUN_QUALITY_SUITE_SQL = (
    "SELECT model, \"column\", test, failures, severity, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS \"column\", '{t}' AS test, CAST({q} AS BIGINT) AS failures, "
        f"'{sev}' AS severity"
        for m, c, t, sev, q in SUITE_CHECKS
    )
    + "\n)"
)
