"""Reference SQL for the jobs that follow loads, in the DuckDB dialect."""

from sellstar.plans.reference_sql import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, DIM_SELLERS_SQL, FACT_ORDERS_SQL, WS

INCREMENTAL_FACT_REFRESH_SQL = f"""
WITH f AS (
    SELECT strftime(CAST(o.order_purchase_timestamp AS TIMESTAMP), '%Y-%m') AS month,
           strftime(greatest(CAST(i._loaded_at AS TIMESTAMP), CAST(o._loaded_at AS TIMESTAMP)), '%Y-%m') AS load,
           CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS amount
    FROM raw_order_items i JOIN raw_orders o ON i.order_id = trim(o.order_id, {WS})
    WHERE i.product_id IS NOT NULL AND i.seller_id IS NOT NULL AND o.customer_id IS NOT NULL)
SELECT month, COUNT(*) AS fact_rows, CAST(coalesce(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT load) AS refreshes, MAX(load) AS last_refresh
FROM f GROUP BY month
"""

# Rules by raw table: the columns that staging needs filled.
_FILLED = (
    ("raw_customers", "customer_id IS NULL", "customer_unique_id IS NULL"),
    ("raw_orders", "order_id IS NULL", "customer_id IS NULL"),
    ("raw_order_items", "order_id IS NULL", "product_id IS NULL", "seller_id IS NULL"),
    ("raw_order_payments", "order_id IS NULL", "payment_value IS NULL OR payment_value < 0"),
    ("raw_products", "product_id IS NULL"),
    ("raw_order_reviews", "order_id IS NULL"),
    ("raw_sellers", "seller_id IS NULL"),
)

QUARANTINE_REJECTED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule.split()[0]}' AS column_name, COUNT(*) FILTER ({rule}) AS failed_rows, "
    f"COUNT(*) FILTER ({' OR '.join(rules)}) AS rejected_rows, COUNT(*) FILTER (NOT ({' OR '.join(rules)})) AS staged_rows FROM {table}"
    for table, *rules in _FILLED
    for rule in rules
)


def _checked_months(facts: str) -> str:
    """Rows, failed rows and revenue of each purchase month of a fact."""
    return f"""
    SELECT date_key[1:4] || '-' || date_key[5:6] AS month, count(*) AS n, sum(total_sale_amount) AS revenue,
      count(*) FILTER (order_item_sk IS NULL OR copies > 1 OR customer_key NOT IN (SELECT customer_key FROM ({DIM_CUSTOMERS_SQL}) x)
        OR product_key NOT IN (SELECT product_key FROM ({DIM_PRODUCTS_SQL}) x) OR seller_key NOT IN (SELECT seller_key FROM ({DIM_SELLERS_SQL}) x)
        OR date_key NOT BETWEEN '20160101' AND '20181231' OR price <= 0 OR total_sale_amount <= 0 OR freight_value < 0) AS failed
    FROM (SELECT *, count(*) OVER (PARTITION BY order_item_sk) AS copies FROM ({facts}) f) g GROUP BY 1"""


_EARLY_FACT_SQL = FACT_ORDERS_SQL
for _table in ("raw_orders", "raw_order_items"):
    _EARLY_FACT_SQL = _EARLY_FACT_SQL.replace(f"FROM {_table}\n", f"FROM (SELECT * FROM {_table} WHERE _loaded_at < TIMESTAMP '2018-01-01') landed\n")

PUBLISH_CHECKED_SALES_SQL = f"""
WITH early AS ({_checked_months(_EARLY_FACT_SQL)}), late AS ({_checked_months(FACT_ORDERS_SQL)})
SELECT l.month, l.n AS fact_rows, l.failed AS failed_rows, l.failed * 10 <= l.n AS passed,
  CASE WHEN l.failed * 10 <= l.n THEN l.n WHEN e.failed * 10 <= e.n THEN e.n ELSE 0 END AS published_rows,
  coalesce(CASE WHEN l.failed * 10 <= l.n THEN l.revenue WHEN e.failed * 10 <= e.n THEN e.revenue END, 0)::DECIMAL(28,2) AS published_revenue
FROM late l LEFT JOIN early e USING (month)
"""
