"""Reference SQL for the staging views and marts, in the DuckDB dialect.

Tests run these statements over the same raw tables (registered as views
under their table names) and compare the result with the Spark jobs. Later
statements reuse the staging and mart statements as common table
expressions, so each rule is written once.
"""

# Characters trimmed from ids and labels: space, tab, LF, CR, FF, VT.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

STG_CUSTOMERS_SQL = f"""
SELECT trim(customer_id, {WS}) AS customer_id,
       trim(customer_unique_id, {WS}) AS customer_unique_id,
       CAST(customer_zip_code_prefix AS BIGINT) AS customer_zip_code_prefix,
       lower(trim(customer_city, {WS})) AS customer_city,
       upper(trim(customer_state, {WS})) AS customer_state
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
"""

STG_ORDERS_SQL = f"""
SELECT trim(order_id, {WS}) AS order_id,
       trim(customer_id, {WS}) AS customer_id,
       lower(trim(order_status, {WS})) AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS order_purchase_date,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id,
       CAST(order_item_id AS BIGINT) AS order_item_id,
       product_id,
       seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price,
       CAST(freight_value AS DECIMAL(18,2)) AS freight_value,
       CAST(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))
            AS DECIMAL(18,2)) AS total_item_value
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
"""

STG_PAYMENTS_SQL = f"""
SELECT trim(order_id, {WS}) AS order_id,
       CAST(payment_sequential AS BIGINT) AS payment_sequential,
       lower(trim(payment_type, {WS})) AS payment_type,
       CAST(payment_installments AS BIGINT) AS payment_installments,
       CAST(payment_value AS DECIMAL(18,2)) AS payment_value
FROM raw_order_payments
WHERE order_id IS NOT NULL AND payment_value >= 0
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm
FROM raw_products
WHERE product_id IS NOT NULL
"""

STG_REVIEWS_SQL = """
SELECT order_id, review_id, review_score, review_comment_title, review_comment_message
FROM raw_order_reviews
WHERE order_id IS NOT NULL
"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM raw_sellers
WHERE seller_id IS NOT NULL
"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id AS customer_key, customer_unique_id, customer_city, customer_state
FROM ({STG_CUSTOMERS_SQL}) s
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id AS product_key, product_category_name AS category_name,
       product_weight_g AS weight_g
FROM ({STG_PRODUCTS_SQL}) s
"""

DIM_SELLERS_SQL = f"""
SELECT seller_id AS seller_key, seller_city, seller_state, seller_zip_code_prefix
FROM ({STG_SELLERS_SQL}) s
"""

DIM_DATE_SQL = """
SELECT strftime(d, '%Y%m%d') AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS BIGINT) AS year,
       CAST(month(d) AS BIGINT) AS month,
       CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS d)
"""

FACT_ORDERS_SQL = f"""
SELECT i.order_id || '-' || CAST(i.order_item_id AS VARCHAR) AS order_item_sk,
       i.order_id AS order_key,
       i.product_id AS product_key,
       i.seller_id AS seller_key,
       o.customer_id AS customer_key,
       strftime(o.order_purchase_date, '%Y%m%d') AS date_key,
       i.price,
       i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_sale_amount,
       CAST(round(CAST(i.freight_value AS DECIMAL(38,10))
                  / NULLIF(CAST(i.price + i.freight_value AS DECIMAL(38,10)), 0), 6)
            AS DECIMAL(38,6)) AS freight_percentage
FROM ({STG_ORDER_ITEMS_SQL}) i
JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id
"""

BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'stg_customers' AS model, 'view' AS kind, COUNT(*) AS row_count FROM ({STG_CUSTOMERS_SQL})
UNION ALL SELECT 'stg_orders', 'view', COUNT(*) FROM ({STG_ORDERS_SQL})
UNION ALL SELECT 'stg_order_items', 'view', COUNT(*) FROM ({STG_ORDER_ITEMS_SQL})
UNION ALL SELECT 'stg_payments', 'view', COUNT(*) FROM ({STG_PAYMENTS_SQL})
UNION ALL SELECT 'stg_products', 'view', COUNT(*) FROM ({STG_PRODUCTS_SQL})
UNION ALL SELECT 'stg_reviews', 'view', COUNT(*) FROM ({STG_REVIEWS_SQL})
UNION ALL SELECT 'stg_sellers', 'view', COUNT(*) FROM ({STG_SELLERS_SQL})
UNION ALL SELECT 'dim_customers', 'table', COUNT(*) FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'dim_products', 'table', COUNT(*) FROM ({DIM_PRODUCTS_SQL})
UNION ALL SELECT 'dim_sellers', 'table', COUNT(*) FROM ({DIM_SELLERS_SQL})
UNION ALL SELECT 'dim_date', 'table', COUNT(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'fact_orders', 'table', COUNT(*) FROM ({FACT_ORDERS_SQL})
"""

# The raw tables as the loader lands them: loading CSV extracts of them must
# give back the same rows and counts.
RAW_TABLE_NAMES = (
    "raw_orders", "raw_customers", "raw_order_items", "raw_order_payments",
    "raw_order_reviews", "raw_products", "raw_sellers", "raw_category_translation",
)

INGEST_RAW_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_loaded FROM {t}" for t in RAW_TABLE_NAMES
)

INGEST_NEW_FILES_SQL = "SELECT * FROM raw_order_items"

# The latest landed version per order id; where different versions share the
# latest landing time the winner is open, and this statement picks any.
STREAM_ORDER_UPSERT_SQL = f"""
WITH s AS (
  SELECT trim(order_id, {WS}) AS order_id,
         trim(customer_id, {WS}) AS customer_id,
         lower(trim(order_status, {WS})) AS order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
         CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS order_purchase_date,
         CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
         CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
  FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) AS rn FROM s)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
