"""Reference SQL (DuckDB dialect) for the check jobs."""

from sellstar.plans.reference_sql import (
    DIM_CUSTOMERS_SQL,
    FACT_ORDERS_SQL,
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
    STG_REVIEWS_SQL,
    STG_SELLERS_SQL,
)

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({STG_REVIEWS_SQL}) r WHERE review_id IS NULL"

CHECK_UNIQUE_SQL = f"""
SELECT order_id, COUNT(*) AS n_rows FROM ({STG_ORDERS_SQL}) o
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = f"""
SELECT f.order_item_sk, f.order_key, f.customer_key FROM ({FACT_ORDERS_SQL}) f
WHERE f.customer_key IS NOT NULL
  AND f.customer_key NOT IN (SELECT customer_key FROM ({DIM_CUSTOMERS_SQL}) c
                             WHERE customer_key IS NOT NULL)
"""

CHECK_EXPRESSION_TRUE_SQL = f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date FROM ({STG_ORDERS_SQL}) o
WHERE NOT (order_delivered_customer_date >= order_purchase_timestamp)
"""

CHECK_EXPRESSION_BETWEEN_SQL = f"""
SELECT order_id, COUNT(*) AS observed FROM ({STG_ORDER_ITEMS_SQL}) i
GROUP BY order_id HAVING NOT (COUNT(*) BETWEEN 1 AND 10)
"""

CHECK_EQUAL_EXPRESSION_SQL = f"""
WITH l AS (SELECT seller_key, SUM(price) AS v FROM ({FACT_ORDERS_SQL}) f GROUP BY seller_key),
r AS (SELECT seller_id AS seller_key, SUM(price) AS v FROM ({STG_ORDER_ITEMS_SQL}) i GROUP BY seller_id)
SELECT coalesce(l.seller_key, r.seller_key) AS seller_key,
       CAST(coalesce(l.v, 0) AS DECIMAL(28,2)) AS left_value,
       CAST(coalesce(r.v, 0) AS DECIMAL(28,2)) AS right_value
FROM l FULL JOIN r ON l.seller_key = r.seller_key
WHERE abs(coalesce(l.v, 0) - coalesce(r.v, 0)) > 0
"""

CHECK_VALUES_BETWEEN_SQL = f"SELECT * FROM ({STG_ORDER_ITEMS_SQL}) i WHERE NOT (price > 0)"

CHECK_COLUMN_STAT_BETWEEN_SQL = f"""
SELECT seller_key, AVG(price)::DOUBLE AS observed FROM ({FACT_ORDERS_SQL}) f
GROUP BY seller_key HAVING NOT (AVG(price) BETWEEN 50 AND 200)
"""

CHECK_MEDIAN_QUANTILE_BETWEEN_SQL = f"""
SELECT seller_key, quantile_cont(freight_value::DOUBLE, 0.9) AS observed FROM ({FACT_ORDERS_SQL}) f
GROUP BY seller_key HAVING NOT (quantile_cont(freight_value::DOUBLE, 0.9) BETWEEN 0 AND 60)
"""

CHECK_DISTINCT_COUNT_SQL = f"""
SELECT seller_key, COUNT(DISTINCT product_key) AS observed FROM ({FACT_ORDERS_SQL}) f
GROUP BY seller_key HAVING NOT (COUNT(DISTINCT product_key) BETWEEN 1 AND 500)
"""

CHECK_UNIQUE_PROPORTION_SQL = f"""
SELECT observed FROM (
  SELECT COUNT(DISTINCT customer_unique_id) / NULLIF(COUNT(customer_unique_id), 0) AS observed
  FROM ({STG_CUSTOMERS_SQL}) c)
WHERE NOT (observed BETWEEN 0.99 AND 1)
"""

CHECK_DISTINCT_COUNT_OTHER_TABLE_SQL = f"""
SELECT * FROM (
  SELECT (SELECT COUNT(DISTINCT order_id) FROM ({STG_ORDERS_SQL}) o) AS left_count,
         (SELECT COUNT(DISTINCT order_key) FROM ({FACT_ORDERS_SQL}) f) AS right_count)
WHERE left_count <> right_count
"""

CHECK_DISTINCT_VALUES_SET_SQL = f"""
WITH v AS (SELECT DISTINCT payment_type AS value FROM ({STG_PAYMENTS_SQL}) p),
s AS (SELECT unnest(['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined']) AS value)
SELECT value, 'unexpected' AS side FROM v WHERE value IS NULL OR value NOT IN (SELECT value FROM s)
UNION ALL
SELECT value, 'missing' AS side FROM s WHERE value NOT IN (SELECT value FROM v WHERE value IS NOT NULL)
"""

CHECK_MOST_COMMON_VALUE_SQL = f"""
SELECT value, row_count FROM (
  SELECT order_status AS value, COUNT(*) AS row_count FROM ({STG_ORDERS_SQL}) o
  WHERE order_status IS NOT NULL GROUP BY order_status
  ORDER BY row_count DESC, value LIMIT 1)
WHERE value NOT IN ('shipped')
"""

CHECK_PAIR_GREATER_SQL = f"""
SELECT order_id, order_delivered_customer_date, order_delivered_carrier_date FROM ({STG_ORDERS_SQL}) o
WHERE NOT (order_delivered_customer_date > order_delivered_carrier_date)
"""

CHECK_PAIR_EQUAL_SQL = f"""
SELECT order_id, order_purchase_date AS purchase_date, CAST(order_approved_at AS DATE) AS approved_date
FROM ({STG_ORDERS_SQL}) o WHERE order_purchase_date <> CAST(order_approved_at AS DATE)
"""

CHECK_PAIR_IN_SET_SQL = f"""
SELECT order_id, payment_sequential, payment_type, payment_installments FROM ({STG_PAYMENTS_SQL}) p
WHERE payment_type IS NOT NULL AND payment_installments IS NOT NULL
  AND NOT ((payment_type = 'credit_card' AND payment_installments BETWEEN 1 AND 24)
           OR (payment_type IN ('boleto', 'voucher', 'debit_card', 'not_defined')
               AND payment_installments = 1))
"""

CHECK_COMPOUND_UNIQUE_SQL = f"""
SELECT order_id, order_item_id, COUNT(*) AS n_rows FROM ({STG_ORDER_ITEMS_SQL}) i
WHERE NOT (order_id IS NULL AND order_item_id IS NULL)
GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
"""

CHECK_MULTICOLUMN_SUM_SQL = f"""
SELECT observed FROM (
  SELECT CAST(coalesce(SUM(price), 0) + coalesce(SUM(freight_value), 0) AS DECIMAL(28,2)) AS observed
  FROM ({FACT_ORDERS_SQL}) f)
WHERE observed <> 0
"""

CHECK_UNIQUE_WITHIN_RECORD_SQL = f"""
SELECT order_id, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date
FROM ({STG_ORDERS_SQL}) o
WHERE NOT (order_approved_at IS NULL AND order_delivered_carrier_date IS NULL
           AND order_delivered_customer_date IS NULL)
  AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
       OR order_delivered_customer_date IS NULL
       OR order_approved_at = order_delivered_carrier_date
       OR order_approved_at = order_delivered_customer_date
       OR order_delivered_carrier_date = order_delivered_customer_date)
"""

CHECK_WITHIN_N_STDEVS_SQL = f"""
WITH s AS (SELECT seller_id, SUM(price) AS total FROM ({STG_ORDER_ITEMS_SQL}) i GROUP BY seller_id),
st AS (SELECT AVG(total::DOUBLE) AS mu, stddev_samp(total::DOUBLE) AS sd FROM s)
SELECT seller_id, CAST(total AS DECIMAL(28,2)) AS total, (total::DOUBLE - mu) / sd AS z
FROM s, st WHERE sd IS NOT NULL AND sd <> 0 AND abs((total::DOUBLE - mu) / sd) > 3
"""

CHECK_MOVING_STDEVS_SQL = f"""
WITH d AS (
  SELECT CAST(strptime(date_key, '%Y%m%d') AS DATE) AS date_day, SUM(total_sale_amount)::DOUBLE AS x
  FROM ({FACT_ORDERS_SQL}) f GROUP BY 1),
v AS (SELECT date_day, coalesce(ln(CASE WHEN x <> 0 AND x > 0 THEN x END), 0) AS v FROM d),
m AS (SELECT date_day, v - coalesce(lag(v) OVER (ORDER BY date_day), 0) AS metric FROM v),
z AS (SELECT date_day, metric,
             (metric - AVG(metric) OVER w)
               / NULLIF(stddev_samp(metric) OVER w, 0) AS z
      FROM m WINDOW w AS (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT date_day, metric, z FROM z
WHERE date_day >= DATE '2018-10-04' AND date_day < DATE '2018-10-18' AND abs(z) > 3
"""

CHECK_DATA_EVERY_PERIOD_SQL = f"""
WITH o AS (SELECT order_purchase_date AS d FROM ({STG_ORDERS_SQL}) x),
b AS (SELECT min(d) AS s, max(d) AS e FROM o),
spine AS (SELECT CAST(unnest(generate_series(s, e - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
          FROM b WHERE e > s)
SELECT missing_date FROM spine WHERE missing_date NOT IN (SELECT d FROM o WHERE d IS NOT NULL)
"""

CHECK_RECENT_DATA_SQL = f"""
SELECT latest FROM (
  SELECT coalesce(max(order_purchase_timestamp), TIMESTAMP '1970-01-01') AS latest
  FROM ({STG_ORDERS_SQL}) o WHERE order_purchase_timestamp <= TIMESTAMP '2018-10-20 00:00:00')
WHERE latest < TIMESTAMP '2018-10-19 00:00:00'
"""

CHECK_GROUPED_RECENT_DATA_SQL = f"""
SELECT seller_id, latest FROM (
  SELECT seller_id,
         max(CASE WHEN shipping_limit_date <= TIMESTAMP '2018-10-18' THEN shipping_limit_date END)
           AS latest
  FROM ({STG_ORDER_ITEMS_SQL}) i WHERE seller_id IS NOT NULL GROUP BY seller_id)
WHERE latest IS NULL OR latest < TIMESTAMP '2018-07-20 00:00:00'
"""

CHECK_ROW_COUNT_SQL = f"""
SELECT order_status, COUNT(*) AS row_count FROM ({STG_ORDERS_SQL}) o
GROUP BY order_status HAVING COUNT(*) < 100
"""

CHECK_ROW_COUNT_OTHER_TABLE_SQL = f"""
SELECT * FROM (
  SELECT (SELECT COUNT(*) FROM ({FACT_ORDERS_SQL}) f) AS row_count,
         (SELECT COUNT(*) FROM ({STG_ORDER_ITEMS_SQL}) i) AS compare_count,
         1.0::DOUBLE AS factor)
WHERE row_count <> compare_count * factor
"""

CHECK_VALUES_IN_SET_SQL = f"""
SELECT order_id, order_status FROM ({STG_ORDERS_SQL}) o
WHERE order_status IS NULL OR order_status NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
"""

CHECK_VALUES_NOT_IN_SET_SQL = f"""
SELECT order_id, payment_sequential, payment_type FROM ({STG_PAYMENTS_SQL}) p
WHERE payment_type IN ('not_defined')
"""

CHECK_VALUES_NULL_SQL = f"""
SELECT review_id, order_id, review_comment_title FROM ({STG_REVIEWS_SQL}) r
WHERE review_score = 5 AND review_comment_title IS NOT NULL
"""

CHECK_VALUES_INCREASING_SQL = f"""
SELECT order_id, payment_sequential, previous_value FROM (
  SELECT order_id, payment_sequential,
         lag(payment_sequential) OVER (PARTITION BY order_id ORDER BY payment_sequential)
           AS previous_value
  FROM ({STG_PAYMENTS_SQL}) p)
WHERE NOT (payment_sequential > previous_value)
"""

CHECK_CONSISTENT_CASING_SQL = f"""
SELECT lower(seller_city) AS city_lower, COUNT(*) AS variants FROM (
  SELECT DISTINCT seller_city FROM ({STG_SELLERS_SQL}) s WHERE seller_city IS NOT NULL)
GROUP BY lower(seller_city) HAVING COUNT(*) > 1
"""

CHECK_LENGTH_BETWEEN_SQL = f"""
SELECT review_id, order_id, CAST(length(review_comment_message) AS BIGINT) AS message_length
FROM ({STG_REVIEWS_SQL}) r
WHERE NOT (length(review_comment_message) BETWEEN 1 AND 1000)
"""

CHECK_LENGTH_EQUAL_SQL = f"""
SELECT customer_key, customer_state FROM ({DIM_CUSTOMERS_SQL}) c WHERE length(customer_state) <> 2
"""

CHECK_LIKE_PATTERNS_SQL = f"""
SELECT order_id, order_item_id FROM ({STG_ORDER_ITEMS_SQL}) i WHERE order_id LIKE '% %'
"""

CHECK_REGEX_PATTERNS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix FROM ({STG_SELLERS_SQL}) s
WHERE NOT regexp_full_match(seller_zip_code_prefix, '[0-9]{{5}}')
"""

CHECK_SCHEMA_CONTRACT_SQL = """
WITH expected AS (
  SELECT * FROM (VALUES
    (1, 'product_id'), (2, 'product_category_name'), (3, 'product_name_length'),
    (4, 'product_description_length'), (5, 'product_photos_qty'), (6, 'product_weight_g'),
    (7, 'product_length_cm'), (8, 'product_height_cm'), (9, 'product_width_cm')) AS e(position, name)),
actual AS (
  SELECT CAST(ordinal_position AS INT) AS position, column_name AS name
  FROM information_schema.columns WHERE table_name = 'raw_products')
SELECT CAST(coalesce(e.position, a.position) AS INT) AS position, e.name AS expected, a.name AS actual
FROM expected e FULL JOIN actual a ON e.position = a.position
WHERE upper(e.name) IS DISTINCT FROM upper(a.name)
"""
