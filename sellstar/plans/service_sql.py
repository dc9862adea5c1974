"""Reference SQL (DuckDB) of the reports on service, visits, baskets and intake."""

from sellstar.plans.reference_sql import (
    DIM_CUSTOMERS_SQL,
    DIM_PRODUCTS_SQL,
    FACT_ORDERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_CUSTOMERS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
    STG_REVIEWS_SQL,
    STG_SELLERS_SQL,
    WS,
)

DELIVERY_DELAY_REPORT_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, min(order_purchase_timestamp)::DATE AS b,
    max(order_delivered_customer_date)::DATE AS d, max(order_estimated_delivery_date)::DATE AS e
  FROM ({STG_ORDERS_SQL}) s GROUP BY ALL HAVING d IS NOT NULL),
c AS (SELECT DISTINCT customer_key, customer_state FROM ({DIM_CUSTOMERS_SQL}) x)
SELECT strftime(b, '%Y-%m') AS month, customer_state, count(*) AS delivered_orders, avg(d - b) AS mean_days,
  avg(e - b) AS mean_estimated_days, avg(d - e) AS mean_delay_days,
  count(*) FILTER (d > e) AS late_orders, count(*) FILTER (d > e) / count(*) AS late_share
FROM o LEFT JOIN c ON customer_id = customer_key GROUP BY 1, 2
"""

SELLER_PERFORMANCE_SQL = f"""
WITH f AS (
  SELECT i.seller_id, i.price + i.freight_value AS total, i.freight_value, i.shipping_limit_date AS due, o.order_delivered_carrier_date AS handed
  FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o USING (order_id)),
s AS (
  SELECT seller_id AS seller_key, coalesce(sum(total), 0) AS revenue, count(*) AS items,
    avg(freight_value::DOUBLE / nullif(total, 0)::DOUBLE) AS mean_freight_share,
    count(*) FILTER (handed > due) / nullif(count(handed), 0) AS late_shipping_share
  FROM f GROUP BY 1)
SELECT *, (SELECT count(*) FROM s t WHERE t.revenue > s.revenue) + 1 AS revenue_rank FROM s
"""

REVIEW_SCORE_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score AS score FROM ({STG_REVIEWS_SQL}) x WHERE review_score BETWEEN 1 AND 5),
o AS (
  SELECT order_id, max(order_delivered_customer_date)::DATE - max(order_estimated_delivery_date)::DATE AS days
  FROM ({STG_ORDERS_SQL}) x GROUP BY 1),
b AS (
  SELECT r.*, CASE WHEN days IS NULL THEN 'undelivered' WHEN days <= 0 THEN 'on_time' WHEN days <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS band
  FROM r LEFT JOIN o USING (order_id)),
c AS (
  SELECT DISTINCT order_id, category_name FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({DIM_PRODUCTS_SQL}) p ON product_id = product_key
  WHERE category_name IS NOT NULL),
g AS (
  SELECT 'both' AS level, category_name, band, score FROM b LEFT JOIN c USING (order_id)
  UNION ALL SELECT 'category', category_name, NULL, score FROM b LEFT JOIN c USING (order_id)
  UNION ALL SELECT 'delay_band', NULL, band, score FROM b)
SELECT level, category_name, band AS delay_band, count(*) AS reviews, avg(score) AS mean_score,
  count(*) FILTER (score <= 2) / count(*) AS low_share
FROM g GROUP BY 1, 2, 3
"""

COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT customer_key, customer_unique_id AS person FROM ({DIM_CUSTOMERS_SQL}) x),
f AS (SELECT person, date_key[1:4]::INT * 12 + date_key[5:6]::INT - 1 AS m, total_sale_amount AS spend FROM ({FACT_ORDERS_SQL}) x JOIN p USING (customer_key)),
c AS (SELECT person, min(m) AS cohort FROM f GROUP BY 1),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT printf('%d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, m - cohort AS months_since, any_value(size) AS cohort_size,
  count(DISTINCT person) AS active_persons, count(DISTINCT person) / any_value(size) AS retention, coalesce(sum(spend), 0) AS revenue
FROM f JOIN c USING (person) JOIN n USING (cohort) GROUP BY cohort, m
"""

SALES_BY_PERIOD_SQL = f"""
WITH f AS (
    SELECT o.order_purchase_timestamp AS t, i.order_id, CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS amount
    FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL),
g AS (SELECT unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS grain),
p AS (
    SELECT grain, order_id, amount,
           CASE WHEN grain = 'week' THEN date_trunc('week', t + INTERVAL 1 DAY) - INTERVAL 1 DAY ELSE date_trunc(grain, t) END AS period_start
    FROM f, g),
s AS (
    SELECT grain, period_start, SUM(amount) AS revenue, COUNT(DISTINCT order_id) AS order_count FROM p GROUP BY ALL),
b AS (
    SELECT grain, unnest(generate_series(MIN(period_start), MAX(period_start), CASE grain
               WHEN 'hour' THEN INTERVAL 1 HOUR WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
               WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END)) AS period_start
    FROM p GROUP BY grain)
SELECT b.grain, CAST(b.period_start AS TIMESTAMP) AS period_start,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(order_count, 0) AS order_count
FROM b LEFT JOIN s ON b.grain = s.grain AND b.period_start = s.period_start
"""

HOURLY_ORDER_MONITOR_SQL = f"""
WITH c AS (
    SELECT date_trunc('hour', order_purchase_timestamp) AS h, COUNT(DISTINCT order_id) AS orders
    FROM ({STG_ORDERS_SQL}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
s AS (
    SELECT h AS hour_start, coalesce(orders, 0) AS orders
    FROM (SELECT unnest(generate_series(MIN(h), MAX(h), INTERVAL 1 HOUR)) AS h FROM c) LEFT JOIN c USING (h)),
d AS (SELECT *, orders - lag(orders, 1, 0) OVER (ORDER BY hour_start) AS change FROM s),
z AS (
    SELECT *, (change - AVG(change) OVER w) / nullif(round(stddev_samp(change) OVER w, 9), 0) AS z
    FROM d WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING))
SELECT hour_start, orders, orders = 0 AS is_gap, change, z, coalesce(abs(z) > 6, false) AS is_anomaly FROM z
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({STG_ORDER_ITEMS_SQL})),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, together AS orders_together, a.n AS orders_a, c.n AS orders_b,
       together / a.n AS confidence_ab, together / c.n AS confidence_ba,
       together * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""

ORDER_STATUS_AT_LANDING_SQL = f"""
WITH v AS (
    SELECT trim(order_id, {WS}) AS order_id, CAST(_loaded_at AS TIMESTAMP) AS t, MIN(lower(trim(order_status, {WS}))) AS status
    FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
i AS (
    SELECT order_id, order_item_id, CAST(_loaded_at AS TIMESTAMP) AS t
    FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL),
k AS (SELECT order_id, MIN(t) AS t FROM v GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.t AS item_loaded_at, v.status AS order_status, v.t AS version_loaded_at, k.t AS order_known_at
FROM i ASOF LEFT JOIN v ON i.order_id = v.order_id AND i.t >= v.t LEFT JOIN k ON i.order_id = k.order_id
"""

REPEAT_PURCHASE_DRIVERS_SQL = f"""
WITH f AS (SELECT DISTINCT customer_unique_id AS p, order_key AS o, date_key AS d FROM ({FACT_ORDERS_SQL}) x JOIN ({DIM_CUSTOMERS_SQL}) y USING (customer_key)),
persons AS (SELECT p, min(d) AS d, max(d) > min(d) AS again FROM f GROUP BY 1),
firsts AS (SELECT p, o, again FROM f JOIN persons USING (p, d)),
v AS (
  SELECT order_id AS o, 'category' AS trait, category_name AS value FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({DIM_PRODUCTS_SQL}) x ON product_id = product_key
  UNION ALL SELECT order_id, 'seller', seller_id FROM ({STG_ORDER_ITEMS_SQL}) i
  UNION ALL SELECT order_id, 'payment_type', payment_type FROM ({STG_PAYMENTS_SQL}) x
  UNION ALL SELECT order_id, 'review_score', review_score::VARCHAR FROM ({STG_REVIEWS_SQL}) x WHERE review_score BETWEEN 1 AND 5
  UNION ALL SELECT order_id, 'late', 'yes' FROM ({STG_ORDERS_SQL}) x WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE),
known AS (SELECT DISTINCT trait, value, p, again FROM firsts JOIN v USING (o) WHERE value IS NOT NULL),
every AS (
  SELECT * FROM known
  UNION ALL SELECT t.trait, CASE t.trait WHEN 'late' THEN 'no' END, p, again
  FROM persons CROSS JOIN (SELECT unnest(['category', 'seller', 'payment_type', 'review_score', 'late']) AS trait) t
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.trait = t.trait AND k.p = persons.p))
SELECT trait, value, count(*) AS persons, count(*) FILTER (again) AS repeat_persons, count(*) FILTER (again) / count(*) AS repeat_rate,
  count(*) FILTER (again) / count(*) / nullif((SELECT avg(again::INT) FROM persons), 0) AS lift
FROM every GROUP BY 1, 2
"""

COMPLAINT_WORDS_SQL = f"""
WITH r AS (
  SELECT DISTINCT review_id, order_id, review_score AS score, review_comment_message AS message FROM ({STG_REVIEWS_SQL}) x
  WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL),
w AS (SELECT score, unnest(list_distinct(list_transform(regexp_extract_all(message, '\\p{{L}}[\\p{{L}}\\p{{M}}]*'), lambda w: nfc_normalize(lower(w))))) AS word FROM r)
SELECT word, count(*) AS reviews, count(*) FILTER (score <= 2) AS low_reviews, count(*) FILTER (score <= 2) / count(*) AS low_share,
  count(*) FILTER (score <= 2) / count(*) / nullif((SELECT avg((score <= 2)::INT) FROM r), 0) AS lift
FROM w GROUP BY 1
"""

_POSITIONS_SQL = """
SELECT zip, median(lat) AS lat, median(lng) AS lng FROM (
  SELECT DISTINCT try_cast(geolocation_zip_code_prefix AS BIGINT) AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM raw_geolocation
  WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180)
GROUP BY 1
"""
_CUSTOMER_POSITIONS_SQL = f"""
SELECT customer_id, lat, lng FROM (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM ({STG_CUSTOMERS_SQL}) x GROUP BY 1) c
JOIN ({_POSITIONS_SQL}) p USING (zip)
"""

DELIVERY_DELAY_BY_REGION_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, min(order_purchase_timestamp)::DATE AS b,
    max(order_delivered_customer_date)::DATE AS d, max(order_estimated_delivery_date)::DATE AS e
  FROM ({STG_ORDERS_SQL}) s GROUP BY ALL HAVING d IS NOT NULL)
SELECT floor(lat)::INT AS region_lat, floor(lng)::INT AS region_lng, count(*) AS delivered_orders, avg(d - b) AS mean_days,
  avg(d - e) AS mean_delay_days, count(*) FILTER (d > e) / count(*) AS late_share
FROM o LEFT JOIN ({_CUSTOMER_POSITIONS_SQL}) c USING (customer_id) GROUP BY 1, 2
"""

FREIGHT_BY_DISTANCE_SQL = f"""
WITH f AS (
  SELECT i.freight_value AS freight, i.price + i.freight_value AS total, i.seller_id, o.customer_id,
    o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE AS days
  FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o USING (order_id)),
s AS (SELECT seller_id, lat, lng FROM ({STG_SELLERS_SQL}) x JOIN ({_POSITIONS_SQL}) p ON try_cast(seller_zip_code_prefix AS BIGINT) = zip),
d AS (
  SELECT f.*, 2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - c.lat) / 2) ** 2
    + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - c.lng) / 2) ** 2))) AS km
  FROM f LEFT JOIN ({_CUSTOMER_POSITIONS_SQL}) c USING (customer_id) LEFT JOIN s USING (seller_id))
SELECT (100 * floor(km / 100))::INT AS from_km, count(*) AS item_lines, avg(freight) AS mean_freight,
  (sum(freight) FILTER (total IS NOT NULL))::DOUBLE / nullif(sum(total), 0)::DOUBLE AS freight_share, avg(days) AS mean_days
FROM d GROUP BY 1
"""
