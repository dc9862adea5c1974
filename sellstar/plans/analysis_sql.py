"""Reference SQL (DuckDB dialect) for the analysis jobs.

Built on the staging and mart statements of ``reference_sql``; tests compare
each statement's rows with the matching Spark job.
"""

from sellstar.plans.reference_sql import (
    DIM_CUSTOMERS_SQL,
    DIM_DATE_SQL,
    DIM_PRODUCTS_SQL,
    FACT_ORDERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
)

MONTHLY_SALES_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}), dd AS ({DIM_DATE_SQL})
SELECT d.year, d.month,
       CAST(SUM(f.total_sale_amount) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT f.order_key) AS order_count
FROM fact f JOIN dd d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""

SALES_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT m.year, m.month, m.revenue,
       round(CAST(m.revenue AS DOUBLE) / SUM(CAST(m.revenue AS DOUBLE)) OVER (), 4) AS revenue_share,
       row_number() OVER (ORDER BY m.revenue DESC, m.year, m.month) = 1 AS is_peak,
       p.revenue AS prior_year_revenue,
       round(CAST(m.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) - 1, 4) AS yoy_growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""

CATEGORY_TOTALS_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}), dp AS ({DIM_PRODUCTS_SQL})
SELECT p.category_name,
       CAST(SUM(f.total_sale_amount) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS items_sold,
       CAST(round(AVG(f.price), 2) AS DECIMAL(18,2)) AS mean_price
FROM fact f JOIN dp p ON f.product_key = p.product_key
WHERE p.category_name IS NOT NULL
GROUP BY p.category_name
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH c AS ({CATEGORY_TOTALS_SQL}),
r AS (
  SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank,
            CAST(rank() OVER (ORDER BY items_sold DESC) AS INT) AS items_rank
  FROM c)
SELECT category_name, revenue, items_sold, mean_price, revenue_rank, items_rank
FROM r WHERE revenue_rank <= 15 OR items_rank <= 15
"""

TRANSLATE_CATEGORIES_SQL = f"""
WITH used AS (SELECT DISTINCT category_name FROM ({DIM_PRODUCTS_SQL}) d
              WHERE category_name IS NOT NULL)
SELECT u.category_name, coalesce(t.category_english, u.category_name) AS category_english,
       t.category_english IS NOT NULL AS translated
FROM used u LEFT JOIN raw_category_translation t ON t.product_category_name = u.category_name
"""

RFM_METRICS_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
pairs AS (SELECT DISTINCT customer_key, customer_unique_id FROM ({DIM_CUSTOMERS_SQL}) c),
as_of_day AS (SELECT CAST(max(strptime(date_key, '%Y%m%d')) AS DATE) + 1 AS as_of FROM fact)
SELECT p.customer_unique_id,
       CAST(max(strptime(f.date_key, '%Y%m%d')) AS DATE) AS last_purchase_date,
       CAST((SELECT as_of FROM as_of_day) - CAST(max(strptime(f.date_key, '%Y%m%d')) AS DATE) AS BIGINT)
         AS recency_days,
       COUNT(DISTINCT f.order_key) AS frequency,
       CAST(SUM(f.total_sale_amount) AS DECIMAL(28,2)) AS monetary
FROM fact f JOIN pairs p ON f.customer_key = p.customer_key
GROUP BY p.customer_unique_id
"""


def _cuts(col: str, prefix: str) -> str:
    picks = ", ".join(
        f"min(v) FILTER (WHERE cd >= {p}) AS {prefix}{i + 1}"
        for i, p in enumerate((0.2, 0.4, 0.6, 0.8))
    )
    return (
        f"SELECT {picks} FROM (SELECT {col} AS v, cume_dist() OVER (ORDER BY {col}) AS cd "
        f"FROM m WHERE {col} IS NOT NULL)"
    )


def _above(col: str, prefix: str) -> str:
    return " + ".join(f"coalesce(CAST({prefix}{i} < {col} AS INT), 0)" for i in range(1, 5))


RFM_SEGMENTS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
rc AS ({_cuts('recency_days', 'r')}),
fc AS ({_cuts('frequency', 'f')}),
mc AS ({_cuts('monetary', 'm')}),
s AS (
  SELECT m.customer_unique_id, m.recency_days, m.frequency, m.monetary,
         CAST(5 - ({_above('m.recency_days', 'r')}) AS INT) AS r_score,
         CAST(1 + ({_above('m.frequency', 'f')}) AS INT) AS f_score,
         CAST(1 + ({_above('m.monetary', 'm')}) AS INT) AS m_score
  FROM m, rc, fc, mc)
SELECT *, CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
  WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists'
  WHEN r_score >= 4 THEN 'Promising'
  WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At-Risk Customers'
  ELSE 'Need Attention' END AS segment
FROM s
"""

SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
g AS (
  SELECT segment, COUNT(*) AS customers, CAST(SUM(monetary) AS DECIMAL(28,2)) AS revenue,
         CAST(round(AVG(monetary), 2) AS DECIMAL(18,2)) AS mean_spend,
         round(AVG(recency_days), 1) AS mean_recency
  FROM s GROUP BY segment)
SELECT segment, customers,
       round(customers / SUM(customers) OVER (), 4) AS customer_share,
       revenue,
       round(CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER (), 4) AS revenue_share,
       mean_spend, mean_recency
FROM g
"""

RFM_SCORE_GRID_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
g AS (SELECT r_score, f_score, COUNT(*) AS customers, CAST(SUM(monetary) AS DECIMAL(28,2)) AS revenue,
             CAST(round(AVG(monetary), 2) AS DECIMAL(18,2)) AS mean_spend
      FROM s GROUP BY r_score, f_score)
SELECT r_score, f_score, customers, round(customers / SUM(customers) OVER (), 4) AS customer_share,
       revenue, mean_spend
FROM g
"""

REPEAT_PURCHASE_STATS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL})
SELECT COUNT(*) AS customers, round(AVG(frequency), 4) AS mean_frequency,
       round(COUNT(*) FILTER (WHERE frequency = 1) / COUNT(*), 4) AS one_time_share,
       COUNT(*) FILTER (WHERE frequency >= 2) AS repeat_customers
FROM m
"""

RETENTION_TARGETS_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL})
SELECT customer_unique_id, segment,
       CAST(CASE segment WHEN 'At-Risk Customers' THEN 1 WHEN 'Champions' THEN 2 ELSE 3 END AS INT)
         AS priority,
       CASE segment WHEN 'At-Risk Customers' THEN 'win_back' WHEN 'Champions' THEN 'protect'
            ELSE 'convert' END AS action,
       monetary, recency_days
FROM s WHERE segment IN ('At-Risk Customers', 'Champions', 'Promising')
"""

PAYMENTS_PER_ORDER_SQL = f"""
SELECT order_id, COUNT(*) AS payments,
       CAST(SUM(payment_value) AS DECIMAL(28,2)) AS payment_total,
       max(payment_installments) AS max_installments,
       coalesce(list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)),
                []::VARCHAR[]) AS payment_types
FROM ({STG_PAYMENTS_SQL}) p
GROUP BY order_id
"""

TOP_CATEGORIES_BY_ORDERS_SQL = """
SELECT p.product_category_name, COUNT(DISTINCT i.order_id) AS order_count
FROM raw_order_items i JOIN raw_products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
GROUP BY p.product_category_name
ORDER BY order_count DESC, p.product_category_name
LIMIT 15
"""

PAYMENT_ITEM_RECONCILIATION_SQL = f"""
WITH o AS (SELECT DISTINCT order_id FROM ({STG_ORDERS_SQL}) x),
it AS (SELECT order_id, SUM(total_item_value) AS t FROM ({STG_ORDER_ITEMS_SQL}) x GROUP BY order_id),
pa AS (SELECT order_id, SUM(payment_value) AS t FROM ({STG_PAYMENTS_SQL}) x GROUP BY order_id)
SELECT o.order_id, CAST(it.t AS DECIMAL(28,2)) AS item_total,
       CAST(pa.t AS DECIMAL(28,2)) AS payment_total,
       CAST(pa.t - it.t AS DECIMAL(28,2)) AS difference,
       CASE WHEN it.t IS NULL THEN 'no_items' WHEN pa.t IS NULL THEN 'no_payment'
            WHEN abs(pa.t - it.t) <= 0.05 THEN 'match' ELSE 'mismatch' END AS status
FROM o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pa ON pa.order_id = o.order_id
"""

LATE_ROW_REPORT_SQL = """
WITH l AS (
  SELECT strftime(CAST(shipping_limit_date AS TIMESTAMP), '%Y-%m') AS month,
         CAST(floor(date_diff('second', CAST(shipping_limit_date AS TIMESTAMP),
                                        CAST(_loaded_at AS TIMESTAMP)) / 86400.0) AS BIGINT) AS delay
  FROM raw_order_items)
SELECT month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE delay > 7) AS late_lines,
       round(COUNT(*) FILTER (WHERE delay > 7) / COUNT(*), 4) AS late_share,
       max(delay) AS max_delay_days
FROM l GROUP BY month
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
ft AS (SELECT SUM(total_sale_amount) AS t FROM fact),
mo AS (SELECT SUM(revenue) AS t FROM ({MONTHLY_SALES_SQL})),
ca AS (SELECT coalesce((SELECT SUM(revenue) FROM ({CATEGORY_TOTALS_SQL})), 0)
              + coalesce((SELECT SUM(total_sale_amount) FROM fact f
                          WHERE f.product_key NOT IN (SELECT product_key FROM ({DIM_PRODUCTS_SQL}) p
                                                      WHERE category_name IS NOT NULL)), 0) AS t),
se AS (SELECT SUM(revenue) AS t FROM ({SEGMENT_SUMMARY_SQL})),
o AS (SELECT 'monthly' AS measure, t FROM mo UNION ALL SELECT 'category', t FROM ca
      UNION ALL SELECT 'segment', t FROM se)
SELECT measure, CAST(ft.t AS DECIMAL(28,2)) AS fact_total, CAST(o.t AS DECIMAL(28,2)) AS other_total,
       CAST(ft.t - o.t AS DECIMAL(28,2)) AS difference
FROM o, ft
"""

EXPORT_ANALYSIS_OUTPUTS_SQL = f"""
SELECT 'monthly_sales' AS file_name, COUNT(*) AS rows FROM ({MONTHLY_SALES_SQL})
UNION ALL
SELECT 'top_categories', COUNT(*) FROM ({CATEGORY_PERFORMANCE_SQL}) WHERE revenue_rank <= 15
UNION ALL
SELECT 'customer_rfm', COUNT(*) FROM ({RFM_SEGMENTS_SQL})
"""

STREAM_MONTHLY_REVENUE_SQL = """
SELECT strftime(CAST(shipping_limit_date AS TIMESTAMP), '%Y-%m') AS month,
       COUNT(*) AS item_lines,
       CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(28,2))
         AS revenue,
       COUNT(*) FILTER (WHERE CAST(_loaded_at AS TIMESTAMP)
                              > CAST(shipping_limit_date AS TIMESTAMP) + INTERVAL 7 DAY) AS late_lines
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY 1
"""
