"""Reference SQL (DuckDB dialect) for the calendar jobs."""

from sellstar.plans.reference_sql import STG_ORDERS_SQL

_PURCHASE_DATES = (
    "SELECT CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS d FROM raw_orders "
    "WHERE order_purchase_timestamp IS NOT NULL"
)

GENERATE_SERIES_SQL = """
SELECT CAST(generate_series AS BIGINT) AS generated_number
FROM generate_series(1, (SELECT max(order_item_id) FROM raw_order_items))
"""

DATE_SPINE_SQL = f"""
WITH b AS (SELECT min(d) AS s, max(d) AS e FROM ({_PURCHASE_DATES}))
SELECT CAST(unnest(generate_series(s, e - 1, INTERVAL 1 DAY)) AS DATE) AS date_day
FROM b WHERE e > s
"""

BASE_DATES_SQL = f"""
WITH b AS (SELECT max(d) AS e FROM ({_PURCHASE_DATES}))
SELECT CAST(unnest(generate_series(e - 30, e, INTERVAL 1 DAY)) AS TIMESTAMP) AS date_day FROM b
"""

CALENDAR_ATTRIBUTES_SQL = f"""
SELECT order_id, order_purchase_date,
       strftime(order_purchase_date, '%a') AS day_name,
       strftime(order_purchase_date, '%b') AS month_name,
       CAST(dayofmonth(order_purchase_date) AS INT) AS day_of_month,
       CAST(isodow(order_purchase_date) AS INT) AS day_of_week_iso,
       CAST(dayofyear(order_purchase_date) AS INT) AS day_of_year,
       CAST(order_purchase_date - CAST(dayofweek(order_purchase_date) AS INT) AS DATE) AS week_start,
       CAST(order_purchase_date - CAST(dayofweek(order_purchase_date) AS INT) + 6 AS DATE) AS week_end,
       CAST(strftime(order_purchase_date, '%U') AS INT) AS week_of_year,
       CAST(order_purchase_date - CAST(isodow(order_purchase_date) - 1 AS INT) AS DATE) AS iso_week_start,
       CAST(order_purchase_date - CAST(isodow(order_purchase_date) - 1 AS INT) + 6 AS DATE) AS iso_week_end,
       CAST(weekofyear(order_purchase_date) AS INT) AS iso_week_of_year
FROM ({STG_ORDERS_SQL}) o
"""

RELATIVE_PERIODS_SQL = f"""
SELECT order_id, order_purchase_date,
       CAST(DATE '2018-10-18' - order_purchase_date AS BIGINT) AS days_since,
       CAST(((DATE '2018-10-18' - CAST(dayofweek(DATE '2018-10-18') AS INT))
             - (order_purchase_date - CAST(dayofweek(order_purchase_date) AS INT))) / 7 AS BIGINT)
         AS weeks_since,
       CAST((2018 * 12 + 10) - (year(order_purchase_date) * 12 + month(order_purchase_date)) AS BIGINT)
         AS months_since,
       date_trunc('month', order_purchase_date) = DATE '2018-09-01' AS in_last_month
FROM ({STG_ORDERS_SQL}) o
"""

NORMALIZE_EVENT_TIME_SQL = f"""
SELECT order_id, order_purchase_timestamp AS purchase_local,
       CAST(timezone('UTC', timezone('America/Sao_Paulo', order_purchase_timestamp)) AS TIMESTAMP)
         AS purchase_utc,
       CAST(epoch(timezone('America/Sao_Paulo', order_purchase_timestamp)) AS BIGINT) AS epoch_seconds,
       CAST(order_purchase_timestamp + INTERVAL 12 HOUR AS DATE) AS rounded_date
FROM ({STG_ORDERS_SQL}) o
"""

FISCAL_YEAR_DATES_SQL = f"""
WITH b AS (SELECT min(year(d)) AS lo, max(year(d)) AS hi FROM ({_PURCHASE_DATES})),
days AS (SELECT CAST(unnest(generate_series(make_date(lo - 1, 1, 1), make_date(hi + 1, 12, 31),
                                            INTERVAL 1 DAY)) AS DATE) AS d FROM b),
starts AS (SELECT d AS ws FROM days WHERE dayofweek(d) = 0 AND month(d) = 1),
ends AS (SELECT year(ws) AS y, arg_min(ws + 6, abs(date_diff('day', ws + 6, last_day(ws)))) AS ye
         FROM starts GROUP BY 1),
yr AS (SELECT y, ye, lag(ye) OVER (ORDER BY y) AS prev FROM ends),
m AS (SELECT days.d, yr.ye, yr.prev, row_number() OVER (PARTITION BY days.d ORDER BY yr.ye) AS rn
      FROM days JOIN yr ON yr.ye >= days.d)
SELECT d AS date_day,
       CAST(year(ye) - 1 AS BIGINT) AS fiscal_year_number,
       CAST(prev + 1 AS DATE) AS year_start_date,
       CAST(ye AS DATE) AS year_end_date,
       CAST(d - CAST(dayofweek(d) AS INT) AS DATE) AS week_start_date,
       CAST(d - CAST(dayofweek(d) AS INT) + 6 AS DATE) AS week_end_date,
       CAST(floor(date_diff('day', CAST(prev + 1 AS DATE), d) / 7) + 1 AS BIGINT) AS fiscal_week_of_year
FROM m WHERE rn = 1 AND prev IS NOT NULL
"""

FISCAL_PERIODS_SQL = f"""
WITH f AS ({FISCAL_YEAR_DATES_SQL}),
q AS (SELECT *, CAST(least(4, ceil(fiscal_week_of_year / 13)) AS BIGINT) AS fq FROM f),
w AS (SELECT *, fiscal_week_of_year - 13 * (fq - 1) AS wq FROM q),
p AS (SELECT *, CAST(CASE WHEN wq <= 4 THEN 1 WHEN wq <= 9 THEN 2 ELSE 3 END AS BIGINT) AS pq FROM w)
SELECT date_day, fiscal_year_number, fiscal_week_of_year,
       CAST(wq - CASE pq WHEN 1 THEN 1 WHEN 2 THEN 5 ELSE 10 END + 1 AS BIGINT) AS fiscal_week_of_period,
       CAST(3 * (fq - 1) + pq AS BIGINT) AS fiscal_period_number,
       fq AS fiscal_quarter_number,
       pq AS fiscal_period_of_quarter
FROM p
"""

DATE_DIMENSION_SQL = f"""
WITH b AS (SELECT min(year(d)) AS lo, max(year(d)) AS hi FROM ({_PURCHASE_DATES})),
days AS (SELECT CAST(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31),
                                            INTERVAL 1 DAY)) AS DATE) AS d FROM b),
x AS (SELECT d, CAST(d - INTERVAL 1 YEAR AS DATE) AS py, CAST(d - 364 AS DATE) AS yoy FROM days)
SELECT d AS date_day,
       CAST(d - 1 AS DATE) AS prior_date_day,
       CAST(d + 1 AS DATE) AS next_date_day,
       py AS prior_year_date_day,
       yoy AS prior_year_over_year_date_day,
       dayofweek(d) + 1 AS day_of_week,
       isodow(d) AS day_of_week_iso,
       dayname(d) AS day_of_week_name,
       strftime(d, '%a') AS day_of_week_name_short,
       day(d) AS day_of_month,
       dayofyear(d) AS day_of_year,
       CAST(d - CAST(dayofweek(d) AS INT) AS DATE) AS week_start_date,
       CAST(d - CAST(dayofweek(d) AS INT) + 6 AS DATE) AS week_end_date,
       CAST(yoy - CAST(dayofweek(yoy) AS INT) AS DATE) AS prior_year_week_start_date,
       CAST(yoy - CAST(dayofweek(yoy) AS INT) + 6 AS DATE) AS prior_year_week_end_date,
       CAST(strftime(d, '%U') AS INT) AS week_of_year,
       CAST(d - CAST(isodow(d) - 1 AS INT) AS DATE) AS iso_week_start_date,
       CAST(d - CAST(isodow(d) - 1 AS INT) + 6 AS DATE) AS iso_week_end_date,
       CAST(yoy - CAST(isodow(yoy) - 1 AS INT) AS DATE) AS prior_year_iso_week_start_date,
       CAST(yoy - CAST(isodow(yoy) - 1 AS INT) + 6 AS DATE) AS prior_year_iso_week_end_date,
       weekofyear(d) AS iso_week_of_year,
       CAST(strftime(yoy, '%U') AS INT) AS prior_year_week_of_year,
       weekofyear(yoy) AS prior_year_iso_week_of_year,
       month(d) AS month_of_year,
       monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_short,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       last_day(d) AS month_end_date,
       CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date,
       last_day(py) AS prior_year_month_end_date,
       quarter(d) AS quarter_of_year,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       year(d) AS year_number,
       make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date
FROM x
"""
