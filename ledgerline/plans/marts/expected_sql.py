"""Plain DuckDB SQL statements of what the marts queries return.

They run over the raw tables registered as views under their own names and
serve as an independent statement of each query's result in the tests.
"""

from __future__ import annotations

from ledgerline.functions.duckdb_sql import clean, exact_round
from ledgerline.functions.text import NULL_KEY_SENTINEL
from ledgerline.plans.marts.checks import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, STAGING_MODELS, UNIQUE

STG_CUSTOMERS = f"""
SELECT customer_id::VARCHAR AS customer_id, {clean('first_name')} AS first_name,
       {clean('last_name')} AS last_name, {clean('email')} AS email,
       {clean('phone')} AS phone_number, {clean('city')} AS city, signup_date
FROM raw_customers"""

STG_RESTAURANTS = f"""
SELECT restaurant_id::VARCHAR AS restaurant_id, {clean('name')} AS restaurant_name,
       {clean('cuisine_type')} AS cuisine_type, {clean('city')} AS city,
       {exact_round('rating', 2, 3)} AS rating, is_active, opened_date
FROM raw_restaurants"""

STG_MENU_ITEMS = f"""
SELECT menu_item_id::VARCHAR AS menu_item_id, restaurant_id::VARCHAR AS restaurant_id,
       {clean('item_name')} AS item_name, {clean('category')} AS category,
       {exact_round('price_usd', 2, 10)} AS price_usd, is_available
FROM raw_menu_items"""

STG_ORDERS = f"""
SELECT order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id,
       restaurant_id::VARCHAR AS restaurant_id, {clean('status')} AS status,
       {clean('payment_method')} AS payment_method,
       {exact_round('total_amount_usd', 2, 10)} AS total_amount_usd,
       order_timestamp AS ordered_at
FROM raw_orders"""

STG_ORDER_ITEMS = f"""
SELECT order_item_id::VARCHAR AS order_item_id, order_id::VARCHAR AS order_id,
       menu_item_id::VARCHAR AS menu_item_id, quantity,
       {exact_round('unit_price_usd', 2, 10)} AS unit_price_usd,
       {exact_round('quantity::DOUBLE * unit_price_usd', 2, 10)} AS line_total_usd
FROM raw_order_items"""

STG_DELIVERIES = f"""
SELECT delivery_id::VARCHAR AS delivery_id, order_id::VARCHAR AS order_id,
       md5(coalesce(courier_name, '{NULL_KEY_SENTINEL}')) AS courier_id,
       {clean('courier_name')} AS courier_name, {clean('courier_phone')} AS courier_phone_number,
       {clean('delivery_status')} AS delivery_status,
       {exact_round('distance_km', 2, 6)} AS distance_km,
       date_diff('minute', pickup_timestamp, delivery_timestamp)::BIGINT AS delivery_duration_min,
       pickup_timestamp AS picked_up_at, delivery_timestamp AS delivered_at
FROM raw_deliveries"""

STAGING_CTES = f"""
stg_customers AS ({STG_CUSTOMERS}),
stg_restaurants AS ({STG_RESTAURANTS}),
stg_menu_items AS ({STG_MENU_ITEMS}),
stg_orders AS ({STG_ORDERS}),
stg_order_items AS ({STG_ORDER_ITEMS}),
stg_deliveries AS ({STG_DELIVERIES})"""

DIM_CUSTOMERS = """
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone_number, c.city,
       year(c.signup_date)::BIGINT AS signup_year,
       coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.revenue, 0)::DECIMAL(20,2) AS lifetime_revenue_usd,
       c.signup_date, o.first_order_at, o.last_order_at
FROM stg_customers c
LEFT JOIN (SELECT customer_id, count(*) AS total_orders,
                  sum(total_amount_usd) FILTER (WHERE status = 'delivered') AS revenue,
                  min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
           FROM stg_orders GROUP BY customer_id) o USING (customer_id)"""

DIM_RESTAURANTS = """
SELECT r.restaurant_id, r.restaurant_name, r.cuisine_type, r.city, r.rating,
       coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.revenue, 0)::DECIMAL(20,2) AS total_revenue_usd, r.is_active,
       coalesce(o.revenue, 0) >= 2500 AS is_top_performer, r.opened_date
FROM stg_restaurants r
LEFT JOIN (SELECT restaurant_id, count(*) AS total_orders,
                  sum(total_amount_usd) FILTER (WHERE status = 'delivered') AS revenue
           FROM stg_orders GROUP BY restaurant_id) o USING (restaurant_id)"""

DIM_MENU_ITEMS = """
SELECT m.menu_item_id, m.restaurant_id, m.item_name, m.category, m.price_usd,
       coalesce(s.qty, 0)::BIGINT AS total_quantity_sold,
       coalesce(s.revenue, 0)::DECIMAL(20,2) AS total_revenue_usd, m.is_available
FROM stg_menu_items m
LEFT JOIN (SELECT menu_item_id, sum(quantity) AS qty, sum(line_total_usd) AS revenue
           FROM stg_order_items GROUP BY menu_item_id) s USING (menu_item_id)"""

DIM_COURIERS = f"""
SELECT courier_id, courier_name, max(courier_phone_number) AS courier_phone_number,
       count(*) FILTER (WHERE delivery_status = 'failed') AS failed_deliveries,
       count(*) AS total_deliveries,
       {exact_round('sum(distance_km)::DOUBLE / count(distance_km)', 2, 6)} AS average_distance_km,
       {exact_round('sum(delivery_duration_min)::DOUBLE / count(delivery_duration_min)', 2, 6)}
           AS average_duration_min,
       {exact_round("(count(*) FILTER (WHERE delivery_status = 'failed'))::DOUBLE / count(*)", 4, 5)}
           AS failure_rate
FROM stg_deliveries WHERE courier_name IS NOT NULL
GROUP BY courier_id, courier_name"""

FCT_ORDERS = """
SELECT o.order_id, o.customer_id, o.restaurant_id, o.status, o.payment_method, d.delivery_status,
       o.total_amount_usd, coalesce(i.item_count, 0)::BIGINT AS item_count,
       coalesce(i.subtotal, 0)::DECIMAL(20,2) AS items_subtotal_usd,
       d.delivery_duration_min, d.distance_km, o.ordered_at::DATE AS order_date, o.ordered_at
FROM stg_orders o
LEFT JOIN (SELECT order_id, sum(quantity) AS item_count, sum(line_total_usd) AS subtotal
           FROM stg_order_items GROUP BY order_id) i USING (order_id)
LEFT JOIN stg_deliveries d USING (order_id)"""

FCT_ORDER_ITEMS = """
SELECT i.order_item_id, i.order_id, o.customer_id, o.restaurant_id, i.menu_item_id, m.item_name,
       m.category, o.status AS order_status, i.quantity, i.unit_price_usd, i.line_total_usd,
       o.ordered_at
FROM stg_order_items i
JOIN stg_orders o USING (order_id)
LEFT JOIN stg_menu_items m USING (menu_item_id)"""

FCT_DELIVERIES = """
SELECT delivery_id, order_id, courier_id, delivery_status, delivery_duration_min, distance_km,
       delivered_at
FROM stg_deliveries"""

FCT_DAILY_REVENUE = """
SELECT revenue_date, daily_revenue_usd,
       sum(daily_revenue_usd) OVER (ORDER BY revenue_date ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           ::DECIMAL(20,2) AS running_total_revenue_usd
FROM (SELECT ordered_at::DATE AS revenue_date,
             sum(total_amount_usd)::DECIMAL(20,2) AS daily_revenue_usd
      FROM fct_orders GROUP BY 1)"""

FCT_RESTAURANT_DAILY = """
SELECT restaurant_id, ordered_at::DATE AS revenue_date,
       sum(total_amount_usd)::DECIMAL(20,2) AS daily_revenue_usd
FROM fct_orders GROUP BY 1, 2"""

RPT_RESTAURANT_DAILY_RANK = """
SELECT restaurant_id, revenue_date, daily_revenue_usd,
       rank() OVER (PARTITION BY revenue_date ORDER BY daily_revenue_usd DESC NULLS LAST)::BIGINT
           AS daily_revenue_rank
FROM fct_restaurant_daily"""

RPT_COURIER_AVERAGE_DELIVERY_TIME = """
SELECT courier_id, count(*) AS total_deliveries,
       avg(delivery_duration_min)::DOUBLE AS average_delivery_duration_min,
       (avg(delivery_duration_min) - (SELECT avg(delivery_duration_min) FROM fct_deliveries
                                      WHERE delivery_status = 'delivered'))::DOUBLE
           AS difference_from_overall_average_min,
       delivered_at::DATE AS delivery_date
FROM fct_deliveries WHERE delivery_status = 'delivered'
GROUP BY courier_id, delivered_at::DATE"""

RPT_CUSTOMER_30_DAY_AVERAGE_SPEND = """
SELECT customer_id, daily_spend_usd,
       (sum(daily_spend_usd) OVER w)::DOUBLE / count(daily_spend_usd) OVER w
           AS rolling_30_day_average_spend_usd,
       order_date
FROM (SELECT customer_id, order_date, sum(total_amount_usd)::DECIMAL(20,2) AS daily_spend_usd
      FROM fct_orders GROUP BY 1, 2)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

RPT_MENU_ITEM_SALES_MOMENTUM = """
SELECT menu_item_id, order_date, daily_sales_usd,
       (CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(daily_sales_usd) OVER w END)::DECIMAL(20,2)
           AS previous_day_sales_usd,
       CASE WHEN row_number() OVER w = 1 THEN daily_sales_usd::DOUBLE
            ELSE (daily_sales_usd - lag(daily_sales_usd) OVER w)::DOUBLE
                 / nullif(lag(daily_sales_usd) OVER w, 0)::DOUBLE END AS daily_sales_growth_rate
FROM (SELECT menu_item_id, ordered_at::DATE AS order_date,
             sum(line_total_usd)::DECIMAL(20,2) AS daily_sales_usd
      FROM fct_order_items GROUP BY 1, 2)
WINDOW w AS (PARTITION BY menu_item_id ORDER BY order_date ASC NULLS LAST)"""

RPT_DAILY_NEW_CUSTOMERS = """
SELECT signup_date, new_customers,
       (sum(new_customers) OVER (ORDER BY signup_date ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
           AS running_total_customers
FROM (SELECT signup_date, count(customer_id)::BIGINT AS new_customers
      FROM (SELECT customer_id, min(ordered_at::DATE) AS signup_date FROM fct_orders GROUP BY 1)
      GROUP BY 1)"""

MODEL_CTES = f"""{STAGING_CTES},
dim_customers AS ({DIM_CUSTOMERS}),
dim_restaurants AS ({DIM_RESTAURANTS}),
dim_menu_items AS ({DIM_MENU_ITEMS}),
dim_couriers AS ({DIM_COURIERS}),
fct_orders AS ({FCT_ORDERS}),
fct_order_items AS ({FCT_ORDER_ITEMS}),
fct_deliveries AS ({FCT_DELIVERIES}),
fct_daily_revenue AS ({FCT_DAILY_REVENUE}),
fct_restaurant_daily AS ({FCT_RESTAURANT_DAILY}),
rpt_restaurant_daily_rank AS ({RPT_RESTAURANT_DAILY_RANK}),
rpt_courier_average_delivery_time AS ({RPT_COURIER_AVERAGE_DELIVERY_TIME}),
rpt_customer_30_day_average_spend AS ({RPT_CUSTOMER_30_DAY_AVERAGE_SPEND}),
rpt_menu_item_sales_momentum AS ({RPT_MENU_ITEM_SALES_MOMENTUM}),
rpt_daily_new_customers AS ({RPT_DAILY_NEW_CUSTOMERS})"""


def with_models(select: str) -> str:
    """A full statement: every model as a CTE, then ``select``."""
    return f"WITH {MODEL_CTES}\n{select}"


MODEL_SQL = {name: with_models(f"SELECT * FROM {name}") for name in [
    "stg_customers", "stg_restaurants", "stg_menu_items", "stg_orders", "stg_order_items",
    "stg_deliveries", "dim_customers", "dim_restaurants", "dim_menu_items", "dim_couriers",
    "fct_orders", "fct_order_items", "fct_deliveries", "fct_daily_revenue", "fct_restaurant_daily",
    "rpt_restaurant_daily_rank", "rpt_courier_average_delivery_time",
    "rpt_customer_30_day_average_spend", "rpt_menu_item_sales_momentum", "rpt_daily_new_customers",
]}

TOP_RESTAURANTS = with_models("""
SELECT restaurant_id, restaurant_name, cuisine_type, total_revenue_usd FROM dim_restaurants
WHERE is_top_performer ORDER BY total_revenue_usd DESC, restaurant_id ASC LIMIT 10""")

DAILY_LEADERS = with_models("""
SELECT revenue_date, restaurant_id, daily_revenue_usd FROM rpt_restaurant_daily_rank
WHERE daily_revenue_rank = 1 ORDER BY revenue_date DESC NULLS LAST, restaurant_id""")

COURIER_PERFORMANCE = with_models("""
SELECT courier_id, average_delivery_duration_min, difference_from_overall_average_min
FROM rpt_courier_average_delivery_time ORDER BY average_delivery_duration_min ASC NULLS LAST""")

LATEST_CUSTOMER_SPEND = with_models("""
SELECT customer_id, order_date, rolling_30_day_average_spend_usd FROM rpt_customer_30_day_average_spend
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST) = 1""")

RISING_MENU_ITEMS = with_models("""
SELECT menu_item_id, order_date, daily_sales_growth_rate FROM rpt_menu_item_sales_momentum
WHERE daily_sales_growth_rate > 0.5 ORDER BY order_date DESC NULLS LAST""")

ACQUISITION_CURVE = with_models("""
SELECT * FROM rpt_daily_new_customers ORDER BY signup_date ASC NULLS LAST""")

REVENUE_TREND = with_models("""
SELECT * FROM fct_daily_revenue ORDER BY revenue_date ASC NULLS LAST""")


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, "
            f"count(*) AS occurrences FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1")


STAGING_UNIQUE_VIOLATIONS = with_models("\nUNION ALL\n".join(
    _unique(t, c) for t, c in [
        ("stg_customers", "customer_id"), ("stg_restaurants", "restaurant_id"),
        ("stg_menu_items", "menu_item_id"), ("stg_orders", "order_id"),
        ("stg_order_items", "order_item_id"), ("stg_deliveries", "delivery_id"),
        ("stg_deliveries", "order_id")]))

_NOT_NULL = [("stg_customers", "customer_id"), ("stg_restaurants", "restaurant_id"),
             ("stg_restaurants", "is_active"), ("stg_menu_items", "menu_item_id"),
             ("stg_menu_items", "restaurant_id"), ("stg_orders", "order_id"),
             ("stg_orders", "customer_id"), ("stg_orders", "restaurant_id"),
             ("stg_orders", "ordered_at"), ("stg_orders", "payment_method"),
             ("stg_order_items", "order_item_id"), ("stg_order_items", "order_id"),
             ("stg_order_items", "menu_item_id"), ("stg_order_items", "quantity"),
             ("stg_deliveries", "delivery_id"), ("stg_deliveries", "order_id")]

STAGING_NOT_NULL_COUNTS = with_models("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}" for t, c in _NOT_NULL))

STAGING_ACCEPTED_VALUE_VIOLATIONS = with_models("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in [
        ("stg_menu_items", "category", ["appetizer", "main", "dessert", "drink", "side"]),
        ("stg_orders", "status", ["placed", "preparing", "delivered", "cancelled"]),
        ("stg_deliveries", "delivery_status", ["picked_up", "in_transit", "delivered", "failed"])]))

STAGING_RELATIONSHIP_VIOLATIONS = with_models("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL) "
    f"GROUP BY {c}"
    for t, c, p, f in [
        ("stg_menu_items", "restaurant_id", "stg_restaurants", "restaurant_id"),
        ("stg_orders", "customer_id", "stg_customers", "customer_id"),
        ("stg_orders", "restaurant_id", "stg_restaurants", "restaurant_id"),
        ("stg_order_items", "order_id", "stg_orders", "order_id"),
        ("stg_order_items", "menu_item_id", "stg_menu_items", "menu_item_id"),
        ("stg_deliveries", "order_id", "stg_orders", "order_id")]))

NEGATIVE_ORDER_AMOUNTS = with_models(
    "SELECT order_id, total_amount_usd FROM fct_orders WHERE total_amount_usd < 0")

LINE_TOTAL_MISMATCHES = with_models("""
SELECT order_item_id, quantity, unit_price_usd, line_total_usd FROM fct_order_items
WHERE round(line_total_usd, 2) != round(quantity * unit_price_usd, 2)""")

NON_POSITIVE_DELIVERED_DURATIONS = with_models("""
SELECT delivery_id, delivery_duration_min, delivery_status FROM fct_deliveries
WHERE delivery_status = 'delivered' AND delivery_duration_min <= 0""")

TOP_PERFORMER_MISMATCHES = with_models("""
SELECT d.restaurant_id, d.is_top_performer, coalesce(r.revenue, 0) >= 2500 AS expected
FROM dim_restaurants d
LEFT JOIN (SELECT restaurant_id, sum(total_amount_usd) AS revenue FROM stg_orders
           WHERE status = 'delivered' GROUP BY restaurant_id) r USING (restaurant_id)
WHERE d.is_top_performer IS DISTINCT FROM (coalesce(r.revenue, 0) >= 2500)""")

MENU_ITEM_PAIRS = """
WITH s AS (SELECT DISTINCT order_id, menu_item_id FROM raw_order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM raw_order_items),
per AS (SELECT menu_item_id, count(*) AS c FROM s GROUP BY 1),
p AS (SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS orders
      FROM s a JOIN s b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_a, item_b, orders, orders / (SELECT n FROM n) AS support,
       orders * (SELECT n FROM n) / (pa.c * pb.c)::DOUBLE AS lift
FROM p JOIN per pa ON pa.menu_item_id = item_a JOIN per pb ON pb.menu_item_id = item_b"""

CUSTOMER_RFM_SCORES = with_models(""",
rfm AS (
  SELECT customer_id, (DATE '2026-10-01' - max(ordered_at::DATE))::INTEGER AS recency_days,
         count(*) AS frequency, sum(total_amount_usd)::DECIMAL(20,2) AS monetary_usd
  FROM (SELECT DISTINCT * FROM stg_orders
        WHERE status = 'delivered' AND customer_id IS NOT NULL
          AND ordered_at < TIMESTAMP '2026-10-01 00:00:00')
  GROUP BY 1)
SELECT customer_id, recency_days, frequency, monetary_usd,
       (1 + floor(5 * (SELECT count(*) FROM rfm c2 WHERE c2.recency_days > c.recency_days)
                    / (SELECT count(*) FROM rfm)))::INTEGER AS r_score,
       (1 + floor(5 * (SELECT count(*) FROM rfm c2 WHERE c2.frequency < c.frequency)
                    / (SELECT count(*) FROM rfm)))::INTEGER AS f_score,
       (1 + floor(5 * (SELECT count(*) FROM rfm c2 WHERE c2.monetary_usd < c.monetary_usd)
                    / (SELECT count(*) FROM rfm)))::INTEGER AS m_score
FROM rfm c""")

COHORT_RETENTION_WEEKLY = with_models("""
SELECT cohort_week, week_offset, cohort_size, active_customers,
       active_customers / cohort_size::DOUBLE AS retention
FROM (SELECT a.cohort_week, (datediff('day', a.cohort_week, w.week) // 7)::INTEGER AS week_offset,
             count(DISTINCT w.customer_id) AS active_customers, any_value(s.cohort_size) AS cohort_size
      FROM (SELECT DISTINCT customer_id, date_trunc('week', ordered_at::DATE)::DATE AS week
            FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
                              AND status IS DISTINCT FROM 'cancelled') w
      JOIN (SELECT customer_id, min(date_trunc('week', ordered_at::DATE)::DATE) AS cohort_week
            FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
                              AND status IS DISTINCT FROM 'cancelled' GROUP BY 1) a USING (customer_id)
      JOIN (SELECT cohort_week, count(*) AS cohort_size FROM (
              SELECT customer_id, min(date_trunc('week', ordered_at::DATE)::DATE) AS cohort_week
              FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
                                AND status IS DISTINCT FROM 'cancelled' GROUP BY 1) GROUP BY 1) s
        USING (cohort_week)
      GROUP BY 1, 2)""")

RESTAURANT_REVENUE_STREAM = f"""
SELECT restaurant_id, order_timestamp::DATE AS order_date, count(*) AS orders,
       count(*) FILTER (WHERE {clean('status')} = 'delivered') AS delivered_orders,
       coalesce(sum({exact_round('total_amount_usd', 2, 10)})
                FILTER (WHERE {clean('status')} = 'delivered'), 0)::DECIMAL(20,2) AS delivered_revenue_usd
FROM (SELECT DISTINCT * FROM raw_orders WHERE order_timestamp IS NOT NULL)
GROUP BY 1, 2"""

_RIDES = """(SELECT *, picked_up_at::DATE AS pickup_date FROM stg_deliveries
             WHERE courier_name IS NOT NULL AND delivered_at > picked_up_at)"""

COURIER_DAILY_LOAD = with_models(f"""
SELECT courier_name, pickup_date, count(*) AS deliveries, max(carried) AS peak_deliveries,
       arg_min(picked_up_at, {{'c': -carried, 't': picked_up_at}}) AS peak_at,
       sum(greatest(0, date_diff('microsecond', greatest(picked_up_at, coalesce(busy_until, picked_up_at)),
                                 delivered_at))) / 60e6 AS busy_min
FROM (SELECT r.*, max(delivered_at) OVER (PARTITION BY courier_name, pickup_date ORDER BY picked_up_at, delivered_at, delivery_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
      FROM (SELECT a.delivery_id, a.courier_name, a.pickup_date, a.picked_up_at, a.delivered_at, count(*) AS carried
            FROM {_RIDES} a JOIN {_RIDES} b ON b.courier_name = a.courier_name AND b.pickup_date = a.pickup_date
                 AND b.picked_up_at <= a.picked_up_at AND b.delivered_at > a.picked_up_at
            GROUP BY ALL) r)
GROUP BY courier_name, pickup_date""")

MARKET_REVENUE_CUBE = with_models("""
SELECT grouping(cuisine_type) = 0 AS by_cuisine, grouping(city) = 0 AS by_city, grouping(order_month) = 0 AS by_month,
       cuisine_type, city, order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_amount_usd), 0)::DECIMAL(20,2) AS revenue_usd
FROM (SELECT r.cuisine_type, r.city, date_trunc('month', o.ordered_at)::DATE AS order_month, o.customer_id,
             o.total_amount_usd
      FROM stg_orders o
      LEFT JOIN (SELECT restaurant_id, min({'a': cuisine_type, 'b': city}).a AS cuisine_type,
                        min({'a': cuisine_type, 'b': city}).b AS city FROM stg_restaurants GROUP BY 1) r
      USING (restaurant_id)
      WHERE o.status = 'delivered')
GROUP BY CUBE (cuisine_type, city, order_month)
HAVING count(*) > 0""")

ORDER_TRACKING = f"""
SELECT o.order_id, o.ordered_at, coalesce(d.deliveries, 0) AS deliveries, d.picked_up_at, d.delivered_at,
       date_diff('microsecond', o.ordered_at, d.delivered_at) / 60e6 AS total_min
FROM (SELECT order_id, min(order_timestamp) AS ordered_at FROM raw_orders GROUP BY order_id) o
LEFT JOIN (SELECT order_id, count(*) AS deliveries, min(pickup_timestamp) AS picked_up_at,
                  max(delivery_timestamp) FILTER (WHERE {clean('delivery_status')} = 'delivered') AS delivered_at
           FROM raw_deliveries GROUP BY order_id) d USING (order_id)"""


def _quarantine_sql() -> str:
    """Parents first: each table's distinct rows, the condition of every check it declares, and its kept rows."""
    ctes, found = [], []
    for table in STAGING_MODELS:
        rows = f"all_{table}"
        broken = {(c, "not_null"): f"{c} IS NULL" for c in NOT_NULL[table]}
        broken |= {(c, "accepted_values"): f"{c} NOT IN {tuple(values)}" for t, c, values in ACCEPTED_VALUES if t == table}
        broken |= {(c, "unique"): f"{c} IN (SELECT {c} FROM {rows} GROUP BY {c} HAVING count(*) > 1)"
                   for c in UNIQUE[table]}
        broken |= {(c, "relationships"): f"{c} IS NOT NULL AND {c} NOT IN (SELECT {field} FROM kept_{parent})"
                   for t, c, parent, field in RELATIONSHIPS if t == table}
        ctes.append(f"{rows} AS MATERIALIZED (SELECT DISTINCT * FROM {table})")
        passed = " AND ".join(f"NOT coalesce({condition}, false)" for condition in broken.values())
        ctes.append(f"kept_{table} AS MATERIALIZED (SELECT * FROM {rows} WHERE {passed})")
        key = NOT_NULL[table][0]
        found += [f"SELECT '{table}' AS table_name, {key} AS record_id, '{c}' AS column_name, '{check}' AS check_name "
                  f"FROM {rows} WHERE {condition}" for (c, check), condition in broken.items()]
    return f"WITH {STAGING_CTES},\n" + ",\n".join(ctes) + "\n" + "\nUNION\n".join(found)


MARTS_QUARANTINE = _quarantine_sql()
