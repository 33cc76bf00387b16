WITH
stg_users_base AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, city IS NULL, city) AS rn
  FROM users WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59'
),
stg_users_clean AS (
  SELECT id AS user_id, age,
    CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'Unknown' ELSE trim(gender) END AS gender,
    CASE WHEN country IS NULL OR trim(country) = '' THEN 'Unknown'
         WHEN trim(country) = 'Brasil' THEN 'Brazil'
         WHEN trim(country) = 'Deutschland' THEN 'Germany'
         WHEN trim(country) IN ('España', 'Espana') THEN 'Spain'
         ELSE trim(country) END AS country,
    state, city, postal_code, latitude, longitude,
    created_at AS signup_ts, CAST(created_at AS DATE) AS signup_date,
    CAST(date_trunc('month', created_at) AS DATE) AS signup_cohort_month,
    CASE traffic_source WHEN 'Search' THEN 'Paid Search' WHEN 'Facebook' THEN 'Paid Social'
         WHEN 'Display' THEN 'Display & Video' WHEN 'Organic' THEN 'Organic' WHEN 'Email' THEN 'Email'
         ELSE 'Unknown' END AS signup_channel,
    coalesce(traffic_source IN ('Search', 'Facebook', 'Display'), false) AS signup_channel_is_paid
  FROM stg_users_base WHERE rn = 1
),
stg_users AS (
  SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY country) < 50 THEN 'Other' ELSE country END AS market,
    CASE WHEN country = 'United States' THEN 'North America'
         WHEN country IN ('China', 'South Korea', 'Japan', 'Australia') THEN 'Asia Pacific'
         WHEN country IN ('Brazil', 'Colombia') THEN 'Latin America'
         WHEN country IN ('United Kingdom', 'France', 'Germany', 'Spain', 'Belgium', 'Poland', 'Austria') THEN 'Europe'
         ELSE 'Other' END AS region
  FROM stg_users_clean
),
stg_products AS (
  SELECT id AS product_id,
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'Unknown' ELSE trim(name) END AS product_name,
    CASE WHEN category IS NULL OR trim(category) = '' THEN 'Unknown' ELSE trim(category) END AS category,
    CASE WHEN brand IS NULL OR trim(brand) = '' THEN 'Unknown' ELSE trim(brand) END AS brand,
    CASE WHEN department IS NULL OR trim(department) = '' THEN 'Unknown' ELSE trim(department) END AS department,
    sku, cost AS list_cost, retail_price,
    CAST(round(CAST(retail_price AS DECIMAL(18,2)) - CAST(cost AS DECIMAL(18,2)), 2) AS DOUBLE) AS list_margin_amount,
    CAST(round(CAST(CAST(CAST((CAST(retail_price AS DECIMAL(18,2)) - CAST(cost AS DECIMAL(18,2))) * 100 AS DOUBLE) / nullif(retail_price, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS list_margin_pct,
    distribution_center_id,
    retail_price < 1 AS is_price_suspect,
    category IS NULL OR brand IS NULL AS has_missing_attributes
  FROM products
),
stg_inventory_items AS (
  SELECT id AS inventory_item_id, product_id, created_at AS stocked_ts, CAST(created_at AS DATE) AS stocked_date,
    sold_at AS sold_ts, CAST(sold_at AS DATE) AS sold_date, cost AS unit_cost,
    product_distribution_center_id AS distribution_center_id,
    sold_at IS NULL OR sold_at > TIMESTAMP '2026-09-17 23:59:59' AS is_on_hand,
    CAST(DATE '2026-09-17' - CAST(created_at AS DATE) AS BIGINT) AS days_in_stock
  FROM inventory_items WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59'
),
stg_order_items AS (
  SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id, i.inventory_item_id,
    u.distribution_center_id, i.status AS item_status, i.created_at AS order_ts,
    CAST(i.created_at AS DATE) AS order_date, CAST(date_trunc('month', i.created_at) AS DATE) AS order_month,
    i.shipped_at, i.delivered_at, i.returned_at, i.sale_price,
    coalesce(u.unit_cost, p.list_cost) AS unit_cost,
    i.status = 'Cancelled' AS is_cancelled,
    i.status = 'Returned' AS is_returned,
    NOT (i.status = 'Cancelled' OR i.status = 'Returned') AS is_net_sale,
    CASE WHEN i.status = 'Cancelled' THEN 0.0 ELSE i.sale_price END AS gross_revenue,
    CASE WHEN i.status IN ('Cancelled', 'Returned') THEN 0.0 ELSE i.sale_price END AS net_revenue,
    CASE WHEN i.status IN ('Cancelled', 'Returned') THEN 0.0
         ELSE CAST(CAST(i.sale_price AS DECIMAL(18,2)) - CAST(coalesce(u.unit_cost, p.list_cost) AS DECIMAL(18,2)) AS DOUBLE) END AS gross_margin,
    CAST(CAST(p.retail_price AS DECIMAL(18,2)) - CAST(i.sale_price AS DECIMAL(18,2)) AS DOUBLE) AS discount_amount,
    i.shipped_at IS NULL OR i.shipped_at >= i.created_at AS has_valid_ship_timeline,
    CASE WHEN i.shipped_at >= i.created_at THEN (epoch_us(i.shipped_at) - epoch_us(i.created_at)) // 3600000000 END AS hours_order_to_ship,
    CASE WHEN i.delivered_at >= i.shipped_at THEN (epoch_us(i.delivered_at) - epoch_us(i.shipped_at)) // 3600000000 END AS hours_ship_to_delivery,
    CASE WHEN i.delivered_at >= i.created_at AND i.shipped_at >= i.created_at
         THEN (epoch_us(i.delivered_at) - epoch_us(i.created_at)) // 3600000000 END AS hours_order_to_delivery,
    CAST(trunc((epoch_us(i.returned_at) - epoch_us(i.delivered_at)) / 86400000000.0) AS BIGINT) AS days_delivered_to_return
  FROM (SELECT DISTINCT * FROM order_items WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59') i
  LEFT JOIN stg_inventory_items u ON i.inventory_item_id = u.inventory_item_id
  LEFT JOIN stg_products p ON i.product_id = p.product_id
),
live_orders AS (
  SELECT user_id, order_id,
    row_number() OVER (PARTITION BY user_id ORDER BY min(order_date), order_id) AS customer_order_seq
  FROM stg_order_items WHERE is_cancelled = false AND user_id IS NOT NULL
  GROUP BY user_id, order_id
),
fact_order_items AS (
  SELECT s.*, l.customer_order_seq, l.customer_order_seq = 1 AS is_first_order,
    CASE WHEN s.is_cancelled THEN 'Cancelled' WHEN l.customer_order_seq = 1 THEN 'New' ELSE 'Returning' END AS customer_type,
    CASE WHEN s.is_cancelled THEN s.sale_price ELSE 0.0 END AS revenue_lost_to_cancellation,
    CASE WHEN s.is_returned THEN s.sale_price ELSE 0.0 END AS revenue_lost_to_return,
    CASE WHEN s.is_returned THEN CAST(CAST(s.sale_price AS DECIMAL(18,2)) - CAST(s.unit_cost AS DECIMAL(18,2)) AS DOUBLE) ELSE 0.0 END AS margin_lost_to_return
  FROM stg_order_items s LEFT JOIN live_orders l ON s.user_id = l.user_id AND s.order_id = l.order_id
),
stg_events AS (
  SELECT id AS event_id, user_id, session_id, sequence_number, created_at AS event_ts,
    CAST(created_at AS DATE) AS event_date, CAST(date_trunc('month', created_at) AS DATE) AS event_month,
    event_type,
    CASE event_type WHEN 'home' THEN 1 WHEN 'department' THEN 2 WHEN 'product' THEN 3 WHEN 'cart' THEN 4
         WHEN 'purchase' THEN 5 WHEN 'cancel' THEN 6 END AS funnel_step,
    CASE traffic_source WHEN 'Adwords' THEN 'Paid Search' WHEN 'Facebook' THEN 'Paid Social'
         WHEN 'YouTube' THEN 'Display & Video' WHEN 'Organic' THEN 'Organic' WHEN 'Email' THEN 'Email'
         ELSE 'Unknown' END AS channel,
    coalesce(traffic_source IN ('Adwords', 'Facebook', 'YouTube'), false) AS channel_is_paid,
    browser, city, state, postal_code, uri, user_id IS NOT NULL AS is_signed_in
  FROM (SELECT DISTINCT * FROM web_events WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59')
),
fact_sessions AS (
  SELECT session_id,
    CAST(min(event_ts) AS DATE) AS session_date, CAST(date_trunc('month', min(event_ts)) AS DATE) AS session_month,
    min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts,
    (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS session_seconds,
    arg_min(channel, (sequence_number, event_id)) FILTER (WHERE sequence_number IS NOT NULL) AS channel,
    arg_min(channel_is_paid, (sequence_number, event_id)) FILTER (WHERE sequence_number IS NOT NULL) AS channel_is_paid,
    arg_min(browser, (sequence_number, event_id)) FILTER (WHERE sequence_number IS NOT NULL) AS browser,
    arg_min(state, (sequence_number, event_id)) FILTER (WHERE sequence_number IS NOT NULL) AS state,
    arg_min(city, (sequence_number, event_id)) FILTER (WHERE sequence_number IS NOT NULL) AS city,
    max(user_id) AS user_id, bool_or(is_signed_in) AS is_signed_in, count(*) AS event_count,
    max(funnel_step) AS max_funnel_step,
    coalesce(bool_or(event_type = 'home'), false) AS reached_home,
    coalesce(bool_or(event_type = 'department'), false) AS reached_department,
    coalesce(bool_or(event_type = 'product'), false) AS reached_product,
    coalesce(bool_or(event_type = 'cart'), false) AS reached_cart,
    coalesce(bool_or(event_type = 'purchase'), false) AS reached_purchase,
    coalesce(bool_or(event_type = 'cancel'), false) AS had_cancel_event,
    CAST(coalesce(bool_or(event_type = 'purchase'), false) AS BIGINT) AS converted,
    count(*) FILTER (WHERE event_type = 'purchase') AS items_purchased
  FROM stg_events GROUP BY session_id
)
