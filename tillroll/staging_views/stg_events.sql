-- Rows that share an id are copies. A query that names few columns then reads and shuffles only those.
WITH events AS (
  SELECT id, user_id, created_at, event_type, min(sequence_number) AS sequence_number, min(session_id) AS session_id, min(city) AS city,
    min(state) AS state, min(postal_code) AS postal_code, min(browser) AS browser, min(traffic_source) AS traffic_source, min(uri) AS uri
  FROM {raw}.web_events WHERE created_at <= {as_of} GROUP BY id, user_id, created_at, event_type
)
SELECT id AS event_id, user_id, session_id, sequence_number, created_at AS event_ts, to_date(created_at) AS event_date,
  trunc(to_date(created_at), 'month') AS event_month, event_type,
  CAST(CASE event_type WHEN 'home' THEN 1 WHEN 'department' THEN 2 WHEN 'product' THEN 3 WHEN 'cart' THEN 4 WHEN 'purchase' THEN 5
       WHEN 'cancel' THEN 6 END AS BIGINT) AS funnel_step,
  CASE traffic_source WHEN 'Adwords' THEN 'Paid Search' WHEN 'Facebook' THEN 'Paid Social' WHEN 'YouTube' THEN 'Display & Video'
       WHEN 'Organic' THEN 'Organic' WHEN 'Email' THEN 'Email' ELSE 'Unknown' END AS channel,
  coalesce(traffic_source IN ('Adwords', 'Facebook', 'YouTube'), false) AS channel_is_paid,
  browser, city, state, postal_code, uri, user_id IS NOT NULL AS is_signed_in
FROM events
