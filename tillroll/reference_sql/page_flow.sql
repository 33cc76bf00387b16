-- uses prelude
ordered AS (
  SELECT *, lag(event_ts) OVER w AS previous_ts FROM stg_events WHERE session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, event_id)
),
visits AS (
  SELECT *, sum(CASE WHEN event_ts - previous_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS visit
  FROM ordered
),
next_events AS (
  SELECT event_type, event_ts, lead(event_id) OVER w IS NULL AS is_last, lead(event_type) OVER w AS next_type,
    lead(event_ts) OVER w AS next_ts, row_number() OVER w = 1 AS is_first
  FROM visits WINDOW w AS (PARTITION BY session_id, visit ORDER BY event_ts, event_id)
),
steps AS (
  SELECT '(start)' AS from_page, event_type AS to_page, NULL AS seconds FROM next_events WHERE is_first
  UNION ALL
  SELECT event_type, CASE WHEN is_last THEN '(exit)' ELSE next_type END, (epoch_us(next_ts) - epoch_us(event_ts)) // 1000000
  FROM next_events
)
SELECT from_page, to_page, count(*) AS steps,
  CAST(round(CAST(CAST(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_from_page,
  quantile_disc(seconds, 0.5) AS median_seconds
FROM steps GROUP BY from_page, to_page
