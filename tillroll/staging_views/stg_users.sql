WITH latest AS (
  -- Of an id's differing rows: the latest signup, then the smallest city.
  SELECT id, min(struct(-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_at) AS o1, city IS NULL AS o2, city AS o3,
                        age, gender, state, city, postal_code, country, latitude, longitude, traffic_source, created_at)) AS row
  FROM {raw}.users WHERE created_at <= {as_of} GROUP BY id
),
cleaned AS (
  SELECT id AS user_id, row.age,
    CASE WHEN row.gender IS NULL OR trim(row.gender) = '' THEN 'Unknown' ELSE trim(row.gender) END AS gender,
    CASE WHEN row.country IS NULL OR trim(row.country) = '' THEN 'Unknown'
         WHEN trim(row.country) = 'Brasil' THEN 'Brazil'
         WHEN trim(row.country) = 'Deutschland' THEN 'Germany'
         WHEN trim(row.country) IN ('España', 'Espana') THEN 'Spain'
         ELSE trim(row.country) END AS country,
    row.state, row.o3 AS city, row.postal_code, row.latitude, row.longitude, row.created_at AS signup_ts,
    CASE row.traffic_source WHEN 'Search' THEN 'Paid Search' WHEN 'Facebook' THEN 'Paid Social' WHEN 'Display' THEN 'Display & Video'
         WHEN 'Organic' THEN 'Organic' WHEN 'Email' THEN 'Email' ELSE 'Unknown' END AS signup_channel,
    coalesce(row.traffic_source IN ('Search', 'Facebook', 'Display'), false) AS signup_channel_is_paid
  FROM latest
),
sizes AS (SELECT country, count(*) AS customers FROM cleaned GROUP BY country)
SELECT user_id, age, gender, country, state, city, postal_code, latitude, longitude, signup_ts,
  to_date(signup_ts) AS signup_date, trunc(to_date(signup_ts), 'month') AS signup_cohort_month, signup_channel, signup_channel_is_paid,
  CASE WHEN customers < 50 THEN 'Other' ELSE country END AS market,
  CASE WHEN country = 'United States' THEN 'North America'
       WHEN country IN ('China', 'South Korea', 'Japan', 'Australia') THEN 'Asia Pacific'
       WHEN country IN ('Brazil', 'Colombia') THEN 'Latin America'
       WHEN country IN ('United Kingdom', 'France', 'Germany', 'Spain', 'Belgium', 'Poland', 'Austria') THEN 'Europe'
       ELSE 'Other' END AS region
FROM cleaned JOIN sizes USING (country)
