-- over rfm_segments
SELECT rfm_segment, round(sum(monetary_value), 2) AS revenue, count(*) AS customers,
  row_number() OVER (ORDER BY sum(monetary_value) DESC, rfm_segment) AS revenue_rank
FROM rfm_segments GROUP BY rfm_segment
