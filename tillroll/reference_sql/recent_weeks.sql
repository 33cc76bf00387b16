-- over weekly_business_review
SELECT week_start, net_revenue, revenue_wow_pct, revenue_yoy_pct, revenue_4_week_avg, gross_margin, orders, avg_order_value,
  active_customers, new_customers, return_rate_pct, cancellation_rate_pct, median_hours_ship_to_delivery
FROM weekly_business_review WHERE week_start > DATE '2026-06-18'
