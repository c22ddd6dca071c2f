SELECT order_date, total_orders, gross_revenue, net_revenue FROM agg_revenue_daily
