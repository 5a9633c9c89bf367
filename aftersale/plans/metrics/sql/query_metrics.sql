WITH cells AS (
    SELECT loyalty_tier, order_channel, order_day,
        names: concat_ws(
            ',', if(grouping(loyalty_tier) = 0, 'loyalty_tier', NULL),
            if(grouping(order_channel) = 0, 'order_channel', NULL), if(grouping(order_day) = 0, 'order_day', NULL)
        ),
        total_orders: count(DISTINCT order_id), unique_customers: count(DISTINCT customer_id),
        total_revenue: sum(order_total)::DECIMAL(22, 2)
    FROM (SELECT *, order_day: order_date::DATE FROM ${customer_orders})
    GROUP BY CUBE (loyalty_tier, order_channel, order_day)
)
SELECT grain: if(names = '', 'all', names), * EXCLUDE (names),
    revenue_per_customer: total_revenue / nullif(unique_customers, 0)
FROM cells
