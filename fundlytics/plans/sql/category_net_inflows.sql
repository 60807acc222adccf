-- total net inflow per trimmed category
SELECT category, coalesce(sum(net_inflow_crore), 0.0) AS total_net_inflow_crore FROM clean_category_inflows
WHERE category IS NOT NULL GROUP BY category
