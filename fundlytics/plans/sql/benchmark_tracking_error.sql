-- annualised sample sd of fund minus benchmark daily percent returns, over dates where both exist
SELECT n.amfi_code, m.benchmark_used, count(n.daily_return_pct - b.return_pct) AS pairs,
       CASE WHEN count(n.daily_return_pct - b.return_pct) >= 30
            THEN stddev_samp(n.daily_return_pct - b.return_pct) * sqrt(252) END AS tracking_error_ann_pct
FROM clean_nav_history n
JOIN fund_benchmark_map m ON m.amfi_code = n.amfi_code
LEFT JOIN benchmark_daily_returns b ON b.index_name = m.benchmark_used AND b.date = n.date
GROUP BY n.amfi_code, m.benchmark_used
