-- average NAV per month for fund 100000 (2 dp, halves away from zero)
SELECT strftime(date, '%Y-%m') AS month, CAST(round(CAST(avg(nav) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_nav
FROM clean_nav_history WHERE amfi_code = 100000
GROUP BY 1
