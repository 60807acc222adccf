-- unweighted mean NAV per date
SELECT date, avg(nav) AS avg_nav FROM clean_nav_history GROUP BY date
