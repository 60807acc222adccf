-- cleaned NAV: known funds, first copy per day, positive NAV, Monday-Friday calendar, forward fill, percent return
WITH known AS (
    SELECT amfi_code, date, CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav, line_no
    FROM nav_history
    WHERE date IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM clean_fund_master)
), firsts AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) = 1
), good AS (
    SELECT amfi_code, date, nav FROM firsts WHERE nav > 0
), bounds AS (
    SELECT amfi_code, min(date) AS lo, max(date) AS hi FROM good GROUP BY amfi_code
), cal AS (
    SELECT amfi_code, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds
), filled AS (
    SELECT c.amfi_code, c.date,
           last_value(g.nav IGNORE NULLS) OVER (
               PARTITION BY c.amfi_code ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
    FROM cal c
    LEFT JOIN good g ON g.amfi_code = c.amfi_code AND g.date = c.date AND isodow(g.date) < 6
)
SELECT amfi_code, date, nav,
       (nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1) * 100 AS daily_return_pct
FROM filled
WHERE isodow(date) < 6
