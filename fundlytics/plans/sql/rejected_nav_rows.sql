-- raw NAV rows that do not survive cleaning, with the first reason that applies
WITH r AS (
    SELECT line_no, amfi_code, date, CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav,
           amfi_code IN (SELECT amfi_code FROM clean_fund_master) AS known
    FROM nav_history
), j AS (
    SELECT *, min(line_no) OVER (PARTITION BY amfi_code, date) AS first_line
    FROM r WHERE known AND date IS NOT NULL
)
SELECT line_no, amfi_code, date, nav, CASE WHEN known IS NOT TRUE THEN 'unknown_fund' ELSE 'null_date' END AS reason
FROM r WHERE known IS NOT TRUE OR date IS NULL
UNION ALL
SELECT line_no, amfi_code, date, nav, CASE WHEN line_no > first_line THEN 'repeat' ELSE 'bad_nav' END
FROM j WHERE line_no > first_line OR nav IS NULL OR nav <= 0
