-- fifteen equal-width bins of supplied expense ratio, by edge comparison; last bin includes the maximum
WITH v AS (
    SELECT expense_ratio_pct AS x FROM clean_scheme_performance WHERE expense_ratio_pct IS NOT NULL AND NOT isnan(expense_ratio_pct)
), b AS (
    SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 15 AS w FROM v HAVING count(*) > 0
), bins AS (
    SELECT k, CASE WHEN lo = hi THEN lo ELSE lo + (k - 1) * w END AS bin_low,
           CASE WHEN lo = hi THEN hi WHEN k = 15 THEN hi ELSE lo + k * w END AS bin_high, lo = hi AS flat
    FROM b, range(1, 16) t(k)
)
SELECT CAST(k AS INTEGER) AS bin, bin_low, bin_high,
       (SELECT count(*) FROM v WHERE flat OR (x >= bin_low AND (x < bin_high OR (k = 15 AND x <= bin_high)))) AS count
FROM bins WHERE NOT flat OR k = 1
