-- cleaned fund-house AUM: trimmed house names, first row per (date, house)
SELECT date, fund_house, aum_lakh_crore, aum_crore, num_schemes
FROM (
    SELECT date,
           regexp_replace(fund_house, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS fund_house,
           aum_lakh_crore, aum_crore, num_schemes, line_no
    FROM aum_by_fund_house
)
QUALIFY row_number() OVER (PARTITION BY date, fund_house ORDER BY line_no) = 1
