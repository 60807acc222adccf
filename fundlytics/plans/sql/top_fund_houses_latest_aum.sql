-- three largest houses on the latest AUM date
SELECT fund_house, date AS aum_date, aum_lakh_crore FROM clean_aum_by_fund_house
WHERE date = (SELECT max(date) FROM clean_aum_by_fund_house)
ORDER BY aum_lakh_crore DESC NULLS LAST, fund_house LIMIT 3
