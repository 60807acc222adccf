-- qualifying SIP investors and the share at risk (1 dp), per cohort year of first transaction
WITH firsts AS (
    SELECT investor_id, year(min(transaction_date)) AS cohort_year
    FROM clean_investor_transactions WHERE investor_id IS NOT NULL
    GROUP BY investor_id HAVING min(transaction_date) IS NOT NULL
)
SELECT CAST(f.cohort_year AS INTEGER) AS cohort_year, count(*) AS qualifying_investors,
       count(*) FILTER (WHERE s.at_risk) AS at_risk_investors,
       round_even(100.0 * count(*) FILTER (WHERE s.at_risk) / count(*) * 10, 0) / 10 + 0.0 AS at_risk_pct
FROM sip_continuity s JOIN firsts f ON f.investor_id = s.investor_id
GROUP BY f.cohort_year
