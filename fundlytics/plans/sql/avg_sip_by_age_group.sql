-- average SIP amount (0 dp) and SIP count per age group
SELECT age_group, CAST(round(CAST(avg(amount_inr) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS avg_sip_amount_inr,
       count(*) AS num_sips
FROM clean_investor_transactions WHERE transaction_type = 'SIP' GROUP BY age_group
