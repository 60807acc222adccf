-- monthly inflows (SIP, lumpsum), outflows (redemptions), net and running net flow per fund
WITH monthly AS (
    SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month,
           coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0.0) AS inflow_inr,
           coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0.0) AS outflow_inr,
           count(*) AS transactions
    FROM clean_investor_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT amfi_code, month, inflow_inr, outflow_inr, inflow_inr - outflow_inr AS net_flow_inr,
       sum(inflow_inr - outflow_inr) OVER (PARTITION BY amfi_code ORDER BY month
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_net_flow_inr,
       transactions
FROM monthly
