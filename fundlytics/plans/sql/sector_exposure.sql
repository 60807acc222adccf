-- total weight (2 dp) and distinct holding funds per sector as stored
SELECT sector, CAST(round(CAST(sum(weight_pct) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_weight_pct,
       count(DISTINCT amfi_code) AS num_funds_holding
FROM clean_portfolio_holdings GROUP BY sector
