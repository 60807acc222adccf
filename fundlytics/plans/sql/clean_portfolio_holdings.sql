-- cleaned holdings: known funds, trimmed upper-case symbols, positive weights, no dedup
SELECT amfi_code,
       upper(regexp_replace(stock_symbol, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')) AS stock_symbol,
       stock_name, sector, weight_pct, market_value_cr, current_price_inr, portfolio_date
FROM portfolio_holdings
WHERE amfi_code IN (SELECT amfi_code FROM clean_fund_master)
  AND weight_pct > 0 AND NOT isnan(weight_pct)
