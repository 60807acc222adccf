-- latest twelve months with a growth figure
SELECT month, sip_inflow_crore, yoy_growth_pct FROM clean_monthly_sip_inflows
WHERE yoy_growth_pct IS NOT NULL ORDER BY month DESC LIMIT 12
