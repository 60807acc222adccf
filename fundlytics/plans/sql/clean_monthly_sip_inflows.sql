-- industry SIP statistics, passed through
SELECT month, sip_inflow_crore, active_sip_accounts_crore, new_sip_accounts_lakh, sip_aum_lakh_crore, yoy_growth_pct
FROM monthly_sip_inflows
