-- SIP inflow by month
SELECT month, sip_inflow_crore FROM clean_monthly_sip_inflows ORDER BY month
