-- each fund's benchmark label mapped to the index used for alpha and beta (unknown or missing -> NIFTY100)
SELECT amfi_code, benchmark,
       CASE benchmark
           WHEN 'NIFTY 100 TRI' THEN 'NIFTY100'
           WHEN 'NIFTY Large Midcap 250 TRI' THEN 'NIFTY100'
           WHEN 'NIFTY 50 TRI' THEN 'NIFTY50'
           WHEN 'NIFTY 500 TRI' THEN 'NIFTY500'
           WHEN 'NIFTY Midcap 150 TRI' THEN 'NIFTY_MIDCAP150'
           WHEN 'NIFTY Midcap 50 TRI' THEN 'NIFTY_MIDCAP150'
           WHEN 'BSE 250 SmallCap TRI' THEN 'BSE_SMALLCAP'
           WHEN 'CRISIL Dynamic Gilt Index' THEN 'CRISIL_GILT'
           WHEN 'CRISIL Liquid Fund AI Index' THEN 'CRISIL_LIQUID'
           WHEN 'CRISIL Short Term Bond Index' THEN 'CRISIL_LIQUID'
           ELSE 'NIFTY100'
       END AS benchmark_used
FROM clean_fund_master
