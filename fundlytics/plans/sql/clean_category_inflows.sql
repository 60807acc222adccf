-- category inflows with trimmed category labels
SELECT month,
       regexp_replace(category, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS category,
       net_inflow_crore
FROM category_inflows
