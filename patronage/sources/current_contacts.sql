SELECT master_customer_id, source_system, first_name, last_name, email_address, phone_number, address_line1, city,
       state, zip_code, reward_number, cust_type, customer_reg_date, record_updated_at,
       CAST(records AS INTEGER) AS records
FROM (
  SELECT *, count(*) OVER (PARTITION BY master_customer_id) AS records,
         row_number() OVER (
           PARTITION BY master_customer_id
           ORDER BY record_updated_at DESC,
                    CASE source_system WHEN 'ECOM' THEN 0 WHEN 'PRO_DESK' THEN 1 WHEN 'POS' THEN 2
                                       WHEN 'CALL_CENTER' THEN 3 ELSE 4 END,
                    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email_address DESC NULLS LAST,
                    phone_number DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST,
                    state DESC NULLS LAST, zip_code DESC NULLS LAST, reward_number DESC NULLS LAST,
                    cust_type DESC NULLS LAST, customer_reg_date DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM customer_contact)
)
WHERE rn = 1
