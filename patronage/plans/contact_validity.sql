SELECT master_customer_id, source_system, record_updated_at,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            WHEN coalesce(regexp_matches(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '\p{L}')
                      AND NOT regexp_matches(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '\p{Nd}'), false)
             AND coalesce(regexp_matches(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '\p{L}')
                      AND NOT regexp_matches(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '\p{Nd}'), false)
            THEN 'VALID' ELSE 'INVALID' END AS name_validity,
       CASE WHEN email_address IS NULL THEN NULL
            WHEN regexp_matches(lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')),
                                '^[\p{L}0-9._%+-]+@([\p{L}0-9-]+\.)+\p{L}{2,}$') THEN 'VALID' ELSE 'INVALID' END
         AS email_validity,
       CASE WHEN phone_number IS NULL THEN NULL
            WHEN regexp_matches(p, '^[2-9][0-9]{9}$') AND p <> repeat(substr(p, 1, 1), 10) THEN 'VALID'
            ELSE 'INVALID' END AS phone_validity,
       CASE WHEN address_line1 IS NULL THEN NULL
            WHEN regexp_matches(upper(regexp_replace(regexp_replace(address_line1, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')),
                                '^[0-9]+ \p{L}') THEN 'VALID' ELSE 'INVALID' END AS address_validity,
       CASE WHEN reward_number IS NULL THEN NULL
            WHEN regexp_matches(regexp_replace(reward_number, '^\s+|\s+$', '', 'g'), '^[0-9]{12}$') THEN 'VALID'
            ELSE 'INVALID' END AS reward_number_validity
FROM (
  SELECT *,
         CASE WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2, 10) ELSE d END AS p
  FROM (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d FROM (SELECT DISTINCT * FROM customer_contact))
)
