-- uses: current_contacts
SELECT master_customer_id, 'email' AS kind,
       CASE WHEN regexp_matches(lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')),
                                '^[\p{L}0-9._%+-]+@([\p{L}0-9-]+\.)+\p{L}{2,}$')
            THEN lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) END AS value
FROM current_contacts
UNION ALL
SELECT master_customer_id, 'phone',
       CASE WHEN regexp_matches(p, '^[2-9][0-9]{9}$') AND p <> repeat(substr(p, 1, 1), 10) THEN p END
FROM (SELECT master_customer_id,
             CASE WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2, 10) ELSE d END AS p
      FROM (SELECT master_customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d FROM current_contacts))
UNION ALL
SELECT master_customer_id, 'address',
       CASE WHEN regexp_matches(a, '^[0-9]+ \p{L}') THEN a END
FROM (SELECT master_customer_id,
             upper(regexp_replace(regexp_replace(address_line1, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS a
      FROM current_contacts)
UNION ALL
SELECT master_customer_id, 'reward_number',
       CASE WHEN regexp_matches(r, '^[0-9]{12}$') THEN r END
FROM (SELECT master_customer_id, regexp_replace(reward_number, '^\s+|\s+$', '', 'g') AS r FROM current_contacts)
