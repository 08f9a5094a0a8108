-- uses: current_contacts
SELECT master_customer_id, filled_fields,
       CAST(round(100.0 * filled_fields / 9) AS INTEGER) AS completeness_score
FROM (
  SELECT master_customer_id, CAST(
           (coalesce(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(email_address, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(phone_number, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(address_line1, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '') <> '')::INT
         + (coalesce(regexp_replace(reward_number, '^\s+|\s+$', '', 'g'), '') <> '')::INT AS INTEGER) AS filled_fields
  FROM current_contacts
)
