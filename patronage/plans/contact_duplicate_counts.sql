-- uses: shared_contact_values
SELECT s.master_customer_id,
       CAST(max(g.members) FILTER (WHERE s.kind = 'email') AS INTEGER) AS email_duplicate_count,
       CAST(max(g.members) FILTER (WHERE s.kind = 'phone') AS INTEGER) AS phone_duplicate_count,
       CAST(max(g.members) FILTER (WHERE s.kind = 'address') AS INTEGER) AS address_duplicate_count,
       CAST(max(g.members) FILTER (WHERE s.kind = 'reward_number') AS INTEGER) AS reward_number_duplicate_count
FROM shared_contact_values s
LEFT JOIN (SELECT kind, value, count(DISTINCT master_customer_id) AS members
           FROM shared_contact_values WHERE value IS NOT NULL GROUP BY kind, value) g
  ON s.kind = g.kind AND s.value = g.value
GROUP BY s.master_customer_id
