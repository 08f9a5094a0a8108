-- uses: current_contacts, shared_contact_values, rfm_features
WITH RECURSIVE held AS (
    SELECT kind, value, master_customer_id FROM shared_contact_values WHERE value IS NOT NULL
), personal AS (
    SELECT kind, value, master_customer_id FROM held
    WHERE kind <> 'address' AND (kind, value) IN (SELECT (kind, value) FROM held GROUP BY kind, value HAVING count(*) <= 10)
), reach AS (
    SELECT master_customer_id AS customer, master_customer_id AS other FROM current_contacts
    UNION
    SELECT r.customer, b.master_customer_id
    FROM reach r JOIN personal a ON a.master_customer_id = r.other JOIN personal b USING (kind, value)
), members AS (
    SELECT coalesce(p.person, o.master_customer_id) AS person_id, coalesce(p.customer, o.master_customer_id) AS id,
           c.* EXCLUDE (master_customer_id), o.frequency, o.monetary, o.recency,
           regexp_replace(first_name, '^\s+|\s+$', '', 'g') AS f, regexp_replace(last_name, '^\s+|\s+$', '', 'g') AS l,
           (SELECT any_value(value) FROM held h WHERE h.kind = 'email' AND h.master_customer_id = p.customer) AS email,
           (SELECT any_value(value) FROM held h WHERE h.kind = 'phone' AND h.master_customer_id = p.customer) AS phone,
           (SELECT any_value(value) FROM held h WHERE h.kind = 'address' AND h.master_customer_id = p.customer) AS address,
           (SELECT any_value(value) FROM held h WHERE h.kind = 'reward_number' AND h.master_customer_id = p.customer) AS reward
    FROM (SELECT customer, min(other) AS person FROM reach GROUP BY customer) p
    JOIN current_contacts c ON c.master_customer_id = p.customer
    FULL JOIN rfm_features o ON o.master_customer_id = p.customer
), named AS (
    SELECT *, regexp_matches(f, '\p{L}') AND regexp_matches(l, '\p{L}')
              AND NOT regexp_matches(f, '\p{Nd}') AND NOT regexp_matches(l, '\p{Nd}') AS good_name
    FROM members
)
SELECT person_id, list(id ORDER BY id) AS customer_ids,
       first(first_name ORDER BY record_updated_at DESC, id) FILTER (WHERE good_name) AS first_name,
       first(last_name ORDER BY record_updated_at DESC, id) FILTER (WHERE good_name) AS last_name,
       first(email ORDER BY record_updated_at DESC, id) FILTER (WHERE email IS NOT NULL) AS email_address,
       first(phone ORDER BY record_updated_at DESC, id) FILTER (WHERE phone IS NOT NULL) AS phone_number,
       first(address_line1 ORDER BY record_updated_at DESC, id) FILTER (WHERE address IS NOT NULL) AS address_line1,
       first(city ORDER BY record_updated_at DESC, id) FILTER (WHERE address IS NOT NULL) AS city,
       first(state ORDER BY record_updated_at DESC, id) FILTER (WHERE address IS NOT NULL) AS state,
       first(zip_code ORDER BY record_updated_at DESC, id) FILTER (WHERE address IS NOT NULL) AS zip_code,
       first(reward ORDER BY record_updated_at DESC, id) FILTER (WHERE reward IS NOT NULL) AS reward_number,
       CAST(coalesce(sum(frequency), 0) AS INTEGER) AS frequency, sum(monetary) AS monetary, min(recency) AS recency
FROM named
GROUP BY person_id
