-- uses: shared_contact_values
SELECT kind, value, count(DISTINCT master_customer_id) AS customers,
       list_sort(list(DISTINCT master_customer_id)) AS customer_ids
FROM shared_contact_values
WHERE value IS NOT NULL
GROUP BY kind, value
HAVING count(DISTINCT master_customer_id) >= 2
