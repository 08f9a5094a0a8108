SELECT churn_segment AS segment, count(*) AS customers,
       coalesce(CAST(round(CAST(avg(churn_probability) AS DECIMAL(38, 6)), 3) AS DOUBLE), 0) AS avg_probability,
       coalesce(CAST(round(sum(cltv_adjusted_v2), 0) AS BIGINT), 0) AS value_at_risk,
       CASE churn_segment WHEN 'High Risk' THEN '#ef4444' WHEN 'Medium Risk' THEN '#f59e0b'
                          WHEN 'Low Risk' THEN '#22c55e' WHEN 'Healthy' THEN '#00c8ff' ELSE '#6b7280' END AS color
FROM customer_profile
WHERE churn_segment IS NOT NULL
GROUP BY churn_segment
