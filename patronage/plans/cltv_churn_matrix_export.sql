SELECT cltv_segment AS "Value Tier", churn_segment AS "Churn Risk", count(*) AS "Customer Count",
       CAST(round(CAST(avg(churn_probability) AS DECIMAL(38, 6)), 3) AS DOUBLE) AS "Avg Churn Probability",
       CAST(round(sum(cltv_adjusted_v2), 0) AS BIGINT) AS "Total CLTV Value"
FROM customer_profile
WHERE cltv_segment IS NOT NULL AND churn_segment IS NOT NULL
GROUP BY cltv_segment, churn_segment
ORDER BY 1, 2
