SELECT cltv_segment, count(*) AS customers,
       coalesce(CAST(round(CAST(avg(cltv_adjusted_v2) AS DECIMAL(38, 6)), 2) AS DOUBLE), 0) AS avg_cltv,
       coalesce(CAST(round(sum(cltv_adjusted_v2), 0) AS BIGINT), 0) AS total_value,
       CASE cltv_segment WHEN 'Platinum' THEN '#00c8ff' WHEN 'Gold' THEN '#f59e0b' WHEN 'Silver' THEN '#6b7280'
                         WHEN 'Bronze' THEN '#78350f' WHEN 'Dormant' THEN '#374151' ELSE '#6b7280' END AS color
FROM customer_profile
WHERE cltv_segment IS NOT NULL
GROUP BY cltv_segment
