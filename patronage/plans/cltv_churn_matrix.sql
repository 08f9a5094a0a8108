SELECT cltv_segment, churn_segment, customers, CAST(avg_churn_prob AS DOUBLE) AS avg_churn_prob, total_cltv_value,
       coalesce(CAST(trunc(total_cltv_value / customers) AS BIGINT), 0) AS avg_cltv,
       total_cltv_value AS total_cltv,
       CASE cltv_segment WHEN 'Platinum' THEN '#00c8ff' WHEN 'Gold' THEN '#f59e0b' WHEN 'Silver' THEN '#6b7280'
                         WHEN 'Bronze' THEN '#78350f' WHEN 'Dormant' THEN '#374151' END AS dot_color,
       CAST(churn_pct AS DOUBLE) AS churn_pct, priority,
       CASE WHEN churn_pct >= 70 THEN '#ef4444' WHEN churn_pct >= 40 THEN '#f59e0b' ELSE '#22c55e' END AS priority_color,
       CASE WHEN priority = 'URGENT' THEN 'Immediate executive intervention'
            WHEN priority = 'HIGH' AND cltv_segment IN ('Platinum', 'Gold') THEN 'VIP retention programs'
            WHEN priority = 'HIGH' AND cltv_segment IN ('Silver', 'Bronze') THEN 'Targeted retention offers'
            WHEN priority = 'HIGH' THEN 'Low-cost reactivation'
            WHEN priority = 'MONITOR' AND churn_pct >= 30 THEN 'Engagement campaigns'
            WHEN priority = 'MONITOR' THEN 'Low-cost reactivation'
            WHEN cltv_segment IN ('Platinum', 'Gold') THEN 'Automated nurture'
            ELSE 'Standard nurture' END AS action,
       total_cltv_value AS revenue_at_risk
FROM (
  SELECT *,
         CASE WHEN churn_pct >= 70 AND cltv_segment IN ('Platinum', 'Gold') THEN 'URGENT'
              WHEN churn_pct >= 40 OR churn_segment = 'High Risk' THEN 'HIGH'
              WHEN churn_segment = 'Medium Risk' THEN 'MONITOR'
              ELSE 'LOW' END AS priority
  FROM (
    SELECT cltv_segment, churn_segment, count(*) AS customers,
           round(CAST(avg(churn_probability) AS DECIMAL(38, 6)), 3) AS avg_churn_prob,
           round(round(CAST(avg(churn_probability) AS DECIMAL(38, 6)), 3) * 100, 1) AS churn_pct,
           CAST(round(sum(cltv_adjusted_v2), 0) AS BIGINT) AS total_cltv_value
    FROM customer_profile
    WHERE cltv_segment IS NOT NULL AND churn_segment IS NOT NULL
    GROUP BY cltv_segment, churn_segment
  )
)
ORDER BY CASE WHEN priority = 'URGENT' THEN 0 ELSE 1 END, churn_pct DESC NULLS LAST, cltv_segment, churn_segment
