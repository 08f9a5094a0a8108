SELECT coalesce(CAST(trunc(sum(total_cltv) FILTER (WHERE churn_segment = 'High Risk')) AS BIGINT), 0) AS high_risk_revenue,
       coalesce(CAST(trunc(sum(total_cltv) FILTER (WHERE churn_segment = 'Medium Risk')) AS BIGINT), 0) AS med_risk_revenue,
       coalesce(CAST(trunc(sum(total_cltv) FILTER (WHERE rfm_segment_v2 = 'Champions')) AS BIGINT), 0) AS champions_value,
       coalesce(CAST(trunc(sum(total_cltv) FILTER (WHERE engagement_multiplier = 1.3)) AS BIGINT), 0) AS hot_leads_value,
       coalesce(CAST(trunc(coalesce(sum(total_cltv) FILTER (WHERE rfm_segment_v2 = 'Cart Abandoner'), 0) * 0.15) AS BIGINT), 0) AS cart_opp,
       coalesce(CAST(trunc(coalesce(sum(total_cltv) FILTER (WHERE churn_segment IN ('High Risk', 'Medium Risk')), 0) * 0.20) AS BIGINT), 0) AS at_risk_save,
       coalesce(CAST(trunc(coalesce(sum(total_cltv) FILTER (WHERE rfm_segment_v2 = 'Re-Engaged'), 0) * 0.25) AS BIGINT), 0) AS reengaged_opp,
       coalesce(CAST(trunc(coalesce(sum(total_cltv) FILTER (WHERE rfm_segment_v2 = 'Window Shopper'), 0) * 0.05) AS BIGINT), 0) AS window_opp
FROM (
  SELECT churn_segment, rfm_segment_v2, engagement_multiplier, CAST(round(sum(cltv_adjusted_v2), 0) AS DOUBLE) AS total_cltv
  FROM customer_profile
  WHERE cltv_adjusted_v2 IS NOT NULL AND cltv_adjusted_v2 > 0
  GROUP BY churn_segment, rfm_segment_v2, engagement_multiplier
)
