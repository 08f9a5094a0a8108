SELECT master_customer_id, rfm_segment_v2, rfm_segment, cltv_segment, round(cltv_adjusted_v2, 2) AS cltv_adjusted_v2,
       round(monetary, 2) AS monetary, frequency, recency, churn_segment, round(churn_probability, 3) AS churn_probability,
       churn_browse_signal, engagement_multiplier,
       CAST(round(CAST(browse_conversion_score AS DECIMAL(38, 6)), 3) AS DOUBLE) AS browse_conversion_score,
       CAST(round(CAST(email_engagement_rate AS DECIMAL(38, 6)), 3) AS DOUBLE) AS email_engagement_rate,
       cart_conversion_flag, is_net_returner, high_cancel_rate
FROM customer_profile
WHERE rfm_segment_v2 = 'Champions'
ORDER BY cltv_adjusted_v2 DESC NULLS FIRST, master_customer_id
LIMIT 10
