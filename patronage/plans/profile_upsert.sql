SELECT p.master_customer_id,
       p.cust_type,
       p.customer_reg_date,
       p.recency,
       p.effective_recency,
       p.frequency,
       p.total_orders,
       p.monetary,
       p.rfm_score,
       p.rfm_segment,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.rfm_segment_v2 ELSE p.rfm_segment_v2 END AS rfm_segment_v2,
       p.cltv_adjusted,
       p.cltv_score,
       p.cltv_segment,
       p.churn_probability,
       p.churn_segment,
       p.churn_model_version,
       p.churn_scored_date,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.churn_browse_signal ELSE p.churn_browse_signal END AS churn_browse_signal,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.browse_conversion_score ELSE p.browse_conversion_score END AS browse_conversion_score,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.email_engagement_rate ELSE p.email_engagement_rate END AS email_engagement_rate,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.engagement_multiplier ELSE p.engagement_multiplier END AS engagement_multiplier,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.cltv_adjusted_v2 ELSE p.cltv_adjusted_v2 END AS cltv_adjusted_v2,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.cart_conversion_flag ELSE p.cart_conversion_flag END AS cart_conversion_flag,
       p.is_net_returner,
       p.high_cancel_rate,
       p.latest_active_date,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.update_date ELSE p.update_date END AS update_date,
       CASE WHEN s.master_customer_id IS NOT NULL THEN s.update_source ELSE p.update_source END AS update_source,
       p.total_customer_completeness_score,
       p.first_last_name_validity,
       p.email_validity,
       p.phone_validity,
       p.address_validity,
       p.reward_number_validity,
       p.email_duplicate_count,
       p.phone_duplicate_count,
       p.address_duplicate_count,
       p.reward_number_duplicate_count
FROM customer_profile p
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY master_customer_id ORDER BY batch_id DESC, update_date DESC, update_source DESC NULLS LAST, churn_browse_signal DESC NULLS LAST, browse_conversion_score DESC NULLS LAST, email_engagement_rate DESC NULLS LAST, engagement_multiplier DESC NULLS LAST, cart_conversion_flag DESC NULLS LAST, rfm_segment_v2 DESC NULLS LAST, cltv_adjusted_v2 DESC NULLS LAST) AS rn
    FROM profile_staging WHERE master_customer_id IS NOT NULL
  ) WHERE rn = 1
) s ON p.master_customer_id = s.master_customer_id
