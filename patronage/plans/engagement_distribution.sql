SELECT churn_browse_signal AS level, count(*) AS customers,
       CAST(round(CAST(avg(browse_conversion_score) AS DECIMAL(38, 6)), 3) AS DOUBLE) AS avg_browse_score,
       CAST(round(CAST(avg(email_engagement_rate) AS DECIMAL(38, 6)), 3) AS DOUBLE) AS avg_email_rate,
       CASE churn_browse_signal WHEN 'Active' THEN '#22c55e' WHEN 'Warm' THEN '#84cc16' WHEN 'Cool' THEN '#3b82f6'
                                WHEN 'Cold' THEN '#f59e0b' WHEN 'Dark' THEN '#6b7280' WHEN 'NoData' THEN '#374151'
                                ELSE '#6b7280' END AS color
FROM customer_profile
WHERE churn_browse_signal IS NOT NULL
GROUP BY churn_browse_signal
