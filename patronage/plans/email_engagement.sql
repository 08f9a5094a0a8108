-- uses: clean_email_events
SELECT master_customer_id,
       count(*) FILTER (WHERE delivered) AS campaigns_delivered,
       count(*) FILTER (WHERE delivered AND opened) AS campaigns_opened,
       count(*) FILTER (WHERE delivered AND clicked) AS campaigns_clicked,
       CASE WHEN count(*) FILTER (WHERE delivered) > 0
            THEN CAST(count(*) FILTER (WHERE delivered AND opened) AS DOUBLE) / count(*) FILTER (WHERE delivered)
       END AS email_engagement_rate,
       bool_or(unsubscribed) AS unsubscribed
FROM (
  SELECT master_customer_id, campaign_id,
         bool_or(event_type = 'delivered') AS delivered,
         bool_or(event_type IN ('open', 'click')) AS opened,
         bool_or(event_type = 'click') AS clicked,
         bool_or(event_type = 'unsubscribe') AS unsubscribed
  FROM clean_email_events
  WHERE master_customer_id IS NOT NULL
  GROUP BY master_customer_id, campaign_id
)
GROUP BY master_customer_id
