-- uses: clean_email_events
SELECT campaign_id,
       count(*) FILTER (WHERE event_type = 'sent') AS sent,
       count(*) FILTER (WHERE event_type = 'delivered') AS delivered,
       count(*) FILTER (WHERE event_type = 'bounce') AS bounced,
       count(DISTINCT email_address) FILTER (WHERE event_type = 'open') AS unique_opens,
       count(DISTINCT email_address) FILTER (WHERE event_type = 'click') AS unique_clicks,
       count(*) FILTER (WHERE event_type = 'unsubscribe') AS unsubscribes
FROM clean_email_events
GROUP BY campaign_id
