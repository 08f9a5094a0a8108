SELECT DISTINCT e.email_event_id, e.campaign_id, e.master_customer_id,
       lower(regexp_replace(e.email_address, '^\s+|\s+$', '', 'g')) AS email_address,
       lower(regexp_replace(e.event_type, '^\s+|\s+$', '', 'g')) AS event_type,
       e.event_ts, e.link_url,
       e.campaign_id IN (SELECT campaign_id FROM email_campaign) AS known_campaign
FROM email_event e
