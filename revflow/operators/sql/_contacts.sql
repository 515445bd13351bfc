-- needs: _deduped_contacts
SELECT c.*, coalesce(m.segment_canonical, 'SMB') AS segment,
       CASE WHEN lower(trim(c.lead_source_hs)) IN ('inbound', 'ib') THEN 'Inbound'
            WHEN lower(trim(c.lead_source_hs)) IN ('outbound', 'cold outreach') THEN 'Outbound'
            WHEN lower(trim(c.lead_source_hs)) IN ('partner', 'channel') THEN 'Partner'
            WHEN lower(trim(c.lead_source_hs)) IN ('event', 'trade show') THEN 'Event'
            WHEN lower(trim(c.lead_source_hs)) IN ('referral', 'word of mouth') THEN 'Referral'
            WHEN lower(trim(c.lead_source_hs)) IN ('content', 'content download') THEN 'Content'
            WHEN lower(trim(c.lead_source_hs)) IN ('paid', 'paid ads', 'ppc') THEN 'Paid'
            ELSE 'Inbound' END AS lead_source
FROM _deduped_contacts AS c
LEFT JOIN segment_map AS m ON m.segment_raw = nullif(trim(c.segment_raw_hs), '')
