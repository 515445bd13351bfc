SELECT hs_contact_id, lead_source_hs, CASE WHEN lower(trim(lead_source_hs)) IN ('inbound', 'ib') THEN 'Inbound'
            WHEN lower(trim(lead_source_hs)) IN ('outbound', 'cold outreach') THEN 'Outbound'
            WHEN lower(trim(lead_source_hs)) IN ('partner', 'channel') THEN 'Partner'
            WHEN lower(trim(lead_source_hs)) IN ('event', 'trade show') THEN 'Event'
            WHEN lower(trim(lead_source_hs)) IN ('referral', 'word of mouth') THEN 'Referral'
            WHEN lower(trim(lead_source_hs)) IN ('content', 'content download') THEN 'Content'
            WHEN lower(trim(lead_source_hs)) IN ('paid', 'paid ads', 'ppc') THEN 'Paid'
            ELSE 'Inbound' END AS lead_source
FROM mkt_contacts
