SELECT c.hs_contact_id, c.segment_raw_hs, coalesce(m.segment_canonical, 'SMB') AS segment
FROM mkt_contacts AS c
LEFT JOIN segment_map AS m ON m.segment_raw = nullif(trim(c.segment_raw_hs), '')
