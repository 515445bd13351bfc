SELECT * FROM (VALUES :variant_text_rows:) AS t(variant_key, variant_label, source_team, divergence_reason, fix_owner)
