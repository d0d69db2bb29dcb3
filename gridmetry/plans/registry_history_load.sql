WITH v AS (SELECT DISTINCT ON (meter_id, updated_at) * FROM meters)
SELECT v.meter_id, v.updated_at AS valid_from,
  lead(v.updated_at) OVER (PARTITION BY v.meter_id ORDER BY v.updated_at) AS valid_to,
  g.region, v.has_solar, v.has_ev, v.contract_kw, v.installed_on, v.install_note
FROM v LEFT JOIN grid_regions g ON lower(nfc_normalize(trim(v.region))) = lower(nfc_normalize(trim(g.region)))
