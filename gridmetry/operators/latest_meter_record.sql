WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC) AS rn FROM meters)
  WHERE rn = 1)
SELECT c.meter_id, c.region, c.has_solar, c.has_ev, c.contract_kw, c.installed_on, c.updated_at, c.install_note,
  g.region AS region_canonical
FROM cur c LEFT JOIN grid_regions g
  ON lower(nfc_normalize(trim(c.region))) = lower(nfc_normalize(trim(g.region)))
