-- uses: statement_cells
-- Cells of the second supplier beside the panel's, with the unit that brings them within a factor of two.
WITH trimmed AS (
  SELECT *, lower(regexp_replace(metric_name, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS label,
         regexp_replace(value_text, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g') AS v
  FROM agency_lines WHERE period_end IS NOT NULL),
parsed AS (
  SELECT company_id, CAST(year(period_end) AS INTEGER) AS year, uploaded_at, upload_id,
         CASE label WHEN 'pbt' THEN 'ebt' ELSE label END AS metric,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS value
  FROM trimmed),
theirs AS (
  SELECT company_id, year, metric, value FROM parsed
  WHERE metric IN (SELECT DISTINCT metric FROM statement_cells)
  QUALIFY row_number() OVER (PARTITION BY company_id, year, metric
                             ORDER BY uploaded_at DESC, upload_id DESC, value DESC NULLS LAST) = 1),
ours AS (
  SELECT company_id, year, metric, value FROM statement_cells
  QUALIFY row_number() OVER (PARTITION BY company_id, year, metric
                             ORDER BY uploaded_at DESC, upload_id DESC, value DESC NULLS LAST) = 1),
sized AS (
  SELECT t.company_id, t.year, t.metric, o.value AS our_value, t.value AS their_value, t.value / nullif(o.value, 0) AS ratio
  FROM theirs t LEFT JOIN ours o ON o.company_id = t.company_id AND o.year = t.year AND o.metric = t.metric)
SELECT s.company_id, s.year, s.metric, our_value, their_value, u.unit, round_even(100 * (ratio / u.n - 1) * 1e2, 0) / 1e2 AS gap_pct,
       coalesce(abs(100 * (ratio / u.n - 1)) <= 1, false) OR coalesce(our_value = 0 AND their_value = 0, false) AS agrees
FROM sized s LEFT JOIN (VALUES ('crore', 1), ('lakh', 1e2), ('rupees', 1e7), ('paise', 1e9)) u(unit, n)
  ON ratio / u.n BETWEEN 0.5 AND 2
