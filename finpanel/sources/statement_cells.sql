-- Statement lines that can enter the panel: kept metric, readable period, lenient value.
SELECT company_id, year, metric, uploaded_at, upload_id,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS value
FROM (
  SELECT company_id,
         CAST(year(period_end) AS INTEGER) AS year,
         CASE WHEN lower(regexp_replace(metric_name, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) = 'pbt' THEN 'ebt'
              ELSE lower(regexp_replace(metric_name, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) END AS metric,
         uploaded_at, upload_id,
         regexp_replace(value_text, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g') AS v
  FROM statement_lines
  WHERE period_end IS NOT NULL
) t
WHERE metric IN ('sales', 'raw_material_cost', 'change_in_inventory', 'power_fuel', 'other_mfr_exp', 'employee_cost', 'selling_admin', 'other_expenses', 'other_income', 'depreciation', 'interest', 'ebt', 'tax', 'net_profit', 'dividend_amount', 'equity_share_cap', 'total_debt', 'total_assets', 'equity_shares', 'reserves', 'debt', 'fixed_assets', 'debtors', 'inventory', 'cash_operating', 'payables', 'credit_sales', 'other_liabilities')
