-- Lines that cannot enter the panel, with the first reason that applies.
SELECT upload_id, company_id, metric_name, period_end, value_text, reason
FROM (
  SELECT *,
         CASE
           WHEN coalesce(m NOT IN ('sales', 'raw_material_cost', 'change_in_inventory', 'power_fuel', 'other_mfr_exp', 'employee_cost', 'selling_admin', 'other_expenses', 'other_income', 'depreciation', 'interest', 'ebt', 'tax', 'net_profit', 'dividend_amount', 'equity_share_cap', 'total_debt', 'total_assets', 'equity_shares', 'reserves', 'debt', 'fixed_assets', 'debtors', 'inventory', 'cash_operating', 'payables', 'credit_sales', 'other_liabilities'), true) THEN 'unknown_metric'
           WHEN period_end IS NULL THEN 'no_period'
           WHEN value_text IS NOT NULL AND v <> '' AND NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'unparsed_value'
         END AS reason
  FROM (
    SELECT *,
           CASE WHEN lower(regexp_replace(metric_name, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) = 'pbt' THEN 'ebt'
                ELSE lower(regexp_replace(metric_name, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) END AS m,
           regexp_replace(value_text, '^[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g') AS v
    FROM statement_lines
  ) n
) r
WHERE reason IS NOT NULL
