"""DuckDB SQL stating what the input audits return, for testing the Spark plans.

The statements read the raw input tables registered as views under their own
names; ``''`` is turned into NULL wherever the settlement reads it as NULL.
"""

from __future__ import annotations

from settlekit.plans.settle_sql import INPUT_VIEWS_SQL

_W = "WITH" + INPUT_VIEWS_SQL

# Releases pointing at no hold rule.
ORPHAN_RELEASES_SQL = _W + """
SELECT id, hold_ref_id, cutoff_date, channel, channel_name, partner_code, amount
FROM rl WHERE hold_ref_id NOT IN (SELECT id FROM h WHERE id IS NOT NULL)
"""

# Stored summaries whose transfer is not ending balance less held money, floored at zero.
STORED_TRANSFER_AUDIT_SQL = _W + """
SELECT partner_code, channel, pay_date, ending_balance, hold_payment_y, payment_bank_transfer,
       CAST(greatest(ending_balance - hold_payment_y, 0) AS DECIMAL(20, 2)) AS expected_transfer
FROM ps
WHERE payment_bank_transfer IS NULL OR payment_bank_transfer <> greatest(ending_balance - hold_payment_y, 0)
"""

# Commission items arriving after their pay date, per pay date and partner.
LATE_COMMISSIONS_SQL = """
WITH items AS (SELECT DISTINCT id, NULLIF(partner_code, '') AS partner_code, pay_date, com_amount, created_date
               FROM commissions)
SELECT pay_date, partner_code, count(*) AS late_items, CAST(sum(com_amount) AS DECIMAL(20, 2)) AS late_amount,
       min(created_date) AS first_late_arrival
FROM items WHERE created_date >= CAST(pay_date + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY pay_date, partner_code
"""

# All commission items by pay date, channel and commission type.
COMMISSION_BY_YEAR_TYPE_SQL = _W + """
SELECT pay_date, channel,
       CASE WHEN frequency = '00' THEN 'SG_COM' WHEN component_year = 1 THEN 'FY_COM'
            WHEN component_year > 1 THEN 'RY_COM' END AS com_type,
       count(*) AS items, CAST(sum(com_amount) AS DECIMAL(20, 2)) AS amount,
       count(*) FILTER (WHERE com_amount < 0) AS clawbacks
FROM cm GROUP BY ALL
"""

# What each partner-level income-type hold released over the history.
HOLD_RELEASE_TOTALS_SQL = _W + """
SELECT h.id AS hold_id, h.partner_code, h.value_type, h.hold_value, count(*) AS releases,
       CAST(sum(r.amount) AS DECIMAL(20, 2)) AS released_amount, min(r.cutoff_date) AS first_release,
       max(r.cutoff_date) AS last_release
FROM h JOIN rl r ON r.hold_ref_id = h.id
WHERE h.holding_type = '02' AND h.agent_code IS NULL
GROUP BY h.id, h.partner_code, h.value_type, h.hold_value
"""

# Commission items delivered more than once.
DUPLICATE_COMMISSION_COPIES_SQL = """
SELECT id, count(*) AS copies, any_value(NULLIF(partner_code, '')) AS partner_code, any_value(pay_date) AS pay_date,
       any_value(com_amount) AS com_amount, any_value(created_date) AS created_date
FROM commissions GROUP BY id HAVING count(*) > 1
"""

# Partner schemes due per calendar cutoff and scheme type.
SCHEMES_DUE_SQL = _W + """
SELECT cal.cutoff_date, s.bonus_type, count(DISTINCT s.code) AS schemes_due,
       count(DISTINCT s.partner_code) AS partners, count(*) AS calendar_rows
FROM cal JOIN s ON cal.cnb_code = s.code WHERE s.cnb_type = 2
GROUP BY cal.cutoff_date, s.bonus_type
"""

# Calendar rows naming another partner than their scheme's.
SCOPE_MISMATCH_AUDIT_SQL = _W + """
SELECT cal.cnb_code, cal.cutoff_date, cal.channel, cal.partner_code AS calendar_partner, s.partner_code AS scheme_partner
FROM cal JOIN s ON cal.cnb_code = s.code
WHERE cal.partner_code IS NULL OR s.partner_code IS NULL OR cal.partner_code <> s.partner_code
"""

# Agents' manual entries at the standard cutoff.
AGENT_ADJUSTMENT_AUDIT_SQL = _W + """
SELECT id, partner_code, agent_code, channel, type_code, amount
FROM adj WHERE cutoff_date = DATE '2024-06-30' AND agent_code IS NOT NULL
"""

# Partner codes registered more than once.
PARTNER_KEY_VIOLATIONS_SQL = """
SELECT code, count(*) AS copies, count(DISTINCT NULLIF(name, '')) AS names
FROM partners WHERE code <> '' GROUP BY code HAVING count(*) > 1
"""

# Scheme results whose value is not a decimal number.
QUARANTINE_BONUS_RESULTS_SQL = """
WITH br AS (SELECT NULLIF(result_code, '') AS result_code, NULLIF(channel, '') AS channel,
                   NULLIF(partner_code, '') AS partner_code, cutoff_date, calculate_date,
                   NULLIF(result_value, '') AS result_value, NULLIF(result_type, '') AS result_type, created_date
            FROM bonus_results)
SELECT *, 'not a number' AS reason FROM br
WHERE result_value IS NOT NULL
  AND NOT regexp_full_match(result_value, ' *[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)? *')
"""

# Each partner's latest settlement cutoff before the standard cutoff.
PREVIOUS_CUTOFF_SQL = _W + """
SELECT partner_code, max(cutoff_date) AS prev_cutoff_date FROM cc
WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date < DATE '2024-06-30' GROUP BY partner_code
"""

# Openings of a January cutoff: year-to-date values are cleared.
OPENING_BALANCES_SQL = _W + """
, prev AS (SELECT partner_code, max(cutoff_date) AS d FROM cc
           WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date < DATE '2025-01-31' GROUP BY partner_code)
SELECT ps.partner_code, ps.channel, ps.pay_date, ps.ending_balance, ps.payment_bank_transfer, ps.hold_payment_y,
       CAST(0 AS DECIMAL(20, 2)) AS taxable_income_y, CAST(0 AS DECIMAL(20, 2)) AS tax_y
FROM ps JOIN prev ON ps.partner_code = prev.partner_code AND ps.pay_date = prev.d
"""

# Partner-level holds in force at the standard cutoff.
ACTIVE_HOLDS_SQL = _W + """
SELECT id, channel, channel_name, partner_code, holding_type, type_code, value_type, hold_value,
       start_date, end_date, release_date
FROM h
WHERE agent_code IS NULL AND start_date <= DATE '2024-06-30'
  AND ((release_date IS NULL AND DATE '2024-06-30' <= coalesce(end_date, DATE '9999-01-01'))
       OR DATE '2024-06-30' < release_date)
"""

# Manual deductions entered with a positive amount.
POSITIVE_DEDUCTION_AUDIT_SQL = _W + """
SELECT a.id, a.cutoff_date, a.partner_code, a.type_code, coalesce(a.type_group, g.type_group) AS effective_group, a.amount
FROM adj a LEFT JOIN g ON g.type = a.type_code AND g.channel = a.channel
WHERE upper(coalesce(a.type_group, g.type_group)) = 'OTHER_DEDUCTION' AND a.amount > 0
"""

# Partner cutoffs where the January and calendar-year reset rules disagree.
YTD_RESET_AUDIT_SQL = _W + """
, d AS (SELECT DISTINCT partner_code, cutoff_date FROM cc WHERE cutoff_type = 'CNB_CUTOFF'),
x AS (SELECT partner_code, cutoff_date,
             lag(cutoff_date) OVER (PARTITION BY partner_code ORDER BY cutoff_date) AS prev_cutoff_date FROM d)
SELECT partner_code, cutoff_date, prev_cutoff_date, month(cutoff_date) = 1 AS month_rule,
       year(prev_cutoff_date) <> year(cutoff_date) AS year_rule
FROM x WHERE prev_cutoff_date IS NOT NULL AND (month(cutoff_date) = 1) <> (year(prev_cutoff_date) <> year(cutoff_date))
"""

# Month-end settlement cutoffs missing between a partner's first and last.
CUTOFF_CALENDAR_GAPS_SQL = _W + """
, m AS (SELECT DISTINCT partner_code, cutoff_date FROM cc
        WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date = last_day(cutoff_date)),
span AS (SELECT partner_code, min(cutoff_date) AS f, max(cutoff_date) AS l FROM m GROUP BY partner_code),
expected AS (SELECT partner_code, CAST(last_day(gs) AS DATE) AS missing_cutoff
             FROM span, generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH) t(gs))
SELECT e.partner_code, e.missing_cutoff FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.partner_code IS NOT DISTINCT FROM e.partner_code AND m.cutoff_date = e.missing_cutoff)
"""

# Arrival lag in days per source table.
ARRIVAL_LAG_PROFILE_SQL = _W + """
, c AS (SELECT DISTINCT id, pay_date, created_date FROM commissions)
SELECT source, lag_days, count(*) AS row_count FROM (
  SELECT 'commissions' AS source, CAST(CAST(created_date AS DATE) - pay_date AS INTEGER) AS lag_days FROM c
  UNION ALL SELECT 'adjustments', CAST(CAST(created_date AS DATE) - cutoff_date AS INTEGER) FROM adjustments
  UNION ALL SELECT 'bonus_results', CAST(CAST(created_date AS DATE) - calculate_date AS INTEGER) FROM bonus_results
) GROUP BY source, lag_days
"""

# Partner schemes due at the standard cutoff whose type maps to commission on the calendar's channel.
COMMISSION_ELIGIBILITY_SQL = _W + """
SELECT s.partner_code, s.channel_name, s.code AS scheme_code, cal.partner_code AS calendar_partner,
       cal.channel AS calendar_channel
FROM s JOIN cal ON cal.cnb_code = s.code JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
WHERE cal.cutoff_date = DATE '2024-06-30' AND s.cnb_type = 2 AND g.type_group = 'COMMISSION'
"""

# Releases at the standard cutoff against partner-level income-type holds.
RELEASE_LINES_SQL = _W + """
SELECT r.id AS ref_id, DATE '2024-06-30' AS cutoff_date, DATE '2024-06-30' AS calculate_date,
       DATE '2024-06-30' AS pay_date, r.channel, r.channel_name, r.partner_code, h.type_code, r.amount,
       'RELEASE_COMP' AS data_type
FROM rl r JOIN h ON r.hold_ref_id = h.id
WHERE r.cutoff_date = DATE '2024-06-30' AND h.holding_type = '02' AND h.agent_code IS NULL
"""

# Manual entries of the standard cutoff as ledger lines.
ADHOC_LINES_SQL = _W + """
SELECT a.id AS ref_id, a.cutoff_date, a.cutoff_date AS calculate_date, a.cutoff_date AS pay_date, a.channel,
       a.channel_name, a.partner_code, p.name AS partner_name, a.type_code, a.type_group, a.amount,
       'ADHOC' AS data_type, a.l1, a.l2, a.l3, a.l4, a.l5, a.l6, a.l7, a.l8, a.l9, a.l10, a.rfa_no, a.memo_no,
       a.memo_name, a.scheme_no, a.epayment_no, a.note
FROM adj a LEFT JOIN p ON p.code = a.partner_code
WHERE a.cutoff_date = DATE '2024-06-30'
"""

# Commission items of the standard cutoff of partners without an eligible scheme.
INELIGIBLE_COMMISSIONS_SQL = _W + """
, elig AS (SELECT DISTINCT s.partner_code FROM s JOIN cal ON cal.cnb_code = s.code
           JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
           WHERE cal.cutoff_date = DATE '2024-06-30' AND s.cnb_type = 2 AND g.type_group = 'COMMISSION')
SELECT cm.partner_code, count(*) AS items, CAST(sum(com_amount) AS DECIMAL(20, 2)) AS amount
FROM cm WHERE pay_date = DATE '2024-06-30'
  AND NOT EXISTS (SELECT 1 FROM elig WHERE elig.partner_code = cm.partner_code)
GROUP BY cm.partner_code
"""

# Partners whose previous summary has several rows at the standard cutoff.
OPENING_FANOUT_AUDIT_SQL = _W + """
, prev AS (SELECT partner_code, max(cutoff_date) AS d FROM cc
           WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date < DATE '2024-06-30' GROUP BY partner_code)
SELECT ps.partner_code, any_value(prev.d) AS prev_cutoff_date, count(*) AS opening_rows,
       count(DISTINCT ps.channel) AS channels, CAST(sum(ps.ending_balance) AS DECIMAL(20, 2)) AS total_ending_balance,
       max(ps.ending_balance) AS max_ending_balance
FROM ps JOIN prev ON ps.partner_code = prev.partner_code AND ps.pay_date = prev.d
GROUP BY ps.partner_code HAVING count(*) >= 2
"""

# Why scheme results of the standard cutoff give no bonus line.
UNMATCHED_BONUS_RESULTS_SQL = """
WITH br AS (SELECT NULLIF(result_code, '') AS result_code, NULLIF(channel, '') AS channel,
                   NULLIF(partner_code, '') AS partner_code, cutoff_date, calculate_date,
                   NULLIF(result_value, '') AS result_value, NULLIF(result_type, '') AS result_type
            FROM bonus_results),
s AS (SELECT NULLIF(code, '') AS code, NULLIF(channel, '') AS channel, NULLIF(partner_code, '') AS partner_code,
             cnb_type FROM schemes),
x AS (
  SELECT br.*, CASE
      WHEN s.code IS NULL THEN 'unknown scheme'
      WHEN s.cnb_type IS DISTINCT FROM 2 THEN 'not a partner scheme'
      WHEN NOT coalesce(s.channel = br.channel AND s.partner_code = br.partner_code, false)
        THEN 'channel or partner differs'
      WHEN br.result_value IS NOT NULL
        AND NOT regexp_full_match(br.result_value, ' *[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)? *')
        THEN 'not a number' END AS reason
  FROM br LEFT JOIN s ON s.code = br.result_code
  WHERE br.calculate_date = DATE '2024-06-30')
SELECT result_code, channel, partner_code, cutoff_date, result_value, result_type, reason FROM x WHERE reason IS NOT NULL
"""

# Per settlement request, the adjustments at its cutoff inside its partner scope.
REQUEST_SCOPE_TOTALS_SQL = """
WITH req AS (SELECT request_id, cutoff_date, partner_list FROM run_requests),
codes AS (SELECT DISTINCT request_id, trim(c, ' ') AS code
          FROM req, unnest(string_split(partner_list, ',')) t(c)
          WHERE partner_list IS NOT NULL AND partner_list <> '' AND trim(c, ' ') <> ''),
adj AS (SELECT cutoff_date, NULLIF(partner_code, '') AS partner_code, amount FROM adjustments),
hits AS (
  SELECT r.request_id, a.amount FROM req r JOIN adj a ON a.cutoff_date = r.cutoff_date
  WHERE r.partner_list IS NULL OR r.partner_list = ''
     OR EXISTS (SELECT 1 FROM codes c WHERE c.request_id = r.request_id AND c.code = a.partner_code))
SELECT r.request_id, r.cutoff_date, count(h.request_id) AS rows_in_scope,
       CAST(coalesce(sum(h.amount), 0) AS DECIMAL(20, 2)) AS amount_in_scope
FROM req r LEFT JOIN hits h ON h.request_id = r.request_id
GROUP BY r.request_id, r.cutoff_date
"""

# One row per request and selected partner code.
PARTNER_SCOPE_SQL = """
SELECT request_id, cutoff_date, NULL::VARCHAR AS partner_code, true AS select_all
FROM run_requests WHERE partner_list IS NULL OR partner_list = ''
UNION ALL
SELECT DISTINCT request_id, cutoff_date, trim(c, ' ') AS partner_code, false AS select_all
FROM run_requests, unnest(string_split(partner_list, ',')) t(c)
WHERE partner_list IS NOT NULL AND partner_list <> '' AND trim(c, ' ') <> ''
"""

# Month-end cutoffs of 2023-2025 at which each partner-level hold is in force.
HOLD_ACTIVE_PERIODS_SQL = _W + """
, months AS (SELECT CAST(last_day(gs) AS DATE) AS d
             FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(gs)),
act AS (SELECT h.id, h.partner_code, h.holding_type, m.d FROM h, months m
        WHERE h.agent_code IS NULL AND h.start_date <= m.d
          AND ((h.release_date IS NULL AND m.d <= coalesce(h.end_date, DATE '9999-01-01')) OR m.d < h.release_date))
SELECT id AS hold_id, partner_code, holding_type, min(d) AS first_active, max(d) AS last_active,
       count(*) AS active_cutoffs
FROM act GROUP BY id, partner_code, holding_type
"""

# Rows read, quarantined, dropped and loaded per input.
LOAD_INPUTS_SQL = """
SELECT 'partners' AS table_name, count(*) AS rows_read, 0::BIGINT AS quarantined, 0::BIGINT AS dropped_copies, count(*) AS rows_loaded FROM partners
UNION ALL SELECT 'gl_mapping', count(*), 0, 0, count(*) FROM gl_mapping
UNION ALL SELECT 'schemes', count(*), 0, 0, count(*) FROM schemes
UNION ALL SELECT 'scheme_calendar', count(*), 0, 0, count(*) FROM scheme_calendar
UNION ALL SELECT 'cutoff_calendar', count(*), 0, 0, count(*) FROM cutoff_calendar
UNION ALL SELECT 'bonus_results', count(*),
  count(*) FILTER (WHERE NULLIF(result_value, '') IS NOT NULL
    AND NOT regexp_full_match(result_value, ' *[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)? *')), 0,
  count(*) - count(*) FILTER (WHERE NULLIF(result_value, '') IS NOT NULL
    AND NOT regexp_full_match(result_value, ' *[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)? *'))
  FROM bonus_results
UNION ALL SELECT 'commissions', count(*), 0, count(*) - count(DISTINCT id), count(DISTINCT id) FROM commissions
UNION ALL SELECT 'adjustments', count(*), 0, 0, count(*) FROM adjustments
UNION ALL SELECT 'holds', count(*), 0, 0, count(*) FROM holds
UNION ALL SELECT 'releases', count(*), 0, 0, count(*) FROM releases
UNION ALL SELECT 'prior_summaries', count(*), 0, 0, count(*) FROM prior_summaries
"""

# Taxable income per pay date, partner and channel once all facts have arrived.
LIVE_INCOME_SQL = _W + r"""
, elig AS (SELECT DISTINCT s.partner_code, cal.cutoff_date FROM s JOIN cal ON cal.cnb_code = s.code
           JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
           WHERE s.cnb_type = 2 AND g.type_group = 'COMMISSION'),
lines AS (
  SELECT br.calculate_date AS pay_date, br.partner_code, br.channel, s.bonus_type AS type_code, NULL AS type_group,
         round(CAST(trim(br.result_value) AS DECIMAL(18, 2)), 0) AS amount
  FROM br JOIN s ON s.code = br.result_code AND s.channel = br.channel AND s.partner_code = br.partner_code
  WHERE s.cnb_type = 2 AND (br.result_value IS NULL
        OR regexp_full_match(br.result_value, ' *[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)? *'))
  UNION ALL
  SELECT pay_date, cm.partner_code, channel,
         CASE WHEN frequency = '00' THEN 'SG_COM' WHEN component_year = 1 THEN 'FY_COM' WHEN component_year > 1 THEN 'RY_COM' END,
         NULL, com_amount
  FROM cm JOIN elig ON elig.partner_code = cm.partner_code AND elig.cutoff_date = cm.pay_date
  UNION ALL
  SELECT cutoff_date, partner_code, channel, type_code, type_group, amount FROM adj WHERE agent_code IS NULL
)
SELECT pay_date, partner_code, lines.channel, CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS income
FROM lines JOIN g ON g.type = lines.type_code AND g.channel = lines.channel
WHERE g.tax_nontax = 'Taxable' AND upper(coalesce(lines.type_group, g.type_group))
      IN ('BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION')
GROUP BY ALL
"""
