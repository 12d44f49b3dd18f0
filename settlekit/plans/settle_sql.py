"""DuckDB SQL stating what one settlement run stores, for testing the Spark plans.

The statements read the raw input tables registered as views under their own
names and describe the standard run: cutoff 2024-06-30, all partners, user
'settle', run time 2024-07-01 00:00:00, as written.  They expand every join
literally (no pre-aggregation), so they check the Spark plans' shortcuts.
"""

from __future__ import annotations

# Typed, '' -> NULL views of the inputs used by a settlement run.
INPUT_VIEWS_SQL = r"""
p AS (SELECT NULLIF(code, '') AS code, min(NULLIF(name, '')) AS name FROM partners GROUP BY 1),
g AS (SELECT NULLIF(type, '') AS type, NULLIF(channel, '') AS channel, NULLIF(type_name, '') AS type_name,
             NULLIF(type_group, '') AS type_group, NULLIF(type_group_name, '') AS type_group_name,
             NULLIF(tax_nontax, '') AS tax_nontax, tax_rate, NULLIF(kpi_type, '') AS kpi_type
      FROM gl_mapping),
s AS (SELECT NULLIF(code, '') AS code, NULLIF(channel, '') AS channel, NULLIF(channel_name, '') AS channel_name,
             NULLIF(partner_code, '') AS partner_code, NULLIF(bonus_type, '') AS bonus_type, cnb_type
      FROM schemes),
cal AS (SELECT NULLIF(cnb_code, '') AS cnb_code, NULLIF(partner_code, '') AS partner_code,
               NULLIF(channel, '') AS channel, cutoff_date FROM scheme_calendar),
br AS (SELECT NULLIF(result_code, '') AS result_code, NULLIF(channel, '') AS channel,
              NULLIF(partner_code, '') AS partner_code, cutoff_date, calculate_date,
              NULLIF(result_value, '') AS result_value FROM bonus_results),
cm AS (SELECT DISTINCT id, NULLIF(partner_code, '') AS partner_code, NULLIF(channel, '') AS channel,
              cutoff_date, pay_date, NULLIF(frequency, '') AS frequency, component_year, com_amount
       FROM commissions),
adj AS (SELECT id, cutoff_date, NULLIF(channel, '') AS channel, NULLIF(channel_name, '') AS channel_name,
               NULLIF(partner_code, '') AS partner_code, NULLIF(agent_code, '') AS agent_code,
               NULLIF(type_code, '') AS type_code, NULLIF(type_group, '') AS type_group, amount,
               NULLIF(l1, '') AS l1, NULLIF(l2, '') AS l2, NULLIF(l3, '') AS l3, NULLIF(l4, '') AS l4,
               NULLIF(l5, '') AS l5, NULLIF(l6, '') AS l6, NULLIF(l7, '') AS l7, NULLIF(l8, '') AS l8,
               NULLIF(l9, '') AS l9, NULLIF(l10, '') AS l10, NULLIF(rfa_no, '') AS rfa_no,
               NULLIF(memo_no, '') AS memo_no, NULLIF(memo_name, '') AS memo_name,
               NULLIF(scheme_no, '') AS scheme_no, NULLIF(epayment_no, '') AS epayment_no,
               NULLIF(note, '') AS note
        FROM adjustments),
h AS (SELECT id, NULLIF(channel, '') AS channel, NULLIF(channel_name, '') AS channel_name,
             NULLIF(partner_code, '') AS partner_code, NULLIF(agent_code, '') AS agent_code,
             NULLIF(holding_type, '') AS holding_type, NULLIF(type_code, '') AS type_code,
             NULLIF(value_type, '') AS value_type, hold_value, start_date, end_date, release_date
      FROM holds),
rl AS (SELECT id, hold_ref_id, cutoff_date, NULLIF(channel, '') AS channel, NULLIF(channel_name, '') AS channel_name,
              NULLIF(partner_code, '') AS partner_code, amount FROM releases),
cc AS (SELECT NULLIF(partner_code, '') AS partner_code, cutoff_date, NULLIF(cutoff_type, '') AS cutoff_type
       FROM cutoff_calendar),
ps AS (SELECT NULLIF(partner_code, '') AS partner_code, NULLIF(channel, '') AS channel, NULLIF(channel_name, '') AS channel_name,
              pay_date, ending_balance, payment_bank_transfer, hold_payment_y, taxable_income_y, tax_y
       FROM prior_summaries)
"""

# The five line sets of the standard run, stacked before enrichment.
RAW_LINES_SQL = r"""
bonus AS (
  SELECT 'SYSTEM' AS data_type, CAST(NULL AS BIGINT) AS ref_id, br.cutoff_date,
         DATE '2024-06-30' AS calculate_date, br.channel, s.channel_name, br.partner_code,
         CAST(NULL AS VARCHAR) AS partner_name, s.bonus_type AS type_code, CAST(NULL AS VARCHAR) AS type_group,
         s.code AS bonus_code, CAST(round(CAST(trim(br.result_value) AS DECIMAL(18, 2)), 0) AS DECIMAL(20, 2)) AS amount
  FROM br JOIN s ON s.code = br.result_code AND s.channel = br.channel AND s.partner_code = br.partner_code
  WHERE s.cnb_type = 2 AND br.calculate_date = DATE '2024-06-30'
    AND (br.result_value IS NULL
         OR regexp_full_match(br.result_value, ' *[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)? *'))
),
elig AS (
  SELECT s.partner_code, s.channel_name
  FROM s JOIN cal ON cal.cnb_code = s.code
         JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
  WHERE cal.cutoff_date = DATE '2024-06-30' AND s.cnb_type = 2 AND g.type_group = 'COMMISSION'
),
classified AS (
  SELECT *, CASE WHEN frequency = '00' THEN 'SG_COM' WHEN component_year = 1 THEN 'FY_COM'
                 WHEN component_year > 1 THEN 'RY_COM' END AS com_type
  FROM cm WHERE pay_date = DATE '2024-06-30'
),
comm AS (
  SELECT 'SYSTEM' AS data_type, CAST(NULL AS BIGINT) AS ref_id, x.cutoff_date, x.cutoff_date AS calculate_date,
         x.channel, e.channel_name, x.partner_code, CAST(NULL AS VARCHAR) AS partner_name, x.com_type AS type_code,
         CAST(NULL AS VARCHAR) AS type_group, CAST(NULL AS VARCHAR) AS bonus_code,
         CAST(SUM(x.com_amount) AS DECIMAL(20, 2)) AS amount
  FROM classified x JOIN elig e ON x.partner_code = e.partner_code
  GROUP BY x.cutoff_date, x.channel, e.channel_name, x.partner_code, x.com_type
),
adhoc AS (
  SELECT 'ADHOC' AS data_type, a.id AS ref_id, DATE '2024-06-30' AS cutoff_date, DATE '2024-06-30' AS calculate_date,
         a.channel, a.channel_name, a.partner_code, p.name AS partner_name, a.type_code, a.type_group,
         CAST(NULL AS VARCHAR) AS bonus_code, a.amount
  FROM adj a LEFT JOIN p ON p.code = a.partner_code
  WHERE a.cutoff_date = DATE '2024-06-30'
),
base AS (
  SELECT partner_code, type_code, SUM(amount) AS total_amount
  FROM (SELECT partner_code, type_code, amount FROM bonus
        UNION ALL SELECT partner_code, type_code, amount FROM comm
        UNION ALL SELECT partner_code, type_code, amount FROM adhoc)
  GROUP BY partner_code, type_code
),
active AS (
  SELECT * FROM h
  WHERE agent_code IS NULL AND start_date <= DATE '2024-06-30'
    AND ((release_date IS NULL AND DATE '2024-06-30' <= coalesce(end_date, DATE '9999-01-01'))
         OR DATE '2024-06-30' < release_date)
),
comp AS (
  SELECT 'HOLD_COMP' AS data_type, h.id AS ref_id, DATE '2024-06-30' AS cutoff_date, DATE '2024-06-30' AS calculate_date,
         h.channel, h.channel_name, h.partner_code, CAST(NULL AS VARCHAR) AS partner_name, h.type_code,
         CAST(NULL AS VARCHAR) AS type_group, CAST(NULL AS VARCHAR) AS bonus_code,
         CAST(-(CASE WHEN h.value_type = '02' THEN h.hold_value
                     WHEN coalesce(b.total_amount, 0) > 0
                       THEN round(CAST(b.total_amount AS DECIMAL(18, 2)) * CAST(h.hold_value AS DECIMAL(18, 2)) * 0.01, 0)
                     ELSE 0 END) AS DECIMAL(20, 2)) AS amount
  FROM active h LEFT JOIN base b ON b.partner_code = h.partner_code AND b.type_code = h.type_code
  WHERE h.holding_type = '02'
),
rel AS (
  SELECT 'RELEASE_COMP' AS data_type, r.id AS ref_id, DATE '2024-06-30' AS cutoff_date, DATE '2024-06-30' AS calculate_date,
         r.channel, r.channel_name, r.partner_code, CAST(NULL AS VARCHAR) AS partner_name, h.type_code,
         CAST(NULL AS VARCHAR) AS type_group, CAST(NULL AS VARCHAR) AS bonus_code, r.amount
  FROM rl r JOIN h ON r.hold_ref_id = h.id
  WHERE r.cutoff_date = DATE '2024-06-30' AND h.holding_type = '02' AND h.agent_code IS NULL
),
raw_lines AS (
  SELECT * FROM bonus UNION ALL SELECT * FROM comm UNION ALL SELECT * FROM adhoc
  UNION ALL SELECT * FROM comp UNION ALL SELECT * FROM rel
)
"""

TAXED_LINES_SQL = r"""
taxed AS (
  SELECT l.data_type, l.ref_id, l.cutoff_date, l.calculate_date, DATE '2024-06-30' AS pay_date, l.channel,
         l.channel_name, l.partner_code, coalesce(l.partner_name, p.name) AS partner_name,
         CAST(NULL AS VARCHAR) AS agent_code, CAST(NULL AS VARCHAR) AS contract_type, l.type_code,
         g.type_name AS type_name, g.type_name AS type_desc, coalesce(l.type_group, g.type_group) AS type_group,
         g.type_group_name, g.kpi_type, l.bonus_code, g.tax_nontax, l.amount,
         CAST(g.tax_rate * 0.01 AS DECIMAL(12, 6)) AS tax_rate,
         CAST(round(CASE WHEN g.tax_nontax = 'Taxable' THEN CAST(g.tax_rate * 0.01 AS DECIMAL(12, 6)) ELSE 0 END
                    * l.amount, 0) AS DECIMAL(20, 2)) AS tax_amount,
         CAST(NULL AS DECIMAL(12, 6)) AS percentage,
         r.l1, r.l2, r.l3, r.l4, r.l5, r.l6, r.l7, r.l8, r.l9, r.l10, r.rfa_no, r.memo_no, r.memo_name,
         r.scheme_no, r.epayment_no, CAST(NULL AS VARCHAR) AS policy_no, r.note,
         'settle' AS created_by, TIMESTAMP '2024-07-01 00:00:00' AS created_date
  FROM raw_lines l
  LEFT JOIN p ON p.code = l.partner_code
  LEFT JOIN g ON g.type = l.type_code AND g.channel = l.channel
  LEFT JOIN adj r ON l.data_type = 'ADHOC' AND r.id = l.ref_id
)
"""

# Every ledger line the standard run stores.
SETTLE_PERIOD_LEDGER_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + "," + TAXED_LINES_SQL
    + "SELECT * FROM taxed"
)


def _over_settlement(select: str, summary: bool = False) -> str:
    """A statement over the standard run's taxed lines (and summary rows as ``summary``)."""
    if summary:
        body = SETTLE_PERIOD_SUMMARY_SQL.replace("\nSELECT pay_date, DATE '2024-06-30' AS cutoff_date", ",\nsummary AS (SELECT pay_date, DATE '2024-06-30' AS cutoff_date", 1)
        if select.lstrip().startswith("WITH "):
            return body + "),\n" + select.lstrip()[len("WITH "):]
        return body + ")\n" + select
    return "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + "," + TAXED_LINES_SQL + select

# The summary rows the standard run stores for its pay date.
SETTLE_PERIOD_SUMMARY_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + "," + TAXED_LINES_SQL + r""",
prev AS (
  SELECT partner_code, max(cutoff_date) AS prev_cutoff_date FROM cc
  WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date < DATE '2024-06-30' GROUP BY partner_code
),
opening AS (
  SELECT ps.* FROM ps JOIN prev ON ps.partner_code = prev.partner_code AND ps.pay_date = prev.prev_cutoff_date
),
buckets AS (
  SELECT pay_date, channel, channel_name, partner_code, partner_name,
    CASE WHEN upper(type_group) = 'BONUS' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS bonus,
    CASE WHEN upper(type_group) = 'ALLOWANCE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS allowance,
    CASE WHEN upper(type_group) = 'COMMISSION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS commission,
    CASE WHEN upper(type_group) = 'CONTEST' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS contest,
    CASE WHEN upper(type_group) = 'UPFRONT_FEE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS upfront_fee,
    CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS other_taxable_income,
    CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS other_taxable_deduction,
    CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS other_non_taxable_income,
    CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS other_non_taxable_deduction,
    CASE WHEN upper(type_group) = 'DEBT_CLEARANCE' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS debt_clearance,
    CASE WHEN upper(type_group) = 'WOFF' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS woff,
    CASE WHEN upper(type_group) = 'WON' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS won,
    CASE WHEN upper(type_group) IN ('BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION')
          AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS taxable_income_m
  FROM taxed WHERE type_code IS NOT NULL
),
summed AS (
  SELECT b.pay_date, b.channel, b.channel_name, b.partner_code, b.partner_name,
         coalesce(max(o.ending_balance), 0) AS balance_forward,
         -coalesce(max(o.payment_bank_transfer), 0) AS paid,
         sum(b.bonus) AS bonus, sum(b.allowance) AS allowance, sum(b.commission) AS commission,
         sum(b.contest) AS contest, sum(b.upfront_fee) AS upfront_fee,
         sum(b.other_taxable_income) AS other_taxable_income, sum(b.other_taxable_deduction) AS other_taxable_deduction,
         sum(b.other_non_taxable_income) AS other_non_taxable_income,
         sum(b.other_non_taxable_deduction) AS other_non_taxable_deduction,
         sum(b.debt_clearance) AS debt_clearance, sum(b.woff) AS woff, sum(b.won) AS won,
         coalesce(sum(b.taxable_income_m), 0) AS taxable_income_m,
         coalesce(sum(b.taxable_income_m), 0) + coalesce(max(o.taxable_income_y), 0) AS taxable_income_y,
         coalesce(max(o.hold_payment_y), 0) AS hold_payment_y
  FROM buckets b LEFT JOIN opening o ON o.partner_code = b.partner_code
  GROUP BY b.pay_date, b.channel, b.channel_name, b.partner_code, b.partner_name
),
closed AS (
  SELECT *, taxable_income_m AS income_after_tax,
         taxable_income_m + coalesce(other_non_taxable_deduction, 0) + coalesce(other_non_taxable_income, 0)
           + coalesce(won, 0) + coalesce(woff, 0) AS net_income
  FROM summed
),
ended AS (
  SELECT *, balance_forward + coalesce(debt_clearance, 0) + paid + net_income AS ending_balance FROM closed
)
SELECT pay_date, DATE '2024-06-30' AS cutoff_date, channel, channel_name, partner_code, partner_name,
       CAST(NULL AS VARCHAR) AS agent_code, CAST(NULL AS VARCHAR) AS contract_type,
       CAST(balance_forward AS DECIMAL(20, 2)) AS balance_forward, CAST(paid AS DECIMAL(20, 2)) AS paid,
       CAST(bonus AS DECIMAL(20, 2)) AS bonus, CAST(allowance AS DECIMAL(20, 2)) AS allowance,
       CAST(commission AS DECIMAL(20, 2)) AS commission, CAST(contest AS DECIMAL(20, 2)) AS contest,
       CAST(upfront_fee AS DECIMAL(20, 2)) AS upfront_fee,
       CAST(other_taxable_income AS DECIMAL(20, 2)) AS other_taxable_income,
       CAST(other_taxable_deduction AS DECIMAL(20, 2)) AS other_taxable_deduction,
       CAST(other_non_taxable_income AS DECIMAL(20, 2)) AS other_non_taxable_income,
       CAST(other_non_taxable_deduction AS DECIMAL(20, 2)) AS other_non_taxable_deduction,
       CAST(debt_clearance AS DECIMAL(20, 2)) AS debt_clearance, CAST(woff AS DECIMAL(20, 2)) AS woff,
       CAST(won AS DECIMAL(20, 2)) AS won, CAST(taxable_income_m AS DECIMAL(20, 2)) AS taxable_income_m,
       CAST(taxable_income_y AS DECIMAL(20, 2)) AS taxable_income_y, CAST(0 AS DECIMAL(20, 2)) AS tax_m,
       CAST(0 AS DECIMAL(20, 2)) AS tax_y, CAST(NULL AS DECIMAL(20, 2)) AS tax_hold_return,
       CAST(NULL AS DECIMAL(20, 2)) AS tax_hold_y, CAST(NULL AS DECIMAL(20, 2)) AS cash_advance,
       CAST(NULL AS DECIMAL(20, 2)) AS bank_return, CAST(income_after_tax AS DECIMAL(20, 2)) AS income_after_tax,
       CAST(net_income AS DECIMAL(20, 2)) AS net_income, CAST(ending_balance AS DECIMAL(20, 2)) AS ending_balance,
       CAST(NULL AS DECIMAL(20, 2)) AS hold_payment_m, CAST(hold_payment_y AS DECIMAL(20, 2)) AS hold_payment_y,
       CAST(NULL AS DECIMAL(20, 2)) AS release_payment,
       CAST(greatest(ending_balance - hold_payment_y, 0) AS DECIMAL(20, 2)) AS payment_bank_transfer,
       CAST(CASE WHEN ending_balance < 0 THEN ending_balance ELSE 0 END AS DECIMAL(20, 2)) AS debt_m,
       'settle' AS created_by, TIMESTAMP '2024-07-01 00:00:00' AS created_date
FROM ended
""")


# Bonus lines of the standard cutoff.
BONUS_LINES_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL
    + "SELECT cutoff_date, calculate_date, DATE '2024-06-30' AS pay_date, channel, channel_name, partner_code,"
    " type_code, bonus_code, amount, data_type FROM bonus"
)

# Commission lines of the standard cutoff, every eligibility match paying again.
COMMISSION_LINES_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL
    + "SELECT cutoff_date, calculate_date, DATE '2024-06-30' AS pay_date, channel, channel_name, partner_code,"
    " type_code, amount, data_type FROM comm"
)

# Classified commission items paid at the standard cutoff.
COMMISSION_CLASSIFY_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL
    + "SELECT id, partner_code, channel, cutoff_date, pay_date, frequency, component_year, com_amount, com_type FROM classified"
)

# Component hold lines of the standard cutoff.
COMPONENT_HOLD_LINES_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL
    + "SELECT ref_id, cutoff_date, calculate_date, DATE '2024-06-30' AS pay_date, channel, channel_name, partner_code,"
    " type_code, amount, data_type FROM comp"
)

# Per-line tax of the standard run.
LINE_TAX_SQL = _over_settlement(
    "SELECT data_type, ref_id, partner_code, channel, type_code, cutoff_date, amount, tax_nontax, tax_rate, tax_amount FROM taxed"
)

# Ledger amounts and tax per channel, type group and flag.
TAX_BY_TYPE_GROUP_SQL = _over_settlement(
    "SELECT channel, type_group, tax_nontax, count(*) AS lines, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount,"
    " CAST(sum(tax_amount) AS DECIMAL(20, 2)) AS tax_amount FROM taxed GROUP BY ALL"
)

# Ledger lines whose partner code the register does not know.
MISSING_PARTNER_LOOKUP_SQL = _over_settlement(
    "SELECT partner_code, count(*) AS lines, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount FROM taxed"
    " WHERE partner_code IS NOT NULL AND partner_code NOT IN (SELECT code FROM p WHERE code IS NOT NULL)"
    " GROUP BY partner_code"
)

# Ledger lines without a type or a mapping for their channel.
UNMAPPED_TYPE_LINES_SQL = _over_settlement(
    "SELECT data_type, channel, type_code, count(*) AS lines, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount"
    " FROM taxed t WHERE type_code IS NULL OR NOT EXISTS"
    " (SELECT 1 FROM g WHERE g.type = t.type_code AND g.channel = t.channel) GROUP BY ALL"
)

# Per-channel payout report of the settled standard cutoff.
CHANNEL_PAYOUT_REPORT_SQL = _over_settlement(
    "SELECT channel, count(*) AS summary_rows, count(DISTINCT partner_code) AS partners,"
    " CAST(sum(taxable_income_m) AS DECIMAL(20, 2)) AS taxable_income,"
    " CAST(sum(payment_bank_transfer) AS DECIMAL(20, 2)) AS transfers, CAST(sum(debt_m) AS DECIMAL(20, 2)) AS debt"
    " FROM summary GROUP BY channel",
    summary=True,
)

# Transfers to make for the settled standard cutoff.
BANK_TRANSFER_LIST_SQL = _over_settlement(
    "SELECT pay_date, partner_code, partner_name, channel, channel_name, payment_bank_transfer AS amount"
    " FROM summary WHERE payment_bank_transfer > 0",
    summary=True,
)

# Summary rows of the settled standard cutoff that end in debt.
PARTNERS_IN_DEBT_SQL = _over_settlement(
    "SELECT pay_date, channel, channel_name, partner_code, partner_name, debt_m, balance_forward, net_income,"
    " debt_clearance FROM summary WHERE debt_m < 0",
    summary=True,
)

# The ten partners with the largest total transfer.
TOP_PARTNER_PAYOUTS_SQL = _over_settlement(
    "SELECT CAST(row_number() OVER (ORDER BY total_transfer DESC, partner_code) AS INTEGER) AS payout_rank,"
    " partner_code, total_transfer FROM (SELECT partner_code,"
    " CAST(sum(payment_bank_transfer) AS DECIMAL(20, 2)) AS total_transfer FROM summary"
    " WHERE partner_code IS NOT NULL GROUP BY partner_code HAVING sum(payment_bank_transfer) > 0)"
    " QUALIFY payout_rank <= 10",
    summary=True,
)

# Per partner and income type, the total of bonus, commission and adjustment lines.
HOLD_BASE_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL
    + "SELECT partner_code, type_code, CAST(total_amount AS DECIMAL(20, 2)) AS total_amount FROM base"
)

# The five line sets stacked into the ledger schema before enrichment.
ASSEMBLE_LEDGER_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + r"""
SELECT l.data_type, l.ref_id, l.cutoff_date, l.calculate_date, DATE '2024-06-30' AS pay_date, l.channel,
       l.channel_name, l.partner_code, l.partner_name, NULL::VARCHAR AS agent_code, NULL::VARCHAR AS contract_type,
       l.type_code, NULL::VARCHAR AS type_name, NULL::VARCHAR AS type_desc, l.type_group,
       NULL::VARCHAR AS type_group_name, NULL::VARCHAR AS kpi_type, l.bonus_code, NULL::VARCHAR AS tax_nontax,
       l.amount, NULL::DECIMAL(12, 6) AS tax_rate, NULL::DECIMAL(20, 2) AS tax_amount,
       NULL::DECIMAL(12, 6) AS percentage, r.l1, r.l2, r.l3, r.l4, r.l5, r.l6, r.l7, r.l8, r.l9, r.l10, r.rfa_no,
       r.memo_no, r.memo_name, r.scheme_no, r.epayment_no, NULL::VARCHAR AS policy_no, r.note,
       'settle' AS created_by, TIMESTAMP '2024-07-01 00:00:00' AS created_date
FROM raw_lines l LEFT JOIN adj r ON l.data_type = 'ADHOC' AND r.id = l.ref_id
""")

# Lines completed from the partner register and the type mapping.
ENRICH_LINES_SQL = _over_settlement(
    "SELECT data_type, ref_id, partner_code, channel, type_code, cutoff_date, amount, partner_name, type_name,"
    " type_desc, type_group, type_group_name, tax_nontax, kpi_type, contract_type FROM taxed"
)

# Each typed line's amount in the bucket its group and tax flag select.
BUCKET_LINES_SQL = _over_settlement(r"""
SELECT pay_date, channel, channel_name, partner_code, partner_name, type_code, amount,
  CAST(CASE WHEN upper(type_group) = 'BONUS' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS bonus,
  CAST(CASE WHEN upper(type_group) = 'ALLOWANCE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS allowance,
  CAST(CASE WHEN upper(type_group) = 'COMMISSION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS commission,
  CAST(CASE WHEN upper(type_group) = 'CONTEST' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS contest,
  CAST(CASE WHEN upper(type_group) = 'UPFRONT_FEE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS upfront_fee,
  CAST(CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS other_taxable_income,
  CAST(CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS other_taxable_deduction,
  CAST(CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS other_non_taxable_income,
  CAST(CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS other_non_taxable_deduction,
  CAST(CASE WHEN upper(type_group) = 'DEBT_CLEARANCE' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS debt_clearance,
  CAST(CASE WHEN upper(type_group) = 'WOFF' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS woff,
  CAST(CASE WHEN upper(type_group) = 'WON' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS won,
  CAST(CASE WHEN upper(type_group) = 'ADVANCE' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS advance,
  CAST(CASE WHEN upper(type_group) IN ('BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION')
            AND tax_nontax = 'Taxable' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS taxable_income_m
FROM taxed WHERE type_code IS NOT NULL
""")

_KEY = "pay_date, channel, channel_name, partner_code, partner_name"

# Summary rows before closing balance.
PERIOD_SUMMARY_SQL = _over_settlement(
    f"SELECT {_KEY}, cutoff_date, balance_forward, paid, bonus, allowance, commission, contest, upfront_fee,"
    " other_taxable_income, other_taxable_deduction, other_non_taxable_income, other_non_taxable_deduction,"
    " debt_clearance, woff, won, taxable_income_m, taxable_income_y, tax_m, tax_y, hold_payment_y FROM summary",
    summary=True,
)

# Income after tax, net income and ending balance per summary row.
CLOSING_BALANCE_SQL = _over_settlement(
    f"SELECT {_KEY}, income_after_tax, net_income, ending_balance FROM summary", summary=True
)

# Transfer and debt per summary row.
PAYOUT_AND_DEBT_SQL = _over_settlement(
    f"SELECT {_KEY}, ending_balance, hold_payment_y, payment_bank_transfer, debt_m FROM summary", summary=True
)

# Carried balances of partners without a typed line at the standard cutoff.
DORMANT_PARTNER_BALANCES_SQL = _over_settlement(r"""
SELECT o.partner_code, o.channel, o.pay_date AS prev_cutoff_date, o.ending_balance, o.hold_payment_y, o.taxable_income_y
FROM opening o
WHERE NOT EXISTS (SELECT 1 FROM taxed t WHERE t.type_code IS NOT NULL AND t.partner_code = o.partner_code)
""", summary=True)

# Summary taxable income against the ledger lines it came from.
LEDGER_SUMMARY_RECONCILIATION_SQL = _over_settlement(r"""
, led AS (SELECT pay_date, channel, channel_name, partner_code, partner_name, sum(amount) AS amt FROM taxed
          WHERE type_code IS NOT NULL AND tax_nontax = 'Taxable'
            AND upper(type_group) IN ('BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION')
          GROUP BY ALL),
orows AS (SELECT partner_code, count(*) AS n FROM opening GROUP BY partner_code)
SELECT s.pay_date, s.channel, s.channel_name, s.partner_code, s.partner_name,
       CAST(coalesce(l.amt, 0) AS DECIMAL(20, 2)) AS ledger_taxable_income,
       s.taxable_income_m AS summary_taxable_income, coalesce(o.n, 0) AS opening_rows,
       CAST(s.taxable_income_m - coalesce(l.amt, 0) AS DECIMAL(20, 2)) AS difference
FROM summary s
LEFT JOIN led l ON l.pay_date IS NOT DISTINCT FROM s.pay_date AND l.channel IS NOT DISTINCT FROM s.channel
  AND l.channel_name IS NOT DISTINCT FROM s.channel_name AND l.partner_code IS NOT DISTINCT FROM s.partner_code
  AND l.partner_name IS NOT DISTINCT FROM s.partner_name
LEFT JOIN orows o ON o.partner_code = s.partner_code
""".replace("\n, led AS", "\nWITH led AS"), summary=True)

# Partners paid several times over because several eligibility rows match them.
COMMISSION_FANOUT_AUDIT_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + r"""
, counts AS (SELECT partner_code, count(*) AS n FROM elig GROUP BY partner_code HAVING count(*) > 1),
src AS (SELECT partner_code, sum(com_amount) AS amt FROM classified GROUP BY partner_code),
paid AS (SELECT partner_code, sum(amount) AS amt FROM comm GROUP BY partner_code)
SELECT c.partner_code, c.n AS eligibility_rows, CAST(coalesce(src.amt, 0) AS DECIMAL(20, 2)) AS source_amount,
       CAST(coalesce(paid.amt, 0) AS DECIMAL(20, 2)) AS paid_amount
FROM counts c LEFT JOIN src ON src.partner_code = c.partner_code LEFT JOIN paid ON paid.partner_code = c.partner_code
""")

# Mapping keys with several rows and whether the standard cutoff's lines use them.
MAPPING_KEY_VIOLATIONS_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + RAW_LINES_SQL + r"""
SELECT g.type, g.channel, count(*) AS copies,
       EXISTS (SELECT 1 FROM raw_lines l WHERE l.type_code = g.type AND l.channel = g.channel) AS used_at_cutoff
FROM g WHERE g.type IS NOT NULL AND g.channel IS NOT NULL
GROUP BY g.type, g.channel HAVING count(*) > 1
""")

# The corrected reading: one eligibility row per partner (least channel name)
# and no agents' entries.
_CORRECTED_LINES_SQL = RAW_LINES_SQL.replace(
    """elig AS (
  SELECT s.partner_code, s.channel_name
  FROM s JOIN cal ON cal.cnb_code = s.code
         JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
  WHERE cal.cutoff_date = DATE '2024-06-30' AND s.cnb_type = 2 AND g.type_group = 'COMMISSION'
),""",
    """elig AS (
  SELECT s.partner_code, min(s.channel_name) AS channel_name
  FROM s JOIN cal ON cal.cnb_code = s.code
         JOIN g ON g.type = s.bonus_type AND g.channel = cal.channel
  WHERE cal.cutoff_date = DATE '2024-06-30' AND s.cnb_type = 2 AND g.type_group = 'COMMISSION'
  GROUP BY s.partner_code
),""",
).replace(
    "  WHERE a.cutoff_date = DATE '2024-06-30'\n),",
    "  WHERE a.cutoff_date = DATE '2024-06-30' AND a.agent_code IS NULL\n),",
)

_CORRECTED_SUMMARY_CTES = r"""
prev AS (
  SELECT partner_code, max(cutoff_date) AS prev_cutoff_date FROM cc
  WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date < DATE '2024-06-30' GROUP BY partner_code
),
osum AS (
  SELECT ps.partner_code, ps.channel, max(ps.channel_name) AS channel_name,
         (SELECT max(name) FROM p WHERE code = ps.partner_code) AS partner_name,
         sum(ps.ending_balance) AS eb, sum(ps.payment_bank_transfer) AS tr,
         sum(ps.hold_payment_y) AS hy,
         sum(CASE WHEN year(ps.pay_date) <> 2024 THEN 0 ELSE ps.taxable_income_y END) AS ytd
  FROM ps JOIN prev ON ps.partner_code = prev.partner_code AND ps.pay_date = prev.prev_cutoff_date
  GROUP BY ps.partner_code, ps.channel
),
lsum AS (
  SELECT partner_code, channel, max(channel_name) AS channel_name, max(partner_name) AS partner_name,
    sum(CASE WHEN upper(type_group) = 'BONUS' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS bonus,
    sum(CASE WHEN upper(type_group) = 'ALLOWANCE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS allowance,
    sum(CASE WHEN upper(type_group) = 'COMMISSION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS commission,
    sum(CASE WHEN upper(type_group) = 'CONTEST' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS contest,
    sum(CASE WHEN upper(type_group) = 'UPFRONT_FEE' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS upfront_fee,
    sum(CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS other_taxable_income,
    sum(CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'Taxable' THEN amount ELSE 0 END) AS other_taxable_deduction,
    sum(CASE WHEN upper(type_group) = 'OTHER_INCOME' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END) AS other_non_taxable_income,
    sum(CASE WHEN upper(type_group) = 'OTHER_DEDUCTION' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END) AS other_non_taxable_deduction,
    sum(CASE WHEN upper(type_group) = 'DEBT_CLEARANCE' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END) AS debt_clearance,
    sum(CASE WHEN upper(type_group) = 'WOFF' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END) AS woff,
    sum(CASE WHEN upper(type_group) = 'WON' AND tax_nontax = 'NonTaxable' THEN amount ELSE 0 END) AS won,
    coalesce(sum(CASE WHEN upper(type_group) IN ('BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION')
                      AND tax_nontax = 'Taxable' THEN amount ELSE 0 END), 0) AS tim
  FROM taxed WHERE type_code IS NOT NULL GROUP BY partner_code, channel
),
rows0 AS (
  SELECT coalesce(l.partner_code, o.partner_code) AS partner_code, coalesce(l.channel, o.channel) AS channel,
         CASE WHEN l.tim IS NULL THEN o.channel_name ELSE l.channel_name END AS channel_name,
         CASE WHEN l.tim IS NULL THEN o.partner_name ELSE l.partner_name END AS partner_name,
         coalesce(o.eb, 0) AS balance_forward, -coalesce(o.tr, 0) AS paid, coalesce(o.hy, 0) AS hold_y0,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.bonus ELSE 0 END AS bonus,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.allowance ELSE 0 END AS allowance,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.commission ELSE 0 END AS commission,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.contest ELSE 0 END AS contest,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.upfront_fee ELSE 0 END AS upfront_fee,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.other_taxable_income ELSE 0 END AS other_taxable_income,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.other_taxable_deduction ELSE 0 END AS other_taxable_deduction,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.other_non_taxable_income ELSE 0 END AS other_non_taxable_income,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.other_non_taxable_deduction ELSE 0 END AS other_non_taxable_deduction,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.debt_clearance ELSE 0 END AS debt_clearance,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.woff ELSE 0 END AS woff,
         CASE WHEN o.partner_code IS NULL OR l.tim IS NOT NULL THEN l.won ELSE 0 END AS won,
         coalesce(l.tim, 0) AS taxable_income_m, coalesce(l.tim, 0) + coalesce(o.ytd, 0) AS taxable_income_y
  FROM lsum l FULL OUTER JOIN osum o ON l.partner_code = o.partner_code AND l.channel = o.channel
),
closed AS (
  SELECT *, taxable_income_m AS income_after_tax,
         taxable_income_m + coalesce(other_non_taxable_deduction, 0) + coalesce(other_non_taxable_income, 0)
           + coalesce(won, 0) + coalesce(woff, 0) AS net_income
  FROM rows0
),
closed2 AS (SELECT *, balance_forward + coalesce(debt_clearance, 0) + paid + net_income AS ending_balance FROM closed),
payout_holds AS (
  SELECT 'HOLD_PARTNER' AS data_type, h.id AS ref_id, h.channel, h.channel_name, h.partner_code, c.partner_name,
         CAST(CASE WHEN h.value_type = '02' THEN h.hold_value
                   WHEN c.taxable_income_m > 0
                     THEN round(CAST(h.hold_value AS DECIMAL(18, 2)) * CAST(c.taxable_income_m AS DECIMAL(18, 2)) * 0.01, 0)
                   ELSE 0 END AS DECIMAL(20, 2)) AS amount,
         CAST(CASE WHEN h.value_type = '01' THEN h.hold_value * 0.01 END AS DECIMAL(12, 6)) AS percentage
  FROM active h JOIN closed2 c ON c.partner_code = h.partner_code AND c.channel = h.channel
  WHERE h.holding_type = '01' AND h.partner_code IN (SELECT code FROM p WHERE code IS NOT NULL)
),
payout_releases AS (
  SELECT 'RELEASE_PARTNER' AS data_type, r.id AS ref_id, r.channel, r.channel_name, r.partner_code,
         CAST(NULL AS VARCHAR) AS partner_name, r.amount, CAST(NULL AS DECIMAL(12, 6)) AS percentage
  FROM rl r JOIN h ON r.hold_ref_id = h.id
  WHERE r.cutoff_date = DATE '2024-06-30' AND h.holding_type = '01' AND h.agent_code IS NULL
),
moves AS (
  SELECT partner_code, channel,
         sum(CASE WHEN data_type = 'HOLD_PARTNER' THEN amount ELSE 0 END) AS hm,
         sum(CASE WHEN data_type = 'RELEASE_PARTNER' THEN amount ELSE 0 END) AS rp
  FROM (SELECT * FROM payout_holds UNION ALL SELECT * FROM payout_releases) GROUP BY partner_code, channel
),
final AS (
  SELECT c.*, m.hm AS hold_payment_m, m.rp AS release_payment,
         CASE WHEN m.partner_code IS NULL THEN c.hold_y0 ELSE c.hold_y0 - coalesce(m.rp, 0) + coalesce(m.hm, 0) END AS hold_payment_y
  FROM closed2 c LEFT JOIN moves m ON m.partner_code = c.partner_code AND m.channel = c.channel
)
"""

# The summary rows the standard run stores under the corrected policy.
SETTLE_PERIOD_CORRECTED_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + _CORRECTED_LINES_SQL + "," + TAXED_LINES_SQL + "," + _CORRECTED_SUMMARY_CTES + r"""
SELECT DATE '2024-06-30' AS pay_date, DATE '2024-06-30' AS cutoff_date, channel, channel_name, partner_code, partner_name,
       NULL::VARCHAR AS agent_code, NULL::VARCHAR AS contract_type,
       CAST(balance_forward AS DECIMAL(20, 2)) AS balance_forward, CAST(paid AS DECIMAL(20, 2)) AS paid,
       CAST(bonus AS DECIMAL(20, 2)) AS bonus, CAST(allowance AS DECIMAL(20, 2)) AS allowance,
       CAST(commission AS DECIMAL(20, 2)) AS commission, CAST(contest AS DECIMAL(20, 2)) AS contest,
       CAST(upfront_fee AS DECIMAL(20, 2)) AS upfront_fee,
       CAST(other_taxable_income AS DECIMAL(20, 2)) AS other_taxable_income,
       CAST(other_taxable_deduction AS DECIMAL(20, 2)) AS other_taxable_deduction,
       CAST(other_non_taxable_income AS DECIMAL(20, 2)) AS other_non_taxable_income,
       CAST(other_non_taxable_deduction AS DECIMAL(20, 2)) AS other_non_taxable_deduction,
       CAST(debt_clearance AS DECIMAL(20, 2)) AS debt_clearance, CAST(woff AS DECIMAL(20, 2)) AS woff,
       CAST(won AS DECIMAL(20, 2)) AS won, CAST(taxable_income_m AS DECIMAL(20, 2)) AS taxable_income_m,
       CAST(taxable_income_y AS DECIMAL(20, 2)) AS taxable_income_y, CAST(0 AS DECIMAL(20, 2)) AS tax_m,
       CAST(0 AS DECIMAL(20, 2)) AS tax_y, NULL::DECIMAL(20, 2) AS tax_hold_return, NULL::DECIMAL(20, 2) AS tax_hold_y,
       NULL::DECIMAL(20, 2) AS cash_advance, NULL::DECIMAL(20, 2) AS bank_return,
       CAST(income_after_tax AS DECIMAL(20, 2)) AS income_after_tax, CAST(net_income AS DECIMAL(20, 2)) AS net_income,
       CAST(ending_balance AS DECIMAL(20, 2)) AS ending_balance, CAST(hold_payment_m AS DECIMAL(20, 2)) AS hold_payment_m,
       CAST(hold_payment_y AS DECIMAL(20, 2)) AS hold_payment_y, CAST(release_payment AS DECIMAL(20, 2)) AS release_payment,
       CAST(greatest(ending_balance - hold_payment_y, 0) AS DECIMAL(20, 2)) AS payment_bank_transfer,
       CAST(CASE WHEN ending_balance < 0 THEN ending_balance ELSE 0 END AS DECIMAL(20, 2)) AS debt_m,
       'settle' AS created_by, TIMESTAMP '2024-07-01 00:00:00' AS created_date
FROM final
""")

# The ledger lines the standard run stores under the corrected policy.
SETTLE_PERIOD_CORRECTED_LEDGER_SQL = (
    "WITH" + INPUT_VIEWS_SQL + "," + _CORRECTED_LINES_SQL + "," + TAXED_LINES_SQL + "," + _CORRECTED_SUMMARY_CTES + r"""
SELECT * FROM taxed
UNION ALL
SELECT data_type, ref_id, DATE '2024-06-30', DATE '2024-06-30', DATE '2024-06-30', channel, channel_name, partner_code,
       partner_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, amount, NULL, NULL, percentage,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       'settle', TIMESTAMP '2024-07-01 00:00:00'
FROM (SELECT * FROM payout_holds UNION ALL SELECT * FROM payout_releases)
""")
