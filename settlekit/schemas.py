"""Declared schemas of the inputs and outputs.

Money is ``decimal(20,2)``; percentages as entered are ``decimal(9,4)``; rates
stored as fractions are ``decimal(12,6)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
PERCENT = T.DecimalType(9, 4)
FRACTION = T.DecimalType(12, 6)

S, D, L, I, TS = T.StringType(), T.DateType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_L_COLS = [(f"l{i}", S) for i in range(1, 11)]

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "partners": _struct(("code", S), ("name", S), ("status", S)),
    "gl_mapping": _struct(
        ("type", S), ("channel", S), ("type_name", S), ("type_group", S),
        ("type_group_name", S), ("tax_nontax", S), ("tax_rate", PERCENT),
        ("kpi_type", S), ("contract_type", S),
    ),
    "schemes": _struct(
        ("code", S), ("channel", S), ("channel_name", S), ("partner_code", S),
        ("bonus_type", S), ("cnb_type", I), ("scheme_name", S),
    ),
    "scheme_calendar": _struct(
        ("cnb_code", S), ("partner_code", S), ("channel", S), ("cutoff_date", D),
        ("result_type", S),
    ),
    "cutoff_calendar": _struct(("partner_code", S), ("cutoff_date", D), ("cutoff_type", S)),
    "bonus_results": _struct(
        ("result_code", S), ("channel", S), ("partner_code", S), ("cutoff_date", D),
        ("calculate_date", D), ("result_value", S), ("result_type", S), ("created_date", TS),
    ),
    "commissions": _struct(
        ("id", L), ("policy_no", S), ("agent_code", S), ("partner_code", S), ("channel", S),
        ("cutoff_date", D), ("pay_date", D), ("frequency", S), ("component_year", I),
        ("com_amount", MONEY), ("created_date", TS),
    ),
    "adjustments": _struct(
        ("id", L), ("cutoff_date", D), ("channel", S), ("channel_name", S),
        ("partner_code", S), ("agent_code", S), ("type_code", S), ("type_group", S),
        ("amount", MONEY), *_L_COLS, ("rfa_no", S), ("memo_no", S), ("memo_name", S),
        ("scheme_no", S), ("epayment_no", S), ("note", S), ("created_date", TS),
    ),
    "holds": _struct(
        ("id", L), ("channel", S), ("channel_name", S), ("partner_code", S),
        ("agent_code", S), ("holding_type", S), ("type_code", S), ("value_type", S),
        ("hold_value", MONEY), ("start_date", D), ("end_date", D), ("release_date", D),
        ("created_date", TS),
    ),
    "releases": _struct(
        ("id", L), ("hold_ref_id", L), ("cutoff_date", D), ("channel", S),
        ("channel_name", S), ("partner_code", S), ("amount", MONEY),
    ),
    "prior_summaries": _struct(
        ("partner_code", S), ("channel", S), ("channel_name", S), ("pay_date", D),
        ("ending_balance", MONEY), ("payment_bank_transfer", MONEY),
        ("hold_payment_y", MONEY), ("taxable_income_y", MONEY), ("tax_y", MONEY),
    ),
    "run_requests": _struct(
        ("request_id", L), ("requested_at", TS), ("cutoff_date", D),
        ("partner_list", S), ("username", S),
    ),
}

# The eleven inputs a settlement run reads (run_requests only feeds the queue).
SETTLEMENT_INPUTS = (
    "partners", "gl_mapping", "schemes", "scheme_calendar", "cutoff_calendar",
    "bonus_results", "commissions", "adjustments", "holds", "releases", "prior_summaries",
)

LEDGER_SCHEMA = _struct(
    ("data_type", S), ("ref_id", L), ("cutoff_date", D), ("calculate_date", D), ("pay_date", D),
    ("channel", S), ("channel_name", S), ("partner_code", S), ("partner_name", S),
    ("agent_code", S), ("contract_type", S), ("type_code", S), ("type_name", S),
    ("type_desc", S), ("type_group", S), ("type_group_name", S), ("kpi_type", S),
    ("bonus_code", S), ("tax_nontax", S), ("amount", MONEY), ("tax_rate", FRACTION),
    ("tax_amount", MONEY), ("percentage", FRACTION), *_L_COLS, ("rfa_no", S),
    ("memo_no", S), ("memo_name", S), ("scheme_no", S), ("epayment_no", S),
    ("policy_no", S), ("note", S), ("created_by", S), ("created_date", TS),
)

# Summary buckets in output order.
BUCKETS = (
    "bonus", "allowance", "commission", "contest", "upfront_fee",
    "other_taxable_income", "other_taxable_deduction", "other_non_taxable_income",
    "other_non_taxable_deduction", "debt_clearance", "woff", "won",
)

SUMMARY_SCHEMA = _struct(
    ("pay_date", D), ("cutoff_date", D), ("channel", S), ("channel_name", S),
    ("partner_code", S), ("partner_name", S), ("agent_code", S), ("contract_type", S),
    ("balance_forward", MONEY), ("paid", MONEY), *[(b, MONEY) for b in BUCKETS],
    ("taxable_income_m", MONEY), ("taxable_income_y", MONEY), ("tax_m", MONEY),
    ("tax_y", MONEY), ("tax_hold_return", MONEY), ("tax_hold_y", MONEY),
    ("cash_advance", MONEY), ("bank_return", MONEY), ("income_after_tax", MONEY),
    ("net_income", MONEY), ("ending_balance", MONEY), ("hold_payment_m", MONEY),
    ("hold_payment_y", MONEY), ("release_payment", MONEY),
    ("payment_bank_transfer", MONEY), ("debt_m", MONEY), ("created_by", S),
    ("created_date", TS),
)

# What later periods open from: the stored summary history.
HISTORY_SCHEMA = _struct(
    ("partner_code", S), ("channel", S), ("channel_name", S), ("pay_date", D),
    ("ending_balance", MONEY), ("payment_bank_transfer", MONEY),
    ("hold_payment_y", MONEY), ("taxable_income_y", MONEY), ("tax_y", MONEY),
)

# What a served request stored, kept for the history of the request queue.
SERVED_SCHEMA = _struct(
    ("request_id", L), ("pay_date", D), ("channel", S), ("channel_name", S), ("partner_code", S),
    ("partner_name", S), ("ending_balance", MONEY), ("payment_bank_transfer", MONEY),
)

# The summary rows of every served request, and the requests served so far.
LOG_SCHEMA = T.StructType([*_struct(("request_id", L)).fields, *SUMMARY_SCHEMA.fields, *_struct(("batch", I)).fields])
QUEUE_SCHEMA = T.StructType([*INPUT_SCHEMAS["run_requests"].fields, *_struct(("batch", I)).fields])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
