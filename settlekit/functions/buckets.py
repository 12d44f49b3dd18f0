"""Which summary bucket a typed ledger line's amount lands in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.schemas import MONEY

TAXABLE = "Taxable"
NON_TAXABLE = "NonTaxable"

# Summary bucket -> (upper-cased type group, tax flag exactly as stored).
BUCKET_RULES = {
    "bonus": ("BONUS", TAXABLE),
    "allowance": ("ALLOWANCE", TAXABLE),
    "commission": ("COMMISSION", TAXABLE),
    "contest": ("CONTEST", TAXABLE),
    "upfront_fee": ("UPFRONT_FEE", TAXABLE),
    "other_taxable_income": ("OTHER_INCOME", TAXABLE),
    "other_taxable_deduction": ("OTHER_DEDUCTION", TAXABLE),
    "other_non_taxable_income": ("OTHER_INCOME", NON_TAXABLE),
    "other_non_taxable_deduction": ("OTHER_DEDUCTION", NON_TAXABLE),
    "debt_clearance": ("DEBT_CLEARANCE", NON_TAXABLE),
    "woff": ("WOFF", NON_TAXABLE),
    "won": ("WON", NON_TAXABLE),
    "advance": ("ADVANCE", NON_TAXABLE),
}

# Type groups whose taxable lines make up the month's taxable income.
TAXABLE_INCOME_GROUPS = ("BONUS", "ALLOWANCE", "COMMISSION", "CONTEST", "OTHER_INCOME", "OTHER_DEDUCTION")


def bucket_amount(group: Column, flag: Column, amount: Column, rule: tuple[str, str]) -> Column:
    g, f = rule
    return F.when((F.upper(group) == g) & (flag == f), amount).otherwise(F.lit(0)).cast(MONEY)


def taxable_income_amount(group: Column, flag: Column, amount: Column) -> Column:
    return (
        F.when(F.upper(group).isin(*TAXABLE_INCOME_GROUPS) & (flag == TAXABLE), amount)
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
