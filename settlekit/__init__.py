"""settlekit: periodic payout settlement for sales partners, on Spark.

For a cutoff date and an optional partner list the settlement combines bonuses,
commissions, manual adjustments, holds and releases into a classified, taxed
ledger, then rolls the ledger into a per-partner summary carrying balances,
year-to-date income, the bank transfer and any debt.

Layout:

* ``sources``   -- typed loading of the raw inputs and the partitioned store
  that holds ledger, summary and summary history.
* ``functions`` -- column expressions shared by the operators (money, text,
  hold activity, summary buckets, exact group medians).
* ``operators`` -- ``DataFrame -> DataFrame`` settlement steps.
* ``plans``     -- whole runs (one period, reruns, replays, restatements,
  request queues), audits and reports.
* ``streaming`` -- Structured Streaming jobs over the fact tables.
"""

from settlekit.config import AS_WRITTEN, CORRECTED, Policy, Run

__all__ = ["AS_WRITTEN", "CORRECTED", "Policy", "Run"]
