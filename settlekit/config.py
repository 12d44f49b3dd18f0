"""Run parameters and settlement policies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Run:
    """One settlement run.

    ``partners`` is ``None`` for an all-partner run, otherwise the tuple of
    partner codes in scope (already split, trimmed and de-duplicated; an empty
    tuple selects no one).  ``run_ts`` stamps ``created_date`` so that the same
    inputs always give the same rows.
    """

    cutoff: dt.date
    user: str
    run_ts: dt.datetime
    partners: tuple[str, ...] | None = None
    also: tuple[dt.date, ...] = ()
    every_date: bool = False  # lines of every date found in the data, whatever the cutoffs

    @property
    def scoped(self) -> bool:
        return self.partners is not None

    @property
    def cutoffs(self) -> tuple[dt.date, ...]:
        """The cutoffs this run settles: its own plus ``also`` (several periods'
        lines can be built in one pass when they do not depend on each other)."""
        return tuple(sorted({self.cutoff, *self.also}))

    def for_cutoffs(self, cutoffs) -> "Run":
        cs = sorted(set(cutoffs))
        return replace(self, cutoff=cs[0], also=tuple(cs[1:]))

    def with_cutoff(self, cutoff: dt.date) -> "Run":
        return replace(self, cutoff=cutoff)


@dataclass(frozen=True)
class Policy:
    """Switches between the settlement as written and its corrected reading.

    * ``dedupe_commission``: one eligibility row per partner, so commission is
      paid once however many schemes make the partner eligible.
    * ``exclude_agent_adhoc``: agents' manual entries never reach a partner
      ledger, also in all-partner runs.
    * ``carry_by_channel``: one summary row per pay date, partner and channel;
      openings are summed per partner and channel and joined on both.
    * ``carry_dormant``: a partner and channel with an opening but no typed line
      still get a summary row, so debt and held money are never dropped.
    * ``ytd_by_year``: year-to-date income resets when the previous cutoff lies
      in another calendar year, instead of at every January cutoff.
    * ``partner_holds``: payout holds (``holding_type`` ``'01'``) and their
      releases are booked and rolled into the held total.
    """

    name: str
    dedupe_commission: bool = False
    exclude_agent_adhoc: bool = False
    carry_by_channel: bool = False
    carry_dormant: bool = False
    ytd_by_year: bool = False
    partner_holds: bool = False


AS_WRITTEN = Policy("as_written")
CORRECTED = Policy(
    "corrected",
    dedupe_commission=True,
    exclude_agent_adhoc=True,
    carry_by_channel=True,
    carry_dormant=True,
    ytd_by_year=True,
    partner_holds=True,
)
