"""When a hold rule is in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 1, 1)


def hold_active_at(cutoff: Column) -> Column:
    """A partner-level hold is in force at ``cutoff`` from its start date on.

    Without a release date it lasts through its end date (open-ended when that
    is NULL); a release date overrides the end date and ends the hold on the
    release date itself.
    """
    return (
        F.col("agent_code").isNull()
        & (F.col("start_date") <= cutoff)
        & (
            (F.col("release_date").isNull() & (cutoff <= F.coalesce(F.col("end_date"), F.lit(OPEN_END))))
            | (cutoff < F.col("release_date"))
        )
    )
