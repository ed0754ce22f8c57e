"""Default parameters of the jobs: reps, run dates and channel limits.

Every operator takes these as arguments; the defaults describe the workspace
the jobs were written for and are overridden per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Rep:
    rep: str
    member_id: str
    owner_names: tuple[str, ...]


# The sales reps: short name, CRM workspace member id, and the owner names they appear under.
DEFAULT_REPS: tuple[Rep, ...] = (
    Rep("pike", "m-4f1a90c2", ("Rowan Pike", "R. Pike")),
    Rep("vale", "m-7b22e013", ("Imogen Vale",)),
    Rep("quill", "m-c03d5e77", ("Tobias Quill",)),
    Rep("brenner", "m-91aa6b40", ("Sasha Brenner",)),
    Rep("okafor", "m-0e5f2d19", ("Nell Okafor",)),
)

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF_DATE = AS_OF.date()
RUN_DATE = dt.date(2025, 12, 31)
# The reply model is judged on the emails after this date.
LIKELIHOOD_AS_OF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

# Webhook sources whose liveness is reported.
HEALTH_SOURCES: tuple[str, ...] = ("marketing_tags", "form_fill", "sequencer", "call_outcomes")


@dataclass(frozen=True)
class ChannelSettings:
    """Capacity rules of the two outreach channels.

    Limits are fractions of the people count unless given as absolute numbers.
    """
    marketing_cap_divisor: int = 5
    sequencer_daily_divisor: int = 30
    sequence_days: int = 10
    stale_days: int = 45
    marketing_paused: bool = False
    sequencer_paused: bool = False
    exclude_suppressed: bool = True
    marketing_cap: int | None = None
    sequencer_per_day: int | None = None
    extra: dict = field(default_factory=dict)


def reps_frame(spark: SparkSession, reps: tuple[Rep, ...] = DEFAULT_REPS) -> DataFrame:
    """The reps as a small DataFrame (rep, member_id, owner_names)."""
    return spark.createDataFrame([(r.rep, r.member_id, list(r.owner_names)) for r in reps],
                                 "rep string, member_id string, owner_names array<string>")
