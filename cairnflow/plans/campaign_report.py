"""The campaign report: header, funnel, activity coverage and return on budget per campaign.

Membership is resolved once (targets) and feeds both the funnel-side coverage
and the activity lookup. Each part is aggregated to one row per campaign
before the final joins, so the campaign grain is preserved by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.operators.campaigns import (
    DEFAULT_BASIS,
    campaign_activity_coverage,
    campaign_funnel,
    campaign_roi,
    campaign_targets,
    check_basis,
)

REPORT_COLUMNS = [
    "campaign_id", "name", "status", "target_list_slug", "budget", "targeted", "attended",
    "meeting_scheduled", "list_error", "queried_emails", "matched_emails", "matched_contacts",
    "deal_count", "won_count", "won_value", "open_value", "net", "roi_pct", "basis_all_empty",
]


def campaign_report(campaigns: DataFrame, entries: DataFrame, people: DataFrame,
                    activity_log: DataFrame, deals: DataFrame,
                    basis: str = DEFAULT_BASIS) -> DataFrame:
    """One report row per campaign."""
    check_basis(basis)
    targets = campaign_targets(campaigns, entries, people)
    funnel = campaign_funnel(campaigns, entries)
    coverage = campaign_activity_coverage(campaigns, targets, activity_log)
    roi = campaign_roi(campaigns, deals, basis).drop("budget")
    header = campaigns.select("campaign_id", "name", "status", "target_list_slug",
                              F.col("budget").cast("double").alias("budget"))
    return (header.join(funnel, "campaign_id", "left")
            .join(coverage, "campaign_id", "left")
            .join(roi, "campaign_id", "left")
            .select(*REPORT_COLUMNS))


def write_campaign_report(report: DataFrame, path: str) -> None:
    """Write the report as a parquet table, replacing an earlier report at ``path``."""
    report.write.mode("overwrite").parquet(path)
