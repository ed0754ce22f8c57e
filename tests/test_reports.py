"""Reports over whole tables against their reference SQL."""

from __future__ import annotations

import pytest

from cairnflow.jobs import operations as jobs
from cairnflow.operators import deal_history, health, marketing_check, references, replies, suppression, tasks, timeline
from tests.oracle import assert_same

REPORTS = [
    (jobs.broken_references, references.BROKEN_REFERENCES_SQL),
    (jobs.suppression_breaches, suppression.SUPPRESSION_BREACHES_SQL),
    (jobs.contact_timeline, timeline.CONTACT_TIMELINE_SQL),
    (jobs.reply_waits, replies.REPLY_WAITS_SQL),
    (jobs.webhook_decision_reasons, health.DECISION_REASONS_SQL),
    (jobs.rep_cadence_progress, tasks.REP_CADENCE_PROGRESS_SQL),
    (jobs.deal_stage_history, deal_history.DEAL_STAGE_HISTORY_SQL),
    (jobs.reconcile_marketing, marketing_check.RECONCILE_MARKETING_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_matches_sql(spark, odd_dir, sf01, job, sql):
    for folder in (odd_dir, sf01):
        assert assert_same(job(spark, folder), folder, sql) > 0
