"""The messages built for tasks from stored drafts and from text that reps write."""

from __future__ import annotations

from cairnflow.jobs.outreach import outreach_run, resolve_task_drafts


def test_messages_use_drafts_and_written_text(spark, sf01):
    rows = resolve_task_drafts(spark, sf01).collect()
    assert {r.status for r in rows} == {"ok", "no_draft", "no_link", "no_email"}
    assert all(r.subject and r.body and r.email for r in rows if r.status == "ok")
    messages = {r.task_id: (r.record_id, r.subject, r.body) for r in rows}
    drafted = [r for r in outreach_run(spark, sf01).collect() if r.draft_key]
    assert drafted and all(messages[r.task_id] == (r.record_id, r.subject, r.body) for r in drafted)
