"""The daily rep task board: counts, the cut queue and a context card per queued task.

Context is looked up only for tasks that survive the queue cut, so the note
and people lookups scale with the board size, not with the task table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cairnflow.operators import tasks

CARD_COLUMNS = ["rep", "task_id", "queue_rank", "available", "error", "full_name", "email", "phone",
                "prospect_path", "company_name", "notes"]


@dataclass
class TaskBoard:
    counts: DataFrame
    cards: DataFrame


def rep_task_board(t, reps: DataFrame, bucket: str = "all", task_type: str = "all",
                   limit: int = 50) -> TaskBoard:
    """Build the board from a table accessor with tasks, people, companies and contact_notes."""
    shaped = tasks.shape_tasks(t.tasks, reps)
    counts = tasks.task_queue_counts(shaped, reps, bucket, task_type, limit)
    queue = tasks.task_queue(shaped, bucket, task_type, limit)
    cards = tasks.task_context(queue, t.people, t.companies, t.contact_notes,
                               tasks.queue_bound(reps, limit)).select(*CARD_COLUMNS)
    return TaskBoard(counts=counts, cards=cards)


def write_task_board(board: TaskBoard, out_dir: str) -> None:
    """Write the cards and the per-rep counts as two parquet tables under ``out_dir``."""
    board.cards.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/cards")
    board.counts.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/counts")
