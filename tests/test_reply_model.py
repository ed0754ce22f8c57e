"""The reply model on emails sent after its date: ranking, calibration, and blindness to the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cairnflow.jobs.outreach import reply_likelihood as job
from cairnflow.operators.reply_model import first_emails, reply_likelihood
from cairnflow.settings import LIKELIHOOD_AS_OF
from cairnflow.sources.tables import Tables


def test_later_answers_are_foreseen(spark, data_root):
    path = f"{data_root}/sf0.1"
    t = Tables(spark, path)
    later = first_emails(t.emails, dt.datetime(2025, 12, 29, tzinfo=dt.timezone.utc)).where(F.col("first_sent_at") >= F.lit(LIKELIHOOD_AS_OF))
    rows = job(spark, path).join(later, "record_id").collect()
    yes, no = ([r.likelihood for r in rows if r.answered == a] for a in (True, False))
    assert len(rows) > 1000 and abs(sum(yes + no) / len(rows) - len(yes) / len(rows)) < 0.04
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.7


def test_the_future_changes_nothing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    turned = t.emails.withColumn("direction", F.when(F.col("sent_at") >= F.lit(LIKELIHOOD_AS_OF), F.lit("inbound")).otherwise(F.col("direction")))
    a, b = (reply_likelihood(t.people, t.companies, e, LIKELIHOOD_AS_OF) for e in (t.emails, turned))
    assert a.count() == t.people.count() and a.where("likelihood between 0 and 1").count() == a.count()
    assert a.exceptAll(b).count() == 0
    alone = reply_likelihood(t.people, t.companies, t.emails.limit(0), LIKELIHOOD_AS_OF)
    assert {r.likelihood for r in alone.collect()} == {0.5}
