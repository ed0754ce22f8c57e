"""Estimate who will answer a first email, so that reps can start with the most promising people."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import strip
from cairnflow.functions.time import utc_ts

ANSWER_DAYS = 14
TRAITS = ("job_title", "persona", "vertical", "employee_range")
# Every value of a trait has a hashed place of its own, so new titles need no new model.
PLACES = 1 << 14


def first_emails(emails: DataFrame, before: dt.datetime, days: int = ANSWER_DAYS) -> DataFrame:
    """(record_id, first_sent_at, answered) of everyone mailed long enough before ``before`` to have answered.

    Answers are sought per person between the first email and ``days`` later; later emails are never read.
    """
    known = emails.where(F.col("record_id").isNotNull() & (F.col("sent_at") < utc_ts(before)))
    first = known.where("direction = 'outbound'").groupBy("record_id").agg(F.min("sent_at").alias("first_sent_at"))
    answers = known.where("direction = 'inbound'").select("record_id", "sent_at").join(first, "record_id").where(
        (F.col("sent_at") > F.col("first_sent_at")) & (F.col("sent_at") <= F.col("first_sent_at") + F.make_dt_interval(F.lit(days))))
    complete = first.where(F.col("first_sent_at") < utc_ts(before - dt.timedelta(days=days)))
    answered = answers.select("record_id").distinct().withColumn("_answered", F.lit(True))
    return complete.join(answered, "record_id", "left").select("record_id", "first_sent_at", F.coalesce("_answered", F.lit(False)).alias("answered"))


def traits(people: DataFrame, companies: DataFrame) -> DataFrame:
    """What is known of each person and their company; a missing value is a value of its own."""
    known = people.select("record_id", "job_title", "persona", "company_id").join(
        companies.select("company_id", "vertical", "employee_range"), "company_id", "left")
    return known.select("record_id", *[F.coalesce(F.lower(strip(t)), F.lit("")).alias(t) for t in TRAITS])


def reply_likelihood(people: DataFrame, companies: DataFrame, emails: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per person the estimated likelihood, from 0 to 1, that they answer a first email.

    A logistic regression over ``TRAITS``, learned from emails sent before ``as_of``. With too little
    to learn from, everyone gets the smoothed share of answers so far.
    """
    hasher = FeatureHasher(inputCols=list(TRAITS), outputCol="features", numFeatures=PLACES)
    every = traits(people, companies)
    learned = every.join(first_emails(emails, as_of), "record_id").withColumn("label", F.col("answered").cast("double"))
    seen = {r.answered: r["count"] for r in learned.groupBy("answered").count().collect()}
    if len(seen) < 2:
        share = (seen.get(True, 0) + 1) / (sum(seen.values()) + 2)
        return every.select("record_id", F.lit(share).alias("likelihood"))
    model = LogisticRegression(regParam=0.003).fit(hasher.transform(learned))
    likely = vector_to_array("probability")[1]
    return model.transform(hasher.transform(every)).select("record_id", F.round(likely, 9).alias("likelihood"))
