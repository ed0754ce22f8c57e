"""The quality classifier: held-out accuracy on the given labels, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cairnflow.llm.quality_classifier import document_quality_scores, fit_quality, pool, score_quality, token_rows


def test_tokens_are_runs_of_one_kind():
    rows, of = token_rows(pa.array(["The cat,the 42!!", None, "", " é the"]))
    assert of.tolist() == [0] * 6 + [3] * 2
    assert rows[3] == rows[7] != rows[0]


def test_held_out_documents_are_told_apart(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = document_quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    bad, good = ([r for r in rows if r.quality == k] for k in (0, 1))
    assert np.mean([r.predicted for r in good]) > 0.97
    assert np.mean([1 - r.predicted for r in bad]) > 0.7
    assert abs(np.mean([r.score for r in rows]) - len(good) / len(rows)) < 0.03


def test_odd_rows(spark):
    texts = [None, "", "!" * 50_000, "word " * 20, "word " * 20, "\n"]
    docs = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 1), (None, 1), (4, None), (9, 1)], "doc_id int, quality int")
    model = fit_quality(docs, labels, F.lit(True))
    got = [r.quality for r in score_quality(docs, model).collect()]
    assert len(got) == 6 and all(0 <= s <= 1 for s in got) and got[3] == got[4] and got[0] == got[1] == got[5]
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert document_quality_scores(docs, some).where("score between 0 and 1").count() == 6
    assert document_quality_scores(docs.limit(0), labels).count() == 0
    assert pool(pa.array([], pa.string()), model.vectors).shape[0] == 0
