"""The corpus pipeline as a whole and stage by stage. The credential is made up for the test."""

from __future__ import annotations

import corpus_pipeline
from cairnflow.llm.byte_bpe import decode_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COPY = "A plain text that two documents share, with enough words in it to make several shingles of five."


def test_output_decodes_to_clean_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(corpus_pipeline.run(spark, sf001)).collect()}
    assert 0.5 * len(docs) < len(got) < len(docs)
    changed = {i for i, text in got.items() if text != (docs[i] or "")}
    assert all("[secret]" in got[i] for i in changed) and len(changed) < 0.2 * len(got)


def test_stages_keep_odd_rows(spark, sf001):
    rows = [(1, COPY), (2, COPY), (3, None), (4, ""), (None, "no id"), (5, "password = 'hunter2hunter2'"), (6, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, None, None, None, "x") for i, t in rows], SCHEMA + ", toxicity string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns[-1] == "toxicity", name
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == {1, 3, 4, 5, 6, None} and {r.toxicity for r in kept.values()} == {"x"}
    assert kept[5].text != rows[5][1] and kept[6].text == rows[6][1]
    assert corpus_pipeline.encode(spark, docs, sf001).count() == 6
