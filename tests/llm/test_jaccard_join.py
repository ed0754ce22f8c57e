"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from cairnflow.llm import jaccard_join
from cairnflow.llm.jaccard_join import document_groups, keep_one
from cairnflow.session import checkpoint_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def compare_all(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 0.79 < len(a) / len(b) < 1.26 and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc, _), g in zip(rows, group):
        lowest[g] = min(lowest.get(g, doc), doc)
    return sorted((doc, len(s), lowest[g]) for (doc, _), s, g in zip(rows, sets, group))


def planted(seed):
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(400))
    quoted = " ".join(word() for _ in range(60))  # a passage that unrelated texts share
    texts = [None, "", " \t", "one two", "One  TWO", "one two three", "a b c d e", "A b c d e f", "x " * 300]
    for size in (1, 1, 2, 3, 5, 40, 90):
        base = [word() for _ in range(rng.choice((30, 120, 200)))]
        for _ in range(size):
            copy = [word() if rng.random() < 0.03 else w for w in base]
            texts.append(" ".join(copy) + (" " + quoted if rng.random() < 0.5 else ""))
    texts += texts[-3:]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1000, 15])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = planted(block)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, document_groups(docs).collect())) == compare_all(rows)


def test_odd_documents_match_a_comparison_of_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_groups(docs).collect())) == compare_all(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " end", "b"), (2, None, "c"), (4, "", "d"), (1, text + " end", "b")],
                                 "doc_id int, text string, node string")
    assert sorted((r.doc_id, r.node) for r in keep_one(docs).collect()) == [(1, "b"), (2, "c"), (4, "d")]
    assert keep_one(docs.limit(0)).count() == 0


def test_similar_sets_share_a_leading_pair():
    rng = np.random.default_rng(5)
    counters = rng.integers(0, 256, jaccard_join.COUNTERS // 2, np.uint8)
    for size in [*range(1, 40), 300, 999]:
        for _ in range(20):
            tokens = np.unique(rng.integers(0, 1 << 63, size * 2, np.uint64))
            rng.shuffle(tokens)
            common = -(-4 * size // 5)
            longer = common + rng.integers(0, size // 5 + 1)
            a, b = np.sort(tokens[:size]), np.sort(np.r_[tokens[:common], tokens[size:size + longer - common]])
            if 100 * common >= 80 * len(np.union1d(a, b)):
                assert np.isin(jaccard_join.leading_pairs(a, counters), jaccard_join.leading_pairs(b, counters)).any()


def test_texts_with_a_few_phrases_in_common_form_no_family(spark):
    """Made-up texts of 600 words, each with ten words from the text before it: no two are similar."""
    texts = [[f"w{i}x{j}" for j in range(600)] for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t + texts[i - 1][100:110])) for i, t in enumerate(texts)], "doc_id int, text string")
    crowded = np.full(jaccard_join.COUNTERS // 2, 0x55, np.uint8)
    assert jaccard_join.families(docs, "text", crowded, 4).count() <= 6


def left_over(folder, before):
    """Bytes of the files that a job left below the checkpoint folder."""
    return sum(f.stat().st_size for d in set(folder.iterdir()) - before for f in d.rglob("*") if f.is_file())


def test_the_steps_of_the_join_do_not_stay_on_disk(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    folder.mkdir(parents=True, exist_ok=True)
    rng = random.Random(3)
    # Made-up texts: pairs that differ in their last word.
    texts = [" ".join(f"{rng.randrange(1 << 40):x}" for _ in range(2000)) for _ in range(40)]
    docs = spark.createDataFrame([(i, texts[i // 2] + f" {i}") for i in range(80)], "doc_id int, text string")
    before = set(folder.iterdir())
    assert keep_one(docs).count() == 40
    assert left_over(folder, before) < 100_000


def test_rows_named_alike_keep_one_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, {"a": 1}), (1, text, {"a": 1}), (2, text, {"a": 2}), (None, "alone here", None)],
                                 "doc_id int, text string, more map<string,int>")
    assert sorted(((r.doc_id, r.more) for r in keep_one(docs).collect()), key=str) == [(1, {"a": 1}), (None, None)]
