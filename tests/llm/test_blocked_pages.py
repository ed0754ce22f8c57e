"""Which pages are blocked, with and without a list of blocked URLs."""

from __future__ import annotations

import os

import pytest

from cairnflow.llm.queries import url_verdicts

URLS = ["https://www.casino-win.example.net/en/7", "http://adult-x.example.net/a", "http://poker.example.net/", "http://news.example.net/b",
        "http://casinoware.example.net/"]


@pytest.mark.parametrize("given, blocked", [(None, URLS[:3]), (["http://www.news.example.net/b/"], URLS[3:4])])
def test_given_list_replaces_the_default(spark, scratch_dir, given, blocked):
    spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    if given:
        spark.createDataFrame([(u,) for u in given], "url string").write.parquet(os.path.join(scratch_dir, "blocked_urls.parquet"))
    assert sorted(URLS[r.page_id] for r in url_verdicts(spark, scratch_dir).collect() if r.verdict == "block") == sorted(blocked)
