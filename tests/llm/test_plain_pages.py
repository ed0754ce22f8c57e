"""Articles of pages that have no article element."""

from __future__ import annotations

import pytest

from cairnflow.llm.html_article import extract_articles, read_page

INTRO = "The old mill stood by the river for two hundred years before anyone thought of asking who had built it."
BODY = "Its wheel, its stones and its roof were all replaced, one after another, by people who left no names behind. " * 4
ITEMS = [f"Part {i} of the mill, with its date, its maker and the place it came from, as far as these are known" for i in range(12)]
MENU = "<div class='links'><div>Home</div><div>About us</div></div>"


@pytest.mark.parametrize("content, parts", [
    (f"<div class='intro'><p>{INTRO}</p></div><div class='body'><p>{BODY}</p><p>{BODY}</p></div>", [INTRO, BODY.strip()]),
    (f"<p>{INTRO}</p><ul>{''.join(f'<li>{i}</li>' for i in ITEMS)}</ul>", [INTRO, *ITEMS]),
])
def test_text_beside_the_best_container_stays(spark, content, parts):
    html = f"<html><body>{MENU}<div class='page'>{content}</div></body></html>"
    pages = spark.createDataFrame([(f"http://mill.example/{i}", html) for i in range(3)], "url string, html string")
    for row in extract_articles(pages).collect():
        assert all(p in row.article for p in parts) and "About us" not in row.article


def test_article_element_still_bounds_the_text():
    page = read_page(f"<body><div><p>{INTRO}</p></div><article><p>{BODY}</p></article></body>")
    assert page.choose().tag == "article"
