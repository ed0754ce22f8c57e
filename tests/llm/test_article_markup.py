"""Articles in markup that is valid but unusual, or carries misleading names. All pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from cairnflow.llm.html_article import read_page

PROSE = "The lock was dug by hand, in two dry summers, and filled on the first day of the third spring."
LINKS = "".join(f"<li><a href='/{i}'>Another story about locks, mills and rivers, number {i}, with a long title</a></li>" for i in range(9))


def article(html: str) -> list[str]:
    page = read_page(html)
    return page.text_below(page.choose().path).split("\n\n")


@pytest.mark.parametrize("name", ["related-work", "social-history", "menu planning-notice-of-1850", "search-for-water"])
def test_sections_with_suspicious_names_stay_if_they_hold_prose(name):
    name = name.split()[-1]
    assert article(f"<article><p>{PROSE}</p><section class='{name}'><h2>Before</h2><p>{PROSE} {PROSE}</p></section></article>") == [
        PROSE, "Before", f"{PROSE} {PROSE}"]


@pytest.mark.parametrize("name", ["related", "related-posts", "comment-12", "ad-box", "more-related"])
def test_link_lists_adverts_and_comments_go(name):
    inner = f"<ul>{LINKS}</ul>" if "related" in name else f"<p>{PROSE}</p>"
    assert article(f"<article><p>{PROSE}</p><div class='{name}'>{inner}</div><p>End.</p></article>") == [PROSE, "End."]


def test_apostrophes_in_bare_values_do_not_quote():
    assert article(f"<article><p title=it's>{PROSE}</p><p>Two.</p><p title='a > b' id=x>It's three.</p></article>") == [PROSE, "Two.", "It's three."]


def test_rows_cells_and_items_without_end_tags():
    rows = "".join(f"<tr><td>row {i}<td>value {i}" for i in range(2000))
    items = "".join(f"<li><p>item {i}" for i in range(2000))
    expected = [PROSE, *(f"{w} {i}" for i in range(2000) for w in ("row", "value")), *(f"item {i}" for i in range(2000)), "End."]
    page = read_page(f"<article><p>{PROSE}</p><table>{rows}</table><ul>{items}</ul><p>End.</article>")
    assert page.text_below(page.choose().path).split("\n\n") == expected
    above = max(e.number for e in page.elements if e.tag == "ul")
    assert all(e.parent.number == above for e in page.elements if e.tag == "li")


def test_inner_tables_and_lists_keep_their_place():
    html = "<article><table><tr><td>a<table><tr><td>b<tr><td>c</table>d</div><td>e</table><ul><li>f<ul><li>g<li>h</ul>i<li>j</ul></article>"
    assert article(html) == list("abcdefghij")


@pytest.mark.parametrize("unit, closing", [("<div class=x>word ", ""), ("<div>word ", "</div>"), ("<a<b ", ""), ("<li></b></p>x", "")])
def test_deep_and_broken_pages_take_linear_time(unit, closing):
    def seconds(n: int) -> float:
        start = time.process_time()
        page = read_page(unit * n + closing * n)
        page.text_below(page.choose().path if page.choose() else "")
        return time.process_time() - start
    assert seconds(50_000) < 15 * max(seconds(10_000), 0.05)
