"""Main text of pages: marks, comparison of neighbours and the alignment itself."""

import html
import random
import re
import time

import pytest

from tessera.llm.html_text import common_lines, extract_text, page_lines
from tessera.llm.jobs import page_texts

SCHEMA = "page_id bigint, url string, html string, text string, shared string"


def plain_length(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_is_longest():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
        found = common_lines(a, b)
        assert len(found) == plain_length(a, b) and found == sorted(set(found))
        rest = iter(b)
        assert all(a[k] in rest for k in found)


@pytest.mark.parametrize("page, text", [
    ("<p>a&amp;b &#x41;&nbsp;c<br>d <b>e</b>f<p>g", "a&b A c d ef g"),
    ("<body class='no-sidebar'><nav>menu</nav><article><header><h1>Head</h1></header>one<div class='post-comments'>reader says</div>"
     "<form>mail <input></form><p class=ad>buy<p>two<aside>more</aside></article><footer>end</footer>", "Head one two"),
    ("<main>around<article>inner</article></main>", "inner"),
    ("<div role=main title='a > b'>x<!-- <p>no --> y</div>out", "x y"),
    ("<script>var t='</p>';</script><style>p{}</style><article>t<SCRIPT>a<b</SCRIPT>u</article>", "tu"),
    ("<article>cut <b>here</ar", "cut here"), ("1 < 2 & 3 <", "1 < 2 & 3 <"), ("<article>a<table><tr><td>b<td>c</table></article>", "a b c"),
    ("<article>a<template><p>x</p></template>b</article>", "ab"), ("", ""), ("<nav>only menu</nav>", ""), ("<p hidden>x</p>y&#xD800;", "y�")])
def test_marks(page, text):
    article, others = page_lines(page)
    assert " ".join(article or [line for line, marked in others if not marked]) == text


def test_hostile_pages_take_linear_time():
    started = time.time()
    for piece in ("<!--", "<a", '<a "', "<", "<p>", "</b>", "<b></i>", "&", "<script>", '<a b="', "<!", "</"):
        page_lines(piece * 30_000)
        page_lines(piece * 30_000 + ">")
    assert time.time() - started < 60


def plain_article(page):
    """The text of a page of the test tables, whose articles hold paragraphs, bold text and line breaks only."""
    body = re.search(r"<article>(.*?)</article>", page or "", re.S)
    lines = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", body[1])) if body else []
    return " ".join(" ".join(html.unescape(line).split()) for line in lines if line.strip())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pages(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    expected = sorted((r.page_id, plain_article(r.html)) for r in pages.collect())
    found = page_texts(spark, f"{data_root}/{folder}").collect()
    assert sorted((r.page_id, r.text) for r in found) == expected
    assert all(r.n_chars == len(r.text) for r in found)


def test_template_of_unmarked_pages(spark):
    # Made-up pages without marks: menu and notice repeat, sometimes with other lines between them.
    rng = random.Random(4)

    def page(k, story):
        menu = ["Home", "News", "Shop", f"Today {k}"]
        return "".join(f"<div>{line}</div>" for line in [*menu[:3], story, "Home", "All rights reserved"])
    stories = [" ".join(rng.choice(["tea", "rain", "over", "hill"]) for _ in range(30)) for _ in range(200)]
    rows = [(k, f"http://big.com/a/{k:04}?x", page(k, story), "", "") for k, story in enumerate(stories)]
    rows += [(500, "http://big.com/a/0007#copy", page(7, stories[7]), "", ""), (501, "http://alone.com/", page(1, "alone"), "", ""),
             (502, None, page(2, "no url"), "", ""), (503, "http://big.com/b", None, "", ""), (503, "http://big.com/b", None, "", ""),
             (None, "http://big.com/c", "<article>no id</article>", "", "")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert {k: found[k].text for k in range(200)} == dict(enumerate(stories))
    assert found[500].text == stories[7] and found[500].neighbour_id not in (7, None)
    frame = "Home News Shop {} Home All rights reserved"
    assert (found[501].text, found[502].text) == (frame.format("alone"), frame.format("no url"))
    assert found[503].text == "" and found[None].text == "no id" and found[3].shared_lines == 5
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
    assert extract_text(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
