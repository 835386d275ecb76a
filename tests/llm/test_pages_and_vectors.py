"""Operations on web pages, addresses and vectors, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm.main_text import main_text, text_blocks
from tickframe.llm.url_filter import judge_urls
from tickframe.llm.vector_search import nearest_vectors

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "b.org/x"), ("block", "co")]


def test_longest_rule_decides(spark):
    expected = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://b.org/xyz#f": ("b.org", "/xyz", "b.org/x", "block"),
        "http://ab.org/x": ("ab.org", "/x", None, "allow"),
        "ftp://shop.co?next=http://b.org/x": ("shop.co", "", "co", "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", "clash") for u in expected], "url string, rule string, found string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()} == expected


def test_main_text_leaves_out_page_furniture(spark):
    html = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site name</header>
    <nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav><div class="cookie-notice">We use cookies on this site to count our visitors.</div>
    <main><h1>A &amp; B</h1><p>First&nbsp;<b>bold</b>\n words &lt;here&gt;.<br>Next.<p>Short.<div class="ad">Buy this now, it is cheap and good.</div><p>Last one.</main>
    <aside>Other stories you may like to read today.</aside><section id="comments"><p>I liked this long story a lot, thank you for it.</p></section>
    <form>Your name</form><footer>&copy; us</footer></body></html>"""
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>" * 3000)]
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B\n\nFirst bold words <here>. Next.\n\nShort.\n\nLast one."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


STORY = "<p>The river rose all night and by the morning the lower fields stood under water.</p>"


@pytest.mark.parametrize(
    "before",
    [
        "<select>" + "<option>Land" * 300 + "</select>",
        "<select>" + "<optgroup><option>Land" * 300 + "</select>",
        "<nav><dl>" + "<dt>Name<dd><p>Link" * 300 + "</dl></nav>",
        "<nav><table>" + "<tr><td>Name<td><div>Link" * 300 + "</table></nav>",
        "<nav>" + "<div>" * 300 + "</nav>",
    ],
)
def test_text_after_many_elements_without_end_tags(before):
    *_, (text, _, _, article, furniture) = text_blocks(f"{before}<main>{STORY}</main>")
    assert (text, article, furniture) == (STORY[3:-4], 1, 0)


def test_list_items_end_at_the_next_one():
    blocks = text_blocks('<ul><li class="ad">Buy<div>now<li>One<ul><li class="ad">Buy</ul>Two</ul><table><tr class="ad"><td>Buy<tr><td>Three</table>')
    assert [(b[0], b[4]) for b in blocks] == [("Buy", 1), ("now", 1), ("One", 0), ("Buy", 1), ("Two", 0), ("Buy", 1), ("Three", 0)]


@pytest.mark.parametrize(
    ("wrapped", "furniture"),
    [
        ('<div class="content-sidebar-wrap"><main>{}</main></div>', 0),
        ('<main class="no-sidebar">{}</main>', 0),
        ('<div class="content-sidebar-wrap"><article class="post has-comments">{}</article></div>', 0),
        ('<main><div class="content-sidebar-wrap"><article>{}</article></div></main>', 0),
        ('<section id="comments"><article>{}</article></section>', 1),
        ('<article><div class="comments-area"><article class="comment">{}</article></div></article>', 1),
        ('<main><div class="newsletter">{}</div></main>', 1),
        ("<aside><article>{}</article></aside>", 1),
    ],
)
def test_names_of_wrappers_do_not_condemn_an_article(wrapped, furniture):
    assert [b[4] for b in text_blocks(wrapped.format(STORY))] == [furniture]


def test_neighbours_are_found_with_exact_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.2, 2, (1500, 1))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    right = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows["score"], scores[rows["vec_id"]]) and (np.diff(rows["score"]) <= 0).all()
        right += len(set(rows["vec_id"]) & set(np.argsort(-scores)[:10]))
    assert found["query_id"].nunique() == 75 and right >= 0.9 * 750


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (2, [1.0, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [9.0]), (4, [9.0, 9.0, 9.0]), (None, [5.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0)]


ARTICLE = "".join(f"<p>{'This paragraph tells in several plain sentences what happened in the town that day. ' * 3}Part {i}.</p>" for i in range(4))


@pytest.mark.parametrize(
    "body",
    [
        f"<form id='page' method='post'><article>{ARTICLE}</article></form>",
        f"<div><form><main>{ARTICLE}</main></form></div>",
        f"<form id='page'><div>{ARTICLE}</div></form>",
        f"<a name='top'><div>{ARTICLE}</div>",
        f"<p><a href='/'>Home</p><div>{ARTICLE}</div>",
    ],
)
def test_articles_in_forms_and_after_open_anchors(spark, body):
    pages = spark.createDataFrame([(1, "http://example.com/", f"<html><body>{body}</body></html>")], "page_id long, url string, html string")
    assert main_text(pages).first().text.count("Part ") == 4
