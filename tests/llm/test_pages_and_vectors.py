"""Page text, archives, URL lists and vector search on small rows with odd ones among them."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmetrics.llm import page_text, url_lists, vector_search, warc

SHELL = "<html><head><title>t</title></head><body><nav><a>Home</a> menu</nav>{}<footer>&copy; us</footer></body></html>"


def test_main_text(spark):
    banner = "<div>seven words that every page here repeats</div>"
    pages = [
        SHELL.format(banner + "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four<div class='comments'><p>me too</div></article>"),
        SHELL.format(banner + "<p>a page without any article element</p><script>var x='</p>'</script>"),
        None, "", "plain &lt;text&gt;", "<article><p>cut off &am", "<ARTICLE>x<!-- y --></ARTICLE><div class=ad>z</div>",
    ]
    rows = [(i, "http://a.example/p", h, "extra") for i, h in enumerate(pages)]
    table = spark.createDataFrame([*rows, rows[1]], "page_id long, url string, html string, text string")
    got = page_text.main_text(table).collect()
    want = ["A & B\none two three\nfour", "a page without any article element", "", "", "plain <text>", "cut off &am", "x"]
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted(
        [(i, t, len(t)) for i, t in enumerate(want)] + [(1, want[1], len(want[1]))]
    )
    assert page_text.main_text(table.limit(0)).count() == 0


def test_shared_phrases_stay_in_prose(spark):
    rng = np.random.default_rng(7)
    phrase, notice = "at the end of the day", " ".join(f"term{i}" for i in range(60))
    banner = "<ul><li>Start<li>All our offers<li>About us</ul><div>call us on any day of the week</div>"
    stories = [" ".join([*(f"w{n}" for n in rng.integers(0, 5000, 50)), phrase, *(f"w{n}" for n in rng.integers(0, 5000, 50))]) for _ in range(6)]
    bodies = [f"{banner}<p>{s}</p><div>Page {i} {notice}</div>" for i, s in enumerate(stories)]
    rows = [(i, f"http://a.example/{i}", b) for i, b in enumerate(bodies)]
    rows += [(10, "http://a.example/0?print", bodies[0]), (11, "http://a.example/1?print", bodies[1] + "<p>printed today</p>")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"{s}\nPage {i}" for i, s in enumerate(stories)}
    assert got == want | {10: want[0], 11: want[1] + "\nprinted today"}


def test_marks_around_the_article_describe_the_layout():
    def text(html):
        return [b.text for b in page_text.page_blocks(html) if not b.marked]

    article = "<article><p>the story</p><div class='share'>send it</div></article>"
    comments = "<div id='comments'><article class='comment'>a much longer remark about it</article></div>"
    for wrapper in ("div class='page has-sidebar'", "div class='with-menu'", "form id='search'"):
        page = f"<{wrapper}><p>lead</p><div class='sidebar'>links</div>{article}{comments}</{wrapper.split()[0]}>"
        assert text(page) == ["lead", "the story"]
        assert text(page.replace("article", "main", 2).replace("article", "div")) == ["lead", "the story"]
    assert text(f"<div class='related'><article>another, longer story</article></div>{article}") == ["the story"]
    assert text(f"<div>the story</div>{comments}") == ["the story"]


def test_archives_round_trip_in_order(spark):
    long, short = "é\r\n\r\nWARC/1.1\r\n" * 100, "x"
    rows = [(i, f"http://b{i % 3}.a.example/{i % 2}", long if i % 4 else short) for i in range(40)]
    rows += [(100, None, None), (101, "http://a.example/\n", "y" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = warc.capture_histories(pages).collect()
    copies = [i for i, _, h in rows if h == long]
    for r in got:
        payload = next(h or "" for i, _, h in rows if i == r.page_id).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = r.page_id in copies and r.page_id != max(copies)
        assert (r.record_type, r.refers_to) == (("revisit", max(copies)) if revisit else ("response", None))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert len(got) == len(rows) and keys == sorted(keys)
    assert warc.capture_histories(pages.limit(0)).count() == 0


def test_merged_runs():
    rng = np.random.default_rng(5)
    for n in range(9):
        runs = [sorted((int(x),) for x in rng.integers(0, 20, size=rng.integers(0, 9))) for _ in range(n)]
        assert list(warc.merged_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_url_lists_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [
            ("Bad.example", "l", False, day(2), True), ("bad.example", "l", False, day(3), True), ("bad.example", "l", False, day(5), False),
            ("bad.example", "l", False, day(8), True), ("http://bad.example/ok/", "l", True, day(1), True), (None, "l", False, day(1), True),
            ("other.example", None, None, day(1), True), ("never.example", "l", False, day(1), False),
        ],
        "entry string, list string, allow boolean, changed_at timestamp, added boolean",
    )
    asked = [
        ("http://bad.example/x", 1, False), ("https://WWW.bad.example:80/x?q#f", 2, True), ("http://bad.example", 4, True),
        ("http://bad.example/x", 5, False), ("http://a.b.bad.example/x", 9, True), ("http://bad.example/ok/p/q/r", 9, False),
        ("http://bad.example/okay", 9, True), ("http://notbad.example/", 9, False), ("http://other.example/", 1, True),
        ("http://never.example/", 9, False), (None, 9, False), ("", 9, False), ("http://bad.example/x", 1, False),
    ]
    captures = spark.createDataFrame([(u, day(n), b) for u, n, b in asked], "url string, fetched_at timestamp, want boolean")
    got = url_lists.judge_captures(captures.withColumn("filter", F.lit(1)), changes).collect()
    assert len(got) == len(asked) and all(r["filter"].blocked == r.want for r in got), [r for r in got if r["filter"].blocked != r.want]


def test_url_lists_with_deep_entries(spark):
    then, host = dt.datetime(2024, 1, 1), ".".join("abcdefghij") + ".example"
    changes = spark.createDataFrame(
        [("deep.example/a/b/c/d", False), ("deep.example/a/b/c/d/e/f", True), (host, False)], "entry string, allow boolean"
    ).selectExpr("*", "'l' as list", "timestamp'2024-01-01' as changed_at", "true as added")
    asked = {
        "http://deep.example/a/b/c": None, "http://deep.example/a/b/c/d?q": "deep.example/a/b/c/d",
        "http://deep.example/a/b/c/d/e/": "deep.example/a/b/c/d", "http://deep.example/a/b/c/d/e/f/g": "deep.example/a/b/c/d/e/f",
        f"http://www.{host}/x": host, f"http://{host[2:]}/x": None,
    }
    captures = spark.createDataFrame([(u, then) for u in asked], "url string, fetched_at timestamp")
    got = url_lists.judge_captures(captures, changes).collect()
    assert {r.url: r["filter"].entry for r in got} == asked
    assert [r.url for r in got if r["filter"].blocked] == [r.url for r in got if asked[r.url] in ("deep.example/a/b/c/d", host)]


def test_top_inner_products(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 8)) * rng.integers(1, 4, size=(900, 1))
    vectors[100:400] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (None, [9.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    codes = np.floor(256 * vectors)
    want = []
    for q in range(0, 900, 50):
        scores = codes @ codes[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)]
    got = vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == want
    few = table.where("vec_id in (0, 1, 2)")
    assert vector_search.top_inner_products(few, F.col("vec_id") == 0).count() == 2
    assert vector_search.top_inner_products(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("html, want", [
    ('<h2 id="social-effects">Social effects</h2><p>x</p>', "Social effects\nx"),
    ('<section id="related-work"><h2>Related work</h2></section>', "Related work"),
    ('<section id="search">Search</section>', "Search"),
    ('<p>a <span class="comment"># note</span> b</p>', "a # note b"),
    ('<p>a <span class="ad">buy</span> b</p>', "a\nb"),
    ('<p>a<svg viewBox="0"/>b</p><p>c</p>', "ab\nc"),
    ("<p>a<svg><text>drawn</text></svg>b</p>", "ab"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>", "so x=2 holds"),
    ('<p>a</p><div id="comments">reader</div><div class="related-posts">more</div><section id="comment-list">me too</section>', "a"),
])
def test_article_text_is_kept(html, want):
    blocks = page_text.page_blocks(f"<body><article>{html}</article></body>")
    assert "\n".join(b.text for b in blocks if not b.marked) == want


def test_url_lists_keep_the_callers_columns(spark):
    captures = spark.createDataFrame([("http://a.com/x", 5, "u", "t", "f", "k")], "url string, at int, _u string, _t string, _filter string, key string")
    captures = captures.withColumn("fetched_at", F.timestamp_seconds("at"))
    changes = spark.createDataFrame([("a.com", "l", False, 1, True)], "entry string, list string, allow boolean, at int, added boolean")
    changes = changes.withColumn("changed_at", F.timestamp_seconds("at"))
    judged = url_lists.judge_captures(captures, changes)
    assert judged.columns == [*captures.columns, "filter"]
    row = judged.first()
    assert (row._u, row._t, row._filter, row.key, row.filter.blocked) == ("u", "t", "f", "k", True)
    assert not url_lists.judge_captures(captures, changes.limit(0)).first().filter.blocked
    assert url_lists.judge_captures(captures.limit(0), changes).collect() == []
