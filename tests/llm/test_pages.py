"""URL rules and main-text extraction on small pages made up for the tests."""

import fnmatch
import random
import time
from itertools import product

import pytest

from valuetrail.llm.html_text import extract_main_text, main_text, minimum_cut
from valuetrail.llm.url_rules import GlobAutomaton, judge_urls


def test_automaton_agrees_with_plain_globbing():
    rng = random.Random(1)
    patterns = ["*", "", "a*", "*b", "a?c*", "*ab*ba*", "abc" * 30 + "*", "?"]
    texts = ["", "abc" * 30, *("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(300))]
    found = GlobAutomaton(patterns).matches(texts)
    assert found.tolist() == [[fnmatch.fnmatchcase(t, p) for p in patterns] for t in texts]


def test_longest_rule_wins(spark):
    urls = {
        "http://EXAMPLE.com/en/1?x": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://a.net/fr/#x": ("net/fr/", "block"),
        "http://a.net": (None, "allow"),
        "http://casino.org/": (None, "block"),
        "http://my.casino-x.org": (None, "block"),
        "http://a.org/casino/adult-education": (None, "allow"),
        "http://web.archive.org/web/2020/http://www.foo.com/x": (None, "allow"),
        "https://a.org/b.net/es/": (None, "allow"),
        "https://a.b.net/es/c.com/": ("net/es/", "block"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()] == list(urls.values())


def test_cut_costs_the_least():
    rng = random.Random(2)
    for _ in range(40):
        scores = [rng.randint(-9, 9) for _ in range(6)]
        edges = [(i, j, rng.randint(1, 5)) for i in range(6) for j in range(i) if rng.random() < 0.5]

        def cost(labels):
            wrong = sum(abs(s) for s, keep in zip(scores, labels) if s and (s > 0) != keep)
            return wrong + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(minimum_cut(scores, edges)) == min(map(cost, product([False, True], repeat=6)))


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header>Top</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1>
    <p>One  <b>two</b>\n three<br>four<p>&#233;.</article><div id="comments"><p>A long reply, with words.</p></div>
    <aside>Side</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & line\nOne two three four\né."
    rows = extract_main_text(spark.createDataFrame([(1, None, None), (2, "", "")], "page_id long, url string, html string"))
    assert [(r.text, r.n_chars) for r in rows.collect()] == [("", 0), ("", 0)]


def test_text_without_an_article_element():
    prose = "This is a long paragraph, with commas, and it goes on for quite some words to read. " * 2
    page = f"<div><a href=x>Home</a></div><div><p>{prose}</p><p>Short.</p><p>{prose}</p></div><div><a href=y>More</a></div>"
    assert main_text(page).split("\n") == [prose.strip(), "Short.", prose.strip()]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="home right-sidebar"><article><p>Text.</p></article></body>',
        '<body class="sidebar"><main id="menu"><p>Text.</p></main></body>',
        '<div id="page" class="has-footer"><article class="post share-enabled"><p>Text.</p></article></div>',
        '<div class="sidebar"><p>Side.</p><article><p>Text.</p></article><p>Side.</p></div>',
        '<form id="all"><article><p>Text.</p></article></form>',
        '<article><p>Text.</p></article><div id="comments"><article><p>A reply.</p></article></div>',
        '<article title="class=ad"><div data-class="ad">Text.</div></article><nav><article>Side.</article></nav>',
    ],
)
def test_names_of_side_parts_do_not_hide_the_article(page):
    assert main_text(page) == "Text."


@pytest.mark.parametrize(
    "part",
    [
        '<p class="notice">x</p><p>rest</p>',
        '<p class="notice">x<p>rest</p>',
        '<p class="notice">x<div>rest</div>',
        '<ul><li class="ad">x</li><li>rest</li></ul>',
        '<ul><li class="ad">x<ul><li>y</li></ul>x<li>rest</ul>',
        '<table><tr><td class="ad">x</td><td>rest</td></tr></table>',
        '<table><tr class="ad"><td>x<tr><td>rest</table>',
        '<dl><dt class="ad">x</dt><dd>rest</dd></dl>',
        '<hr class="ad">rest',
    ],
)
def test_text_after_a_notice_in_an_article_stays(part):
    assert main_text(f"<article><p>start</p>{part}<p>end</p></article>") == "start\nrest\nend"


@pytest.mark.parametrize(
    "name",
    "commentlist reader-comments comment-thread post-comments cookie-banner cookie-notice ad-container share-buttons "
    "newsletter-signup promo-box side-menu ads site_footer sidebar related-posts comments-area".split(),
)
def test_side_parts_inside_an_article_go(name):
    page = f'<article><p>Text.</p><div class="x {name}"><p>A part, with words, to leave out.</p></div><p>End.</p></article>'
    assert main_text(page) == "Text.\nEnd."


@pytest.mark.parametrize("name", "has-sidebar no-comments share-enabled menuitem-page address adapter notice-of-change".split())
def test_names_with_other_words_are_harmless(name):
    assert main_text(f'<article><div class="{name}">Text.</div></article>') == "Text."


@pytest.mark.parametrize("wrap", ["{}", "<article>{}</article>", "<div>{}</div>" * 2])
def test_very_long_pages_take_seconds(wrap):
    prose = "This is a long paragraph, with commas, and it goes on for quite some words to read."
    parts = [f"<p>{prose}</p>" if i % 3 else "<div><a href=x>Next</a></div>" for i in range(50_000)]
    start = time.perf_counter()
    assert main_text(wrap.format("".join(parts), "")).count(prose) == 33_333
    assert time.perf_counter() - start < 30


def test_empty_table_of_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).count() == judge_urls(pages).count() == 0
