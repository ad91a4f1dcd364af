import random

import pytest

from weathervane.llm.main_text import extracted_pages, main_text

LONG = "This paragraph is long enough to count, with a comma or two, and says something."
AROUND = (
    '<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, '
    'many of them, all of the time, and you agree.</div><div id="ad-top">Buy this, buy that, buy it all now today.</div>'
)
AFTER = (
    '<aside>Other stories, which you may like, are here.</aside><form><p>Sign up, please, for our long letter.</p></form>'
    f'<div class="comments"><p>{LONG}</p></div><footer><p>All rights reserved, 2026, everywhere.</p></footer>'
)
CASES = {
    "article": f'<article><h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p><ul><li>one<li>two</ul></article>',
    "plain": f'<div class="content"><h1>Title &amp; more</h1><p>{LONG}<p>Short.<ul><li>one</li><li>two</li></ul></div>',
    "nested": f'<main><h1>Title &amp; more</h1><div><p>{LONG}</p></div><div><p>Short.</p><ul><li>one</li><li>two</li></ul></div></main>',
}


@pytest.mark.parametrize("kind", CASES)
def test_article_without_its_surroundings(kind):
    page = f'<html><head><title>T</title><script>var t="</p>";</script></head><body>{AROUND}{CASES[kind]}{AFTER}</body></html>'
    assert main_text(page) == f"Title & more {LONG} Short. one two"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_sections_far_below_the_article_stay(tag):
    short = "<section><p>Short.</p></section><ul><li>one</li></ul><table><tr><td>two</td></tr></table><blockquote>three</blockquote>"
    links = '<p><a href="/a">More of this</a> <a href="/b">and that</a></p>' if tag == "div" else ""
    page = f"<{tag}><h1>Title</h1><div><section>{f'<p>{LONG}</p>' * 9}</section>{short}</div>{links}</{tag}>"
    assert main_text(f"<body>{AROUND}{page}{AFTER}</body>") == f"Title {f'{LONG} ' * 9}Short. one two three"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content has-sidebar"><article><h1>Title</h1><p>{LONG}</p></article></div>',
        f'<div class="sidebar"><article><h1>Title</h1><p>{LONG}</p></article></div>',
        f'<article><header class="entry-header"><h1>Title</h1></header><p>{LONG}</p></article>',
        f'<div><div class="entry-header"><h1>Title</h1></div><p>{LONG}</p></div>',
        f'<div><h1><a href="/here">Title</a></h1><p>{LONG}</p></div>',
        f'<div><div class="top"><h2><a href="/here">Title</a></h2></div><div><p>{LONG}</p></div></div>',
    ],
)
def test_wrappers_and_titles_stay(page):
    assert main_text(f"<body>{AROUND}{page}{AFTER}</body>") == f"Title {LONG}"


def test_made_pages_give_exactly_their_article():
    rng = random.Random(8)
    for _ in range(300):
        kept, parts = ["Title"], [rng.choice(["<h1>Title</h1>", '<header class="header"><h1>Title</h1></header>'])]
        for i in range(rng.randint(1, 12)):
            text = f"{LONG} {i}" * rng.randint(1, 3)
            block, shown = rng.choice(
                [
                    (f"<p>{text}</p>", text),
                    (f"<section class='with-ads'><h2>Part {i}</h2><p>{text}</section>", f"Part {i} {text}"),
                    (f"<ul><li>{i}<li><b>two</b>, three</ul>", f"{i} two, three"),
                    (f"<div><blockquote>{text}</blockquote></div>", text),
                    (f"<table><tr><td>{i}<td>b</table>", f"{i} b"),
                    ("<aside>Not this, dear reader, not at all.</aside><script>let a = 1</script>", ""),
                    ('<div class="share-buttons"><p>Tell all of your friends, today.</p></div>', ""),
                ]
            )
            parts.append(block)
            kept.append(shown)
        page = f"<article>{''.join(parts)}</article>"
        for _ in range(rng.randint(0, 4)):
            page = f"<div class='{rng.choice(['wrap', 'has-sidebar', 'no-comments page', ''])}'>{page}</div>"
        assert main_text(f"<html><body>{AROUND}{page}{AFTER}</body></html>") == " ".join(filter(None, kept))


def test_spaces_and_broken_markup():
    page = f"<article><h1>A</h1><p><b>B\n  <i>c</i>d &lt;e&gt;&nbsp;f<br>g<p>{LONG}<script>x</script> end</p></b><p>cut o"
    assert main_text(page) == f"A B cd <e> f g {LONG} end cut o"
    assert [main_text(x) for x in (None, "", "just text", "<p>", "<div><p>Hi.</p></div>")] == ["", "", "just text", "", "Hi."]


def test_very_deep_and_long_pages():
    assert main_text("<div>" * 20000 + LONG + "</div>" * 20000) == LONG
    text = main_text("<article>" + f"<p>{LONG}</p>" * 20000 + "</article>")
    assert len(text) == (len(LONG) + 1) * 20000 - 1


def test_every_page_has_a_row(spark):
    rows = [(1, "u", f"<article><p>{LONG}é</p></article>"), (1, "u", None), (None, None, "")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extracted_pages(pages).collect()), key=str)
    assert got == [(1, "u", "", 0), (1, "u", f"{LONG}é", len(LONG) + 1), (None, None, "", 0)]
    assert extracted_pages(pages.limit(0)).count() == 0
