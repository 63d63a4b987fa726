"""The article text of made-up pages."""

from __future__ import annotations

import pytest

from amity.llm.main_text import extract_main_text, main_text

STORY = "The bridge, closed since May, opens on Friday."
LATER = "Traffic will be slow at first, the town says."

PAGES = {
    "unclosed tags": (f"<nav><a>Home</a></nav><article><h1>Bridge</h1><p><b>{STORY}<br><p>Ok.</article><footer>&copy; x", f"Bridge\n{STORY}\nOk."),
    "page without an article element": (
        f"<body class='has-sidebar'><header><h1>Daily</h1></header><div class=top><a>a</a> <a>b</a> <a>c</a></div>"
        f"<div id=wrap><div class=story><h2>Bridge</h2><p>{STORY}</p><ul><li>One<li>Two</ul></div>"
        f"<div class=sidebar><p>{LATER * 9}</p></div></div><div>Impressum</div></body>", f"Bridge\n{STORY}\nOne\nTwo"),
    "comments longer than the article": (
        f"<article><p>{STORY}</p></article><section id=comments><article class=comment><p>{LATER * 20}</p></article></section>", STORY),
    "form around the page": (f"<form><div><p>{STORY}</p><p>{LATER}</p></div><input><select><option>No</select></form>", f"{STORY}\n{LATER}"),
    "search form in the article": (f"<article><p>{STORY}</p><form><p>Find, find, find</p></form><p>End</p></article>", f"{STORY}\nEnd"),
    "cookie notice and adverts": (
        f"<div class='cookieConsent'>We, too, use, cookies, you, know.</div><main><p>{STORY}</p><div class=ad>Buy</div>"
        f"<aside>More</aside><p>{LATER}</p></main>", f"{STORY}\n{LATER}"),
    "header inside the article": (f"<article><header><h1>Bridge</h1><p>By A. B.</p></header><p>{STORY}</p></article>", f"Bridge\n{STORY}"),
    "references, white space and scripts": (
        "<p>Fish&nbsp;&amp;\n\t chips &lt;b&gt; &#8364;5<script>var p = '<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --></p>",
        "Fish & chips <b> €5"),
    "text without tags": ("just, text", "just, text"),
    "inline tags don't split words": (f"<p>{STORY} un<i>believ</i>able</p>", f"{STORY} unbelievable"),
    "links in running text stay": (f"<p>{STORY} <a href=x>More</a></p><p><a href=y>Only a link</a></p>", f"{STORY} More\nOnly a link"),
    "only a menu": ("<nav><ul><li><a>Home</a></li></ul></nav>", ""),
    "stray end tags": (f"</div></p><div><p>{STORY}</p></b></span></div></article>", STORY),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_only(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_very_long_and_deep_pages():
    assert main_text("<article>" + f"<p>{STORY}</p>" * 20_000 + "</article>") == "\n".join([STORY] * 20_000)
    assert main_text("<div>" * 20_000 + STORY) == STORY


def test_every_row_gets_a_text(spark):
    html = PAGES["unclosed tags"][0]
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", html, "x"), (3, "u", html, "x"), (None, "u", "<p>é", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    article = PAGES["unclosed tags"][1]
    expected = [(1, "u", "", 0), (2, None, "", 0), *[(3, "u", article, len(article))] * 2, (None, "u", "é", 1)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
