"""Main text: exact texts of odd pages, accuracy on labelled pages not trained on, and exact marginals."""

from __future__ import annotations

from itertools import product

import pytest

from costscope.llm import html_text
from costscope.llm.labelled_pages import labelled_pages

LONG = "A sentence of the article that goes on for quite a while, as they do."
PAGES = {
    "plain": (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul>"
              f"</nav><article><h1>Head &amp; line</h1><p><b>{LONG}<br><p>Two \n  words&nbsp;here</article>"
              f"<footer>&copy; us</footer>", f"Head & line\n{LONG}\nTwo words here"),
    "named blocks": (f'<body><div class="ad">Buy this now, it is the best.</div><div class="article-body"><h2>On it</h2>'
                     f'<p>{LONG}</p><div class="advert">Buy that too, it is better.</div><p>{LONG}</p></div>'
                     f'<div class="comments"><p>{LONG}</p></div>', f"On it\n{LONG}\n{LONG}"),
    "sources": (f'<body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><article><p>{LONG}</p><h2>Sources</h2><ul>'
                f'<li><a href="/1">The first report</a></li><li><a href="/2">A second one</a></li><li><a href="/3">Notes</a></li></ul>'
                f'<p>{LONG}</p></article><div class="related"><ul><li><a href=/c>Other news</a></li></ul></div>',
                f"{LONG}\nSources\nThe first report\nA second one\nNotes\n{LONG}"),
    "buttons": (f"<article><p>{LONG}</p><button><div>Buy</div></button><button>Share<p>{LONG}</p><BUTTON class=x>Like</BUTTON>"
                f"<div><button>More</div><p>{LONG}</p></article>", f"{LONG}\n{LONG}\n{LONG}"),
    "null": (None, ""),
    "empty": ("", ""),
    "no text": ("<html><body><div></div></body></html>", ""),
    "cut off": (f"<article><p>{LONG}</p><p>Then it en", f"{LONG}\nThen it en"),
    "stray ends": (f"</div></p><article></li><p>{LONG}</i></p></article></div>", LONG),
    "hidden": (f"<article><style>p{{}}</style><p>{LONG}</p><noscript>Turn it on.</noscript></article>", LONG),
    "twice escaped": (f"<article><p>{LONG} &amp;lt;b&amp;gt; &#65;&#x42;</p></article>", f"{LONG} &lt;b&gt; AB"),
}


@pytest.fixture(scope="module")
def model():
    return html_text.train(labelled_pages())


@pytest.mark.parametrize("name", PAGES)
def test_text_of_odd_pages(model, name):
    html, text = PAGES[name]
    assert html_text.main_text(html, model) == text


def test_deep_and_long_pages(model):
    assert html_text.main_text("<div>" * 5000 + "x", model) in ("", "x")
    text = html_text.main_text(f"<article>{f'<p>{LONG}</p>' * 5000}</article>", model)
    assert text == "\n".join([LONG] * 5000)


def test_blocks_of_pages_not_trained_on(model):
    right = total = 0
    for page in labelled_pages(150, seed=5):
        nodes = html_text.Page(page).nodes
        for node, p in zip(nodes, model.probabilities(nodes)):
            if node.text:
                total += 1
                right += (p >= 0.5) == bool(node.main)
    assert right / total > 0.97


def test_messages_give_the_marginals_of_all_labellings(model):
    nodes = html_text.Page("<body><div class=x><p>One two three.</p></div><aside>Four</aside></body>").nodes
    total, on = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for i, (node, label) in enumerate(zip(nodes, labels)):
            for sign in node.signs if i else ():
                weight *= model.signs.get(sign, 1.0) if label else 1.0
            if i:
                content = model.same[html_text.kind(nodes, i)][labels[node.parent]]
                weight *= content if label else 1 - content
        total += weight
        for i, label in enumerate(labels):
            on[i] += weight * label
    assert model.probabilities(nodes) == pytest.approx([x / total for x in on], rel=1e-6)


def test_pages_table(spark, model):
    rows = [(i, "u", h, "kept") for i, (h, _) in enumerate(PAGES.values())]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.with_main_text(df, model).collect()}
    assert [got[i] for i in range(len(rows))] == [t for _, t in PAGES.values()]
    assert html_text.with_main_text(df.limit(0), model).collect() == []
