"""Web pages with labelled blocks, for training the main-text model.

The pages are put together by rule from the layouts that publishing systems
commonly produce. ``data-main`` says whether an element holds main text ("1")
or surroundings ("0"); what lies inside follows it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

CONTENT = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
           '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post entry">{}</div>',
           '<div class="article-body">{}</div>', '<section class="story text">{}</section>', "<div>{}</div>",
           '<article class="post"><div class="body">{}</div></article>', "<table><tr><td>{}</td></tr></table>"]
SURROUNDINGS = [
    "<nav><ul>{links}</ul></nav>", '<div class="menu"><ul>{links}</ul></div>', '<ul id="navigation">{links}</ul>',
    '<div role="navigation" class="breadcrumbs">{links}</div>', "<header><p>{short}</p><ul>{links}</ul></header>",
    '<div class="header top"><p>{short}</p></div>', "<footer>&copy; {short}</footer>", "<footer><p>{long}</p></footer>",
    '<div id="footer"><p>{short}</p><ul>{links}</ul></div>', "<aside><h3>{short}</h3><p>{long}</p></aside>",
    '<div class="sidebar widget"><h4>{short}</h4><ul>{links}</ul></div>', '<div class="ad">{short}.</div>',
    '<div class="ad">{long}</div>', '<div class="ads advert sponsored"><p>{long}</p></div>', '<div id="banner">{long}</div>',
    '<div class="promo promotion"><p>{long}</p></div>', '<div class="cookie notice consent"><p>{long}</p></div>',
    '<div role="alert" class="notice warning">{long}</div>', "<form><p>{short}</p><label>{short}</label></form>",
    '<div class="newsletter subscribe signup"><form><p>{long}</p></form></div>',
    '<section class="comments" id="comments"><h3>{short}</h3><article class="comment"><p>{long}</p></article></section>',
    '<div class="comment reply"><p>{long}</p><p>{long}</p></div>', '<div class="related recommended"><ul>{links}</ul></div>',
    '<div class="share social"><ul>{links}</ul></div>', '<div role="complementary"><p>{long}</p></div>',
    '<div class="login search"><form>{short}</form></div>', '<div class="tags meta"><ul>{links}</ul></div>',
]
BODY = ["<p>{long}</p>", "<p>{long}</p>", "<p>{long}</p>", "<p>{short}.</p>", "<p>{short}</p>", "<h2>{short}</h2>",
        "<ul><li>{short}</li><li>{long}</li></ul>", "<ol><li>{long}</li></ol>", "<blockquote><p>{long}</p></blockquote>",
        "<pre>{short}</pre>", "<table><tr><th>{short}</th><td>{short}</td></tr></table>",
        "<figure><figcaption>{short}</figcaption></figure>", "<div>{long}</div>", "<section><h3>{short}</h3><p>{long}</p></section>",
        '<p>{long} <a href="#">{short}</a> {short}.</p>', "<dl><dt>{short}</dt><dd>{long}</dd></dl>", "<header><h1>{short}</h1></header>",
        "<h2>{short}</h2><ul>{links}</ul>", "<ul>{links}</ul>", "<ol>{links}</ol>", '<ol class="references sources">{links}</ol>',
        '<p><a href="#">{short}</a></p>', "<div><p>{long}</p></div>", "<div><p>{short}.</p><p>{long}</p></div>", "<div></div>"]

WRAPPERS = ["", ' class="wrapper"', ' class="container"', ' id="page"', ' id="site" class="outer"', ' class="row"']


def _fill(pattern: str, rnd: random.Random) -> str:
    def text(least: int, most: int) -> str:
        return " ".join("w" * rnd.randint(2, 9) for _ in range(rnd.randint(least, most)))

    while "{short}" in pattern:
        pattern = pattern.replace("{short}", text(1, 6), 1)
    while "{long}" in pattern:
        pattern = pattern.replace("{long}", text(8, 70) + ".", 1)
    return pattern.replace("{links}", "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(rnd.randint(3, 8))))


def _marked(pattern: str, main: int) -> str:
    return pattern.replace(">", f' data-main="{main}">', 1)


def labelled_pages(pages: int = 1000, seed: int = 11) -> Iterator[str]:
    """``pages`` pages, the same ones for the same ``seed``."""
    rnd = random.Random(seed)
    for _ in range(pages):
        inside = ["<h1>{short}</h1>"] * (rnd.random() < 0.8) + [rnd.choice(BODY) for _ in range(rnd.randint(1, 9))]
        if rnd.random() < 0.3:
            inside.insert(rnd.randint(1, len(inside)), _marked(rnd.choice(SURROUNDINGS), 0))
        content = _marked(rnd.choice(CONTENT), 1).replace("{}", "".join(inside))
        around = [_marked(rnd.choice(SURROUNDINGS), 0) for _ in range(rnd.randint(2, 6))]
        cut = rnd.randint(0, len(around))
        body = "".join([*around[:cut], content, *around[cut:]])
        for _ in range(rnd.choice([0, 0, 1, 2])):
            body = f'<div{rnd.choice(WRAPPERS)}>{body}</div>'
        yield _fill(f"<html><body>{body}</body></html>", rnd)
