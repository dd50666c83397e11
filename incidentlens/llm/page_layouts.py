"""Labelled web pages in common layouts, from which the main-text model learns by default.

Pages are put together by rule from the parts below and filled with invented words. An attribute
``data-main`` tells what is main text.
"""

from __future__ import annotations

import random
import re

#: Where the article stands; {} is its content and ~ an invented name. Without an element of its own,
#: each of its parts is labelled.
ARTICLES = (
    "<article data-main=1>{}</article>",
    "<main><article data-main=1>{}</article></main>",
    "<main data-main=1>{}</main>",
    '<div class="container"><div id="content" data-main=1>{}</div></div>',
    '<div class="page"><div class="post-content entry" data-main=1>{}</div></div>',
    '<div id="main" data-main=1><div class="article-body story text">{}</div></div>',
    '<section class="article" data-main=1>{}</section>',
    '<article class="post" data-main=1><header><h1>#2</h1></header><div class="entry-content body">{}</div></article>',
    "<div><div data-main=1>{}</div></div>",
    "<div data-main=1>{}</div>",
    "<div class='~' data-main=1>{}</div>",
    "<div class='~'><section id='~' data-main=1>{}</section></div>",
    "<table><tr><td data-main=0><ul><li><a href='/a'>#1</a><li><a href='/b'>#1</a><li><a href='/c'>#1</a></ul><td data-main=1>{}</table>",
    "<table><tr><td data-main=0><a href='/a'>#1</a> <a href='/b'>#1</a><td data-main=1>{}<td data-main=0><a href='/c'>#1</a></table>",
    "{}",
    "{}",
    "{}",
)
#: Parts of an article; # and a number stand for so many groups of words.
PARTS = (
    "<p>#9</p>", "<p>#5</p>", "<p>#20</p>", "<p>#1</p>", "<p><b>#6<br><p>#8</p>", "<p>#4 <a href='/x'>#1</a> #5</p>", "<h2>#1</h2>", "<h3>#1</h3>",
    "<ul><li>#2</li><li>#3</li></ul>", "<ol><li>#4<li>#2</ol>", "<blockquote><p>#6</p></blockquote>", "<pre>#3</pre>", "<div>#7</div>", "<section><h2>#1</h2><p>#9</p></section>",
    "<table><tr><th>#1<td>#1</tr></table>", "<figure><img src=x><figcaption>#2</figcaption></figure>", "<dl><dt>#1<dd>#3</dl>",
)
#: What else stands on pages, outside of articles and sometimes inside.
OTHERS = (
    "<nav><ul><li><a href='/a'>#1</a></li><li><a href='/b'>#1</a></li></ul></nav>",
    "<nav class='toc breadcrumb'><a href='/a'>#1</a> <a href='/b'>#1</a></nav>",
    "<div class='menu navigation' role='navigation'><ul><li><a href='/a'>#1</a></li><li><a href='/b'>#1</a></li></ul></div>",
    "<ul class='nav menu'><li><a href='/a'>#1</a><li><a href='/b'>#1</a></ul>",
    "<aside><h3>#1</h3><p>#5</p></aside>", "<aside class='sidebar'><ul><li><a href='/a'>#2</a></li></ul><p>#7</p></aside>", "<div class='sidebar widget' id='sidebar'><h3>#1</h3><p>#6</p></div>",
    "<div class='ad'>#4</div>", "<div class='ads advert advertisement'><p>#5</p></div>", "<div class='sponsored promo banner'><p>#6</p></div>", "<p class='ad promo'>#3</p>",
    "<div class='cookie-notice consent' id='cookies'><p>#8</p><button>#1</button></div>", "<div class='notice popup modal' role='dialog alert'><p>#5</p></div>", "<div class='cookie-banner gdpr'>#7</div>",
    "<form><label>#1</label><input name=x><button>#1</button></form>", "<form class='search newsletter subscribe signup'><p>#4</p><select><option>#1<option>#1</select><input></form>",
    "<div class='newsletter subscribe signup'><h3>#1</h3><p>#4</p></div>",
    "<section class='comments' id='comments'><h2>#1</h2><article class='comment'><p>#9</p></article><article class='comment'><p>#5</p></article></section>",
    "<div id='comments' class='comment-list replies'><div class='comment reply'><p>#12</p></div><div class='comment'><p>#6</p></div></div>", "<ol class='comments discussion'><li class='comment'><p>#7</p></li></ol>",
    "<div class='~'><a href='/a'>#1</a> <a href='/b'>#1</a> <a href='/c'>#1</a></div>", "<ul><li><a href='/a'>#1</a></li><li><a href='/b'>#1</a></li><li><a href='/c'>#1</a></li></ul>",
    "<div class='related recommended share social'><h3>#1</h3><ul><li><a href='/a'>#2</a></li></ul></div>", "<div hidden><p>#6</p></div>", "<noscript><p>#4</p></noscript>",
)
HEADERS = ("<header><a href='/'>#1</a><p>#2</p></header>", "<div class='header masthead' id='header'><p>#2</p></div>", "<header class='site-header' role='banner'><h1>#1</h1><nav><a href='/'>#1</a></nav></header>", "")
FOOTERS = ("<footer>&copy; #3</footer>", "<footer><p>#6</p><a href='/x'>#1</a></footer>", "<div class='footer copyright' id='footer' role='contentinfo'><p>#5</p></div>", "")
#: Words in the class, id or role of what is not main text.
OTHER_NAMES = frozenset(re.findall(r"[a-z]+", " ".join(re.findall(r"""(?:class|id|role)=["']?([^"'>]*)""", " ".join(OTHERS + HEADERS + FOOTERS)))))


def labelled_pages(n: int = 600, seed: int = 1) -> list[str]:
    """``n`` pages, the same for the same seed."""
    pick = random.Random(seed)

    invented = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9)))

    def filled(part: str) -> str:
        part = re.sub("~", lambda _: invented(), part)
        before, *rest = part.split("#")
        for x in rest:
            digits = len(x) - len(x.lstrip("0123456789"))
            words = (invented() for _ in range(int(x[:digits]) * pick.randint(1, 6)))
            before += " ".join(words) + x[digits:]
        return before

    def labelled(part: str, label: int) -> str:
        name, rest = re.match(r"<(\w+)(.*)", part, re.S).groups()
        return f"<{name} data-main={label}{rest}"

    pages = []
    for _ in range(n):
        parts = ["<h1>#2</h1>"] * pick.randint(0, 1) + pick.choices(PARTS, k=pick.choice((1, 1, 2, 3, 6, 12)))
        for _ in range(pick.choice((0, 0, 1, 2))):
            parts.insert(pick.randint(0, len(parts)), labelled(pick.choice(OTHERS), 0))
        around = [labelled(pick.choice(OTHERS), 0) for _ in range(pick.randint(0, 4))]
        article = pick.choice(ARTICLES)
        if article == "{}":
            parts = [part if "data-main" in part else labelled(part, 1) for part in parts]
        around.insert(pick.randint(0, len(around)), article.format("".join(parts)))
        pages.append(filled("<html><body>" + pick.choice(HEADERS) + "".join(around) + pick.choice(FOOTERS) + "</body></html>"))
    return pages
