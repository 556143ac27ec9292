"""Made-up page layouts for training the block labeller.

The pages of a crawl carry no labels, but the ways in which sites mark up menus,
adverts or comments are few.  Layouts are put together from these at random and
filled with text from real pages, so the label of each block is known.
"""

from __future__ import annotations

import random

#: Opens a block of main text in a made-up page; removed before the network reads it.
MAIN_MARK = "\x01"

MAIN = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"',
        'div class="entry-content"', 'section class="story"', 'div class="article-text"', "div")
#: Short items, mostly links.
LISTS = ("nav", 'ul class="menu"', 'div class="navbar"', 'div id="navigation"', 'div class="breadcrumbs"',
         'div class="share social"', 'div class="tags"', 'div role="navigation"', 'div class="pagination"')
#: What stands around or between the main text.
ASIDES = (
    "header", 'div class="site-header"', 'div id="masthead"', 'div class="header"',
    "footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"',
    "aside", 'div class="sidebar"', 'div class="widget"', 'div class="related"', 'div role="complementary"',
    'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"',
    'div class="promo"', 'div class="banner"', 'div class="cookie-notice"', 'div class="notice"',
    'div class="consent"', 'div class="alert"', 'div class="newsletter"', 'div class="popup"', 'div class="modal"',
    "dialog", "form", "fieldset", 'div class="login"', 'div class="search"', 'div class="subscribe"',
    'div class="comments"', 'section id="comments"', 'div class="comment"', 'ol class="comment-list"',
    'div class="discussion"', 'div class="replies"', 'div id="disqus-thread"')


def _element(opening: str, content: str) -> str:
    return f"<{opening}>{content}</{opening.split()[0]}>"


def made_up_page(texts: list[str], rng: random.Random) -> str:
    def words(low: int, high: int) -> str:
        found = rng.choice(texts).split()
        start = rng.randrange(len(found))
        return " ".join(found[start:start + rng.randint(low, high)])

    def menu() -> str:
        items = (_element("li", _element('a href="#"', words(1, 3))) for _ in range(rng.randint(2, 7)))
        return _element(rng.choice(LISTS), _element("ul", "".join(items)))

    def other() -> str:
        kind = rng.choice(("p", "div", "span", "li", "label", "h3"))
        parts = (_element(kind, words(1, 40)) for _ in range(rng.randint(1, 4)))
        return _element(rng.choice(ASIDES), "".join(parts))

    def main_block() -> str:
        kind = rng.choice(("p",) * 9 + ("h2", "li", "blockquote", "td", "pre", "div"))
        return _element(kind, MAIN_MARK + words(1, rng.choice((4, 30, 120))))

    def some(make, most: int) -> list[str]:
        return [make() for _ in range(rng.randint(0, most))]

    title = _element(rng.choice(("h1", "h1", "h2")), MAIN_MARK + words(2, 12))
    inside = [main_block() for _ in range(rng.randint(1, 12))]
    for extra in some(other, 2) if rng.random() < 0.5 else []:
        inside.insert(rng.randint(0, len(inside)), extra)
    page = [*some(other, 2), *some(menu, 2), *some(other, 2), _element(rng.choice(MAIN), title + "".join(inside)),
            *some(other, 3), *some(menu, 1)]
    return "".join(page)
