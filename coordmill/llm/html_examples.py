"""Labelled pages for training the main-text model.

Pages are put together from the ways in which sites commonly mark up an article
and what surrounds it.  Their words are drawn at random, so the model learns
from structure and from the shape of a text, not from its topic.
"""

from __future__ import annotations

import random

#: Containers of the article, from most to least explicit.
ARTICLE = ["article", "article", "main", "main><article", 'div class="article-body"', 'div class="post-content"',
           'div class="post"', 'div class="article"', 'div id="content"', 'div id="main"', 'div class="entry"',
           'div class="blog-post"><div class="body"', 'div class="story text"', "section", "div"]

#: Containers of what isn't article text, by what they hold.
AROUND = {
    "menu": ["nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', 'div class="breadcrumbs"'],
    "header": ["header", 'div id="header"', 'div class="masthead"', 'div class="site-header"'],
    "footer": ["footer", 'div id="footer"', 'div class="copyright"', 'div class="site-footer"'],
    "sidebar": ["aside", 'div id="sidebar"', 'div class="widget"', 'div class="related-posts"',
                'div class="recommended"', 'section class="related"'],
    "notice": ['div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div class="alert"',
               'div class="newsletter"', 'div class="popup"', 'div role="alert"', 'p class="notice"',
               'div class="banner"', 'dialog'],
    "advert": ['div class="ad"', 'div class="advert"', 'div id="ads"', 'div class="advertisement"',
               'div class="sponsored"', 'div class="promo"', 'p class="ad"', 'aside class="ad"'],
    "form": ["form", 'form class="search"', 'div class="login"><form'],
    "comments": ['section class="comments"', 'div id="comments"', 'ol class="comment-list"',
                 'div class="comment"', 'div class="responses"', 'div class="discussion"',
                 'section id="comments"><article class="comment"'],
}


def _words(draw: random.Random, n: int) -> str:
    make = lambda: "".join(draw.choice("aeiou") + draw.choice("bcdfglmnprstv") for _ in range(draw.randint(1, 4)))
    text = " ".join(make() + draw.choice(["", "", "", "", ",", ". "]) for _ in range(n)).strip()
    return text.capitalize() + draw.choice([".", ".", ".", ""])


def _wrapped(opening: str, inside: str) -> str:
    tags = opening.split("><")
    return "".join(f"<{t}>" for t in tags) + inside + "".join(f"</{t.split()[0]}>" for t in reversed(tags))


def _around(draw: random.Random, kind: str) -> str:
    link = lambda: f'<a href="/{draw.randint(1, 99)}">{_words(draw, draw.randint(1, 3))}</a>'
    if kind == "menu" or (kind == "sidebar" and draw.random() < 0.5):
        inside = "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 7)))
        inside = inside if draw.random() < 0.5 else f"<ul>{inside}</ul>"
    elif kind == "form":
        inside = f"<label>{_words(draw, 2)}</label><input name=q><button>{_words(draw, 1)}</button>"
    elif kind == "footer":
        inside = draw.choice(["&copy; ", "", ""]) + _words(draw, draw.randint(2, 12)) + draw.choice(["", link()])
    elif kind == "comments":
        inside = "".join(f"<{t}>{_words(draw, draw.randint(2, 50))}</{t}>"
                         for t in draw.choices(["p", "li", "div"], k=draw.randint(1, 4)))
    elif kind == "header":
        inside = draw.choice([f"<h1>{_words(draw, 2)}</h1>", f"<p>{_words(draw, 4)}</p>", link()])
    else:
        inside = _words(draw, draw.randint(2, 25))
        inside = inside if draw.random() < 0.5 else f"<p>{inside}</p>"
    return _wrapped(draw.choice(AROUND[kind]), inside)


def _article(draw: random.Random) -> list[str]:
    parts = []
    if draw.random() < 0.8:
        title = f"<h1>{_words(draw, draw.randint(2, 10))}</h1>"
        parts.append(title if draw.random() < 0.8 else f"<header>{title}</header>")
    for _ in range(draw.randint(1, 9)):
        size = draw.choice([1, 3, 8, 20, 40, 90])
        tag = draw.choices(["p", "h2", "li", "blockquote", "td", "pre", "figcaption", "div"],
                           [20, 3, 3, 1, 1, 1, 1, 2])[0]
        text = _words(draw, size)
        if draw.random() < 0.2:
            text = f"{text} <a href=x>{_words(draw, 2)}</a> {_words(draw, 4)}"
        parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>",
                      "figcaption": f"<figure><img src=x><figcaption>{text}</figcaption></figure>"}
                     .get(tag, f"<{tag}>{text}</{tag}>"))
    return parts


def labelled_pages(n: int = 400, seed: int = 5) -> list[list[tuple[str, bool]]]:
    """Pages as fragments in page order, each with whether it is article text.

    Containers that hold fragments of both kinds are fragments without text.
    """
    draw, pages = random.Random(seed), []
    outside = [k for k in AROUND]
    for _ in range(n):
        opening = draw.choice(ARTICLE)
        inner = [(x, True) for x in _article(draw)]
        for kind in ("advert", "notice", "form", "sidebar", "comments"):
            if draw.random() < 0.2:
                at = len(inner) if kind == "comments" else draw.randint(0, len(inner))
                inner.insert(at, (_around(draw, kind), False))
        before = [(_around(draw, k), False) for k in draw.sample(["menu", "header", "notice", "advert"], draw.randint(0, 3))]
        after = [(_around(draw, k), False) for k in draw.sample(outside, draw.randint(0, 3))]
        tags = opening.split("><")
        page = [*before, ("".join(f"<{t}>" for t in tags), False), *inner,
                ("".join(f"</{t.split()[0]}>" for t in reversed(tags)), False), *after]
        pages.append([("<!DOCTYPE html><html><head><title>x</title></head><body>", False), *page])
    return pages
