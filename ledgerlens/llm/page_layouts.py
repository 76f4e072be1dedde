"""Web pages composed from common layouts, with known main text, to fit page models on.

Each page puts an article among the usual surroundings: menus, headers, footers, sidebars,
adverts, notices, forms, share links and reader comments. Every region comes in several
forms, with elements that name their role or with plain ones marked by attributes. On some
pages no element tells its role: all are plain, or marked by generated names. All words are
invented; words of the article hold a marker that no other text holds.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MARKER = "qj"


class _Composer:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pauses = 0.3           # share of words before a comma or full stop on the current page
        self.nameless = ""          # how the current page marks its elements, if not by their role

    def words(self, low: int, high: int, marker: str = "") -> str:
        pick = self.rng.choice
        found = []
        for _ in range(self.rng.randint(low, high)):
            word = "".join(pick("aeiounrstlm") for _ in range(self.rng.randint(1, 9)))
            found.append(word + (pick(",.") if self.rng.random() < self.pauses else ""))
        if marker:
            found[self.rng.randrange(len(found))] += marker
        return " ".join(found)

    def tag(self, names: str, kinds: str, inner: str) -> str:
        """An element named for its role, a plain one marked by an attribute, or at times neither."""
        rng = self.rng
        if self.nameless:
            code = "".join(rng.choices("0123456789bcdfghjkxz", k=5))
            return f"<div>{inner}</div>" if self.nameless == "plain" else f'<div class="{rng.choice("acsx")}-{code}">{inner}</div>'
        if rng.random() < 0.08:
            return f"<div>{inner}</div>"
        if names and rng.random() < 0.5:
            name, mark = rng.choice(names.split()), rng.choice(["", "", f' class="{rng.choice(kinds.split())}"'])
        else:
            name = rng.choice(["div", "div", "section"])
            prefix = rng.choice(["", "", "", "site-", "page-", "main-", "c-"])
            mark = f' {rng.choice(["class", "id"])}="{prefix}{rng.choice(kinds.split())}"'
        return f"<{name}{mark}>{inner}</{name}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 3)}</a>' for i in range(self.rng.randint(low, high))]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.rng.choice([" ", " | ", ""]).join(items)

    def text(self) -> str:
        """Text outside the article: bare, or in a few paragraphs, short or long."""
        if self.rng.random() < 0.5:
            return self.words(1, 30)
        return "".join(f"<p>{self.words(2, 40)}</p>" for _ in range(self.rng.randint(1, 4)))

    def article(self) -> str:
        rng, blocks = self.rng, []
        divided = rng.random() < (0.3 if self.nameless else 0.05)
        if rng.random() < 0.85:
            level = rng.choice(["h1", "h1", "h2"])
            blocks.append(f"<{level}>{self.words(1, 12, MARKER)}</{level}>")
        # Where nothing tells its role, an article is known by its length.
        count, least = ([3, 5, 8, 15, 40], 8) if self.nameless else ([1, 1, 2, 3, 5, 8, 15, 40], 1)
        for _ in range(rng.choice(count)):
            kind, text = rng.random(), self.words(least, least + rng.choice([1, 7, 59, 199]), MARKER)
            if kind < 0.75:
                blocks.append(f"<div>{text}</div>" if divided else
                              f"<p>{text}" + rng.choice(["</p>", "</p>", "</p>", ""]))
            elif kind < 0.82:
                blocks.append(f"<p><b>{text}<br>")
            elif kind < 0.88:
                blocks.append(f"<h2>{text}</h2>")
            elif kind < 0.93:
                items = "".join(f"<li>{self.words(1, 12, MARKER)}</li>" for _ in range(rng.randint(2, 6)))
                blocks.append(f"<ul>{items}</ul>")
            elif kind < 0.96:
                blocks.append(f"<blockquote>{text}</blockquote>")
            else:
                blocks.append(f"<table><tr><td>{text}</td><td>{self.words(1, 4, MARKER)}</td></tr></table>")
        if rng.random() < 0.15:
            extra = rng.choice([self.advert, self.share])()
            blocks.insert(rng.randrange(len(blocks) + 1), extra)
        if len(blocks) > 1 and rng.random() < 0.15:
            # The title stands in a part of its own.
            blocks = [f"<div>{blocks[0]}</div>", f'<div>{"".join(blocks[1:])}</div>']
        inner = "".join(blocks)
        if rng.random() < 0.3:
            inner = self.tag("", "content body text entry story prose", inner)
        return self.tag("article article main", "article post content main entry story blog", inner)

    def menu(self) -> str:
        return self.tag("nav", "nav menu navbar navigation breadcrumb pagination", self.links(2, 12))

    def header(self) -> str:
        inner = self.rng.choice([self.words(1, 6), f"<h1>{self.words(1, 5)}</h1>", self.text()])
        return self.tag("header", "header masthead topbar banner", inner + self.rng.choice(["", self.menu()]))

    def footer(self) -> str:
        return self.tag("footer footer", "footer copyright legal bottom",
                        self.rng.choice(["&copy; ", ""]) + self.text() + self.rng.choice(["", self.links(1, 6)]))

    def sidebar(self) -> str:
        return self.tag("aside", "sidebar widget related recommended popular trending",
                        f"<h3>{self.words(1, 3)}</h3>" + self.rng.choice([self.links(2, 9), self.text()]))

    def advert(self) -> str:
        return self.tag("", "ad ads advert advertisement sponsored promo", self.text())

    def notice(self) -> str:
        return self.tag("", "cookie consent notice alert popup modal gdpr",
                        self.text() + self.rng.choice(["", f"<button>{self.words(1, 2)}</button>"]))

    def form(self) -> str:
        return self.tag("form form", "newsletter subscribe signup search login contact",
                        f"<label>{self.words(1, 6)}</label><input name=a>" + self.rng.choice(["", self.text()])
                        + f"<button>{self.words(1, 2)}</button>")

    def share(self) -> str:
        return self.tag("", "share social follow tags", self.links(2, 6))

    def comments(self) -> str:
        one = [self.tag("", "comment reply", f"<b>{self.words(1, 2)}</b><p>{self.words(3, 80)}</p>")
               for _ in range(self.rng.randint(1, 8))]
        return self.tag("", "comments discussion replies respond", f"<h3>{self.words(1, 3)}</h3>" + "".join(one))

    def page(self) -> str:
        self.pauses = self.rng.choice([0.05, 0.1, 0.2, 0.35])
        self.nameless = self.rng.choice(["plain", "generated", "", "", ""])
        some = lambda make, chance: make() if self.rng.random() < chance else ""
        before = [some(self.notice, 0.2), some(self.header, 0.5), some(self.menu, 0.7), some(self.advert, 0.4),
                  some(self.form, 0.15)]
        after = [some(self.share, 0.3), some(self.comments, 0.35), some(self.sidebar, 0.4), some(self.advert, 0.2),
                 some(self.form, 0.25), some(self.footer, 0.85), some(self.notice, 0.2)]
        middle = some(self.sidebar, 0.2) + (self.article() if self.rng.random() < 0.97 else "")
        if self.rng.random() < 0.4:
            middle = self.tag("", "wrapper container layout page content main", middle + after.pop(0))
        body = "".join(before) + middle + "".join(after)
        for _ in range(self.rng.choice([0, 0, 0, 1, 2])):
            body = f"<div>{body}</div>"
        return self.rng.choice([
            f"<!DOCTYPE html><html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>",
            f"<html><body>{body}</body></html>", f"<body>{body}", body])


def composed_pages(count: int, seed: int = 7) -> Iterator[tuple[str, str]]:
    """``count`` pages, each with the marker that is in every block of its main text."""
    composer = _Composer(random.Random(seed))
    for _ in range(count):
        yield composer.page(), MARKER
