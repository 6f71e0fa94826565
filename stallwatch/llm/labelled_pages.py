"""A small synthetic training set for the default block classifier.

Pages are assembled from common page components in four markup styles. The classifier uses only structural features,
so the words are placeholders.
"""

from __future__ import annotations

from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators.layout import create_literal_df

# The tag for each page component in the semantic style. The other styles use a ``div`` with a class name (named), a
# plain ``div`` (bare) or no wrapper element (flat).
_SEMANTIC_TAGS = {"menu": "nav", "sidebar": "aside"} | {
    tag: tag for tag in ("header", "main", "article", "footer")
}
_STYLES = ("semantic", "named", "bare", "flat")


class _SyntheticPage:
    """A generated HTML page and its ground-truth main text blocks."""

    def __init__(self, number: int) -> None:
        self._random = Random(number)
        self._style = _STYLES[number % len(_STYLES)]
        self._serial = count()
        self._marked = self._style in ("semantic", "named")
        self.main_text = []
        top_boilerplate = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        )
        headline = self._main("h1", 1, 12) if self._random.random() < 0.85 else ""
        outer_headline, inner_headline = (
            (headline, "") if self._random.random() < 0.25 else ("", headline)
        )
        article = outer_headline + self._part("article", inner_headline + self._story())
        content = article + self._some(
            self._teasers, self._advert, self._comments, self._sidebar, self._newsletter
        )
        if self._random.random() < 0.4:
            content = self._part("main", content)
        self.html = f"<html><body>{top_boilerplate}{content}{self._some(self._footer)}</body></html>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._serial)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _chatter(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, which may be as long as any paragraph if the markup identifies it as boilerplate."""
        return self._words(
            min_words,
            250 if self._marked and self._random.random() < 0.3 else max_words,
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        items = (
            f"<li>{self._link(1, max_words)}</li>"
            for _ in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < 0.65
        )

    def _part(self, name: str, inner_html: str) -> str:
        if self._style == "semantic" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        if self._style == "flat":
            return f"{inner_html}<br>"
        return (
            f"<div>{inner_html}</div>"
            if self._style == "bare"
            else f'<div class="{name}">{inner_html}</div>'
        )

    def _main(self, tag: str, min_words: int, max_words: int, linked: int = 0) -> str:
        plain_text = self._words(min_words, max_words)
        link_text = self._words(linked, linked)
        self.main_text.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def _story(self) -> str:
        builders = [
            lambda: self._main("p", 15, 110),
            lambda: self._main("p", 30, 160),
            lambda: self._main("p", 1, 14),
            lambda: self._main("p", 4, 50, linked=self._random.randint(1, 6)),
            lambda: self._main("p", 3, 8, linked=self._random.randint(2, 7)),
            lambda: self._main("h2", 1, 8) + self._main("p", 10, 80),
            lambda: f"<ul>{''.join(self._main('li', 1, 15) for _ in range(3))}</ul>",
            lambda: self._main("blockquote", 4, 40),
            lambda: self._main("div", 1 if self._marked else 12, 70),
            lambda: f"<table><tr>{self._main('td', 1, 4)}{self._main('td', 1, 4)}</tr></table>",
            lambda: f"<section>{self._main('h2', 1, 8)}{self._main('p', 1, 200)}</section>",
            lambda: self._part("related", self._links(8)),
            lambda: f"<p>{self._words(0, 1)} {self._link(4, 10)}</p>",
            lambda: self._advert() if self._marked else "",
        ]
        lead_paragraph = self._main("p", 1 if self._marked else 40, 90)
        return lead_paragraph + "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(0, 9))
        )

    def _header(self) -> str:
        return self._part(
            "header", f"<div>{self._link(1, 3)}</div><p>{self._words(2, 9)}</p>"
        )

    def _menu(self) -> str:
        inline_links = " | ".join(self._link(1, 2) for _ in range(4))
        return self._part("menu", self._random.choice([self._links(2), inline_links]))

    def _notice(self) -> str:
        return self._part("notice", f"<p>{self._chatter(8, 40)} {self._link(0, 3)}</p>")

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._words(1, 3)}</h3>{self._links(9)}<p>{self._chatter(0, 20)}</p>"
        )
        return teasers if self._style == "flat" else f"<div>{teasers}</div>"

    def _advert(self) -> str:
        return self._part("advert", f"{self._chatter(1, 25)} {self._link(0, 4)}")

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{self._links(9)}<p>{self._chatter(0, 35)}</p>",
        )

    def _comments(self) -> str:
        posts = (
            f"<p>{self._link(1, 2)} {self._words(1, 4)}</p><p>{self._chatter(2, 90)}</p>"
            for _ in range(3)
        )
        return self._part(
            "comments",
            f"<h3>{self._words(1, 2)}</h3>{''.join(self._part('comment', p) for p in posts)}",
        )

    def _newsletter(self) -> str:
        return f"<form><p>{self._words(4, 20)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        return self._part(
            "footer",
            f"{self._chatter(3, 25)} {self._link(0, 4)}<p>{self._words(0, 20)}</p>",
        )


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(240)
) -> DataFrame:
    """Generate one deterministic page per seed, with columns ``html`` and ``main_text`` (one block per line)."""
    rows = [
        (page.html, "\n".join(page.main_text)) for page in map(_SyntheticPage, seeds)
    ]
    return create_literal_df(spark, "html string, main_text string", rows)
