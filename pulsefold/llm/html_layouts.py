"""Generate a small synthetic training set for the default block classifier.

Pages follow common layout styles: semantic elements, named `div`s, anonymous `div`s, or flat
markup. The classifier only uses structural features, so the text is placeholder content, and each
block's placeholder word encodes its label.
"""

import random

from pulsefold.llm.html_blocks import extract_block_features

_CONTENT, _OTHER = "story", "other"
_STYLES = ("semantic", "named", "anonymous", "flat")


def generate_labelled_blocks(pages: int = 400, seed: int = 0) -> list[tuple]:
    """Generate synthetic pages and return one `(*features, is_content)` row per text block."""
    rng, rows = random.Random(seed), []
    for i in range(pages):
        texts, features = extract_block_features(
            _Layout(_STYLES[i % len(_STYLES)], rng).page()
        )
        rows += [
            (*vector, text.startswith(_CONTENT))
            for text, vector in zip(texts, features)
        ]
    return rows


class _Layout:
    """Generates a page in the given style, with randomly selected and sized sections."""

    def __init__(self, style: str, draw: random.Random):
        self._style = style
        self._draw = draw
        self._is_marked = style in ("semantic", "named")
        self._clutter = draw.uniform(0.1, 1)

    def page(self) -> str:
        top_html = self._some(
            self._notice(), self._header(), self._menu(), self._advert()
        )
        bottom_html = self._some(
            self._advert(), self._comments(), self._form(), self._footer()
        )
        columns = [self._article(), self._some(self._sidebar())]
        self._draw.shuffle(columns)
        return f"<html><body>{top_html}{''.join(columns)}{bottom_html}</body></html>"

    def _article(self) -> str:
        title = self._some(self._text("h1", _CONTENT, 1, 14), chance=0.9)
        renderers = (
            self._paragraph,
            self._subheading,
            self._list,
            self._table,
            self._inset,
        )
        selected = self._draw.choices(
            renderers, (12, 2, 1, 1, 1), k=self._draw.randint(0, 12)
        )
        body = self._paragraph() + "".join(render() for render in selected)
        if self._draw.random() < 0.1:
            return f"<div>{title}</div>" + self._region("article", "post", body)
        return self._region("article", "post", title + body)

    def _paragraph(self) -> str:
        tag = self._draw.choices(("p", "blockquote", "div"), (10, 1, 1))[0]
        link_density = self._draw.uniform(0, 0.7) if self._draw.random() < 0.25 else 0
        return self._text(
            tag, _CONTENT, 8 if self._style == "flat" else 1, 300, link_density
        )

    def _subheading(self) -> str:
        return self._text("h2", _CONTENT, 1, 9) + self._paragraph()

    def _list(self) -> str:
        return f"<ul>{self._several(lambda: self._text('li', _CONTENT, 1, 20))}</ul>"

    def _table(self) -> str:
        return f"<table><tr>{self._several(lambda: self._text('td', _CONTENT, 1, 6))}</tr></table>"

    def _inset(self) -> str:
        return (
            self._advert()
            if self._is_marked and self._draw.random() < 0.6
            else self._links(9)
        )

    def _notice(self) -> str:
        return self._region("dialog", "cookie-notice", self._blurb(40))

    def _header(self) -> str:
        site_name = self._text(
            self._draw.choice(("h1", "div")), _OTHER, 1, 3, self._draw.choice((0, 1))
        )
        return self._region(
            "header", "masthead", site_name + self._some(self._blurb(9))
        )

    def _menu(self) -> str:
        navbar = self._text("div", _OTHER, 4, 14, linked=self._draw.uniform(0.7, 1))
        return self._region("nav", "menu", self._draw.choice((self._links(2), navbar)))

    def _advert(self) -> str:
        return self._region("aside", "advert", self._blurb(40))

    def _sidebar(self) -> str:
        heading = self._text("h3", _OTHER, 1, 3)
        return self._region(
            "aside", "sidebar", heading + self._links(8) + self._some(self._blurb(50))
        )

    def _comments(self) -> str:
        if self._style == "flat":
            return ""

        def render_comment() -> str:
            author = self._text("div", _OTHER, 1, 5, linked=self._draw.random())
            return f"<div>{author}{self._text('p', _OTHER, 2, 90)}</div>"

        return self._region(
            "",
            "comments",
            self._text("h3", _OTHER, 1, 3) + self._several(render_comment),
        )

    def _form(self) -> str:
        return f"<form>{self._blurb(20)}</form>"

    def _footer(self) -> str:
        return self._region(
            "footer", "footer", self._some(self._links(3)) + self._blurb(30)
        )

    def _links(self, max_words: int) -> str:
        items = self._several(lambda: self._text("li", _OTHER, 1, max_words, linked=1))
        return f"<ul>{items}</ul>"

    def _blurb(self, max_words: int) -> str:
        tag = "div" if self._style == "flat" else self._draw.choice(("p", "div"))
        if self._is_marked:
            # Include long boilerplate so that length alone never outweighs the markup.
            max_words *= 10
        return self._text(tag, _OTHER, 1, max_words, self._draw.choice((0, 0, 0.2, 1)))

    def _region(self, tag: str, name: str, inner_html: str) -> str:
        if self._style == "flat":
            return inner_html
        if self._style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{"" if self._style == "anonymous" else name}">{inner_html}</div>'

    def _text(
        self, tag: str, word: str, min_words: int, max_words: int, linked: float = 0
    ) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._draw.random())
        n_linked = int(n_words * linked)
        plain_text = f"{word} " * (n_words - n_linked)
        anchor_text = f"{word} " * n_linked
        return f'<{tag}>{plain_text}<a href="/">{anchor_text}</a></{tag}>'

    def _several(self, render) -> str:
        return "".join(render() for _ in range(self._draw.randint(2, 5)))

    def _some(self, *parts: str, chance: float | None = None) -> str:
        return "".join(
            part for part in parts if self._draw.random() < (chance or self._clutter)
        )
