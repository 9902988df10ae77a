"""Extract visible text, title, language, meta tags and links from possibly malformed HTML."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import batched

# Elements that start a new line, and the URL attribute of each link element.
BLOCK_ELEMENTS = frozenset("""
    address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th
    tr ul
    """.split())
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

# Unclosed markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw>script|style|template|title)(?=[\s/>]){_ATTRIBUTES}>?
            (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


@dataclass
class Page:
    """Parsed page content. Link URLs are unresolved, and relative to ``base`` if it is set."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    base: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _parse_attributes(markup: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(markup))
    return {
        key.lower(): unescape(double or single or unquoted)
        for key, double, single, unquoted in matches
    }


def parse_page(html: str) -> Page:
    """Parse HTML in one pass. The text has one line per block element, with whitespace collapsed."""
    *parts, trailing_text = _MARKUP.split(
        html.replace("\0", "\N{REPLACEMENT CHARACTER}")
    )
    page, fragments, open_anchor = Page(), [], None
    for leading_text, raw_tag, content, closing, tag, attributes in batched(
        parts, 1 + _MARKUP.groups
    ):
        fragments.append(leading_text)
        tag = (tag or raw_tag or "").lower()
        if tag in BLOCK_ELEMENTS:
            fragments.append("\0")
        elif closing:
            if tag == "a" and open_anchor:
                link, start_index = open_anchor
                link["text"] = _normalize_text(
                    "".join(fragments[start_index:]).replace("\0", " ")
                )
                open_anchor = None
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                page.links.append({"element": tag, "url": url.strip()})
                open_anchor = (
                    (page.links[-1], len(fragments)) if tag == "a" else open_anchor
                )
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content)
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "base":
            page.base = page.base or _parse_attributes(attributes).get("href")
        elif tag == "html":
            page.language = page.language or _parse_attributes(attributes).get("lang")

    lines = _normalize_text("".join([*fragments, trailing_text])).split("\0")
    page.text = "\n".join(filter(None, map(str.strip, lines)))
    return page
