"""A single-pass, non-backtracking HTML tokenizer that accepts any input."""

from __future__ import annotations

import re
from html import unescape
from typing import Protocol

# Anything that starts like markup matches, even if unterminated, so no text is ever rescanned.
_MARKUP = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/<>]*+)
        (?P<inside>(?: [^<>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?P<end>>?)
      | !-- (?: -?> | .*?(?:--!?>|\Z) )
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Distinguishes a truncated tag from prose such as "if x<y then".
_TRUNCATED_TAG = re.compile(
    r"""</|<(?:[abip]|div|img|span)\s*+\Z|[^=]*+=["']""", re.IGNORECASE
)
# End tag patterns for raw text elements, whose content isn't parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Used to truncate numeric references: eight digits already exceed the Unicode range, and int()
# rejects strings with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class MarkupHandler(Protocol):
    """Tokenizer callbacks. Tag and attribute names are lowercased, and comments are skipped."""

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None: ...

    def end_tag(self, tag: str) -> None: ...

    def text(self, text: str) -> None: ...


def scan_markup(html: str, handler: MarkupHandler) -> None:
    """Emit tags and decoded text to ``handler`` in order, skipping raw text such as script bodies.

    A ``<`` with no ``>`` before the next ``<`` is treated as text. Declarations such as ``<![...>``
    are treated as comments, and references to invalid code points decode to U+FFFD.
    """
    text_start = pos = 0
    while markup := _MARKUP.search(html, pos):
        pos, (slash, tag, attr_text, closing_bracket) = markup.end(), markup.groups()
        if tag and not closing_bracket and not _TRUNCATED_TAG.match(markup[0]):
            continue
        if text_start < markup.start():
            handler.text(_decode_entities(html[text_start : markup.start()]))
        if slash:
            handler.end_tag(tag.lower())
        elif closing_bracket:
            attributes, is_self_closing = (
                _parse_attributes(attr_text) if attr_text else ({}, False)
            )
            handler.start_tag(tag := tag.lower(), attributes)
            if is_self_closing:
                handler.end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        text_start = pos
    if text_start < len(html):
        handler.text(_decode_entities(html[text_start:]))


def _parse_attributes(attr_text: str) -> tuple[dict[str, str], bool]:
    """Return a tag's attributes and whether it is self-closing.

    A trailing slash that is part of an unquoted value doesn't make the tag self-closing.
    """
    matches = _ATTRIBUTE.findall(attr_text)
    is_self_closing = attr_text.endswith("/") and not (
        matches and matches[-1][-1].endswith("/")
    )
    return {
        name.lower(): "".join(value) for name, *value in reversed(matches)
    }, is_self_closing


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#0\1", text)) if "&" in text else text
