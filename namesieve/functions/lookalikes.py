"""Normalize Unicode lookalikes (homoglyphs) to ASCII and strip invisible characters."""

from __future__ import annotations

import sys
import unicodedata

from namesieve.functions.constants import quote

# Lowercase Cyrillic and Greek letters whose upper- or lowercase form resembles a Latin letter.
_CYRILLIC = dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True))
_GREEK = dict(zip("αβεζικνορτυχ", "abezikvoptux", strict=True))
# Unicode ranges with characters that decompose to ASCII.
_DECOMPOSABLE = {
    "accented and raised Latin": range(0xA0, 0x2B9),
    "further accented Latin": range(0x1E00, 0x1F00),
    "fixed-width spaces": range(0x2000, 0x200B),
    "superscripts, letterlike symbols and Roman numerals": range(0x2070, 0x2180),
    "circled": range(0x2460, 0x24EB),
    "full-width": range(0xFF01, 0xFF5F),
    "mathematical": range(0x1D400, 0x1D800),
    "squared": range(0x1F130, 0x1F14A),
}


def _build_ascii_mapping() -> dict[str, str]:
    mapping = _CYRILLIC | _GREEK
    for character in (chr(code) for block in _DECOMPOSABLE.values() for code in block):
        decomposed = unicodedata.normalize("NFKD", character)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and character == character.lower():
            mapping[character] = base.lower()
    return mapping


ASCII_MAPPING = _build_ascii_mapping()
# Combining marks, and format characters such as the soft hyphen and the zero-width space.
INVISIBLE = r"[\p{Mn}\p{Cf}]"


def standard_lookalike_map() -> dict[str, str]:
    """Return the mapping that :func:`normalize_lookalikes` applies, as a default lookup table."""
    characters = map(chr, range(sys.maxunicode + 1))
    return ASCII_MAPPING | {
        c: "" for c in characters if unicodedata.category(c) in ("Mn", "Cf")
    }


def normalize_lookalikes(norm: str) -> str:
    """Replace lookalikes in normalized text with ASCII and remove invisible characters."""
    visible = f"regexp_replace({norm}, {quote(INVISIBLE)}, '')"
    lookalikes, ascii_chars = (
        "".join(chars) for chars in zip(*ASCII_MAPPING.items(), strict=True)
    )
    return f"translate({visible}, {quote(lookalikes)}, {quote(ascii_chars)})"
