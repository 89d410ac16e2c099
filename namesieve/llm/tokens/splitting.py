"""Normalization and pre-tokenization of text into words, as configured by ``tokenizer.json``."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache, partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map each byte to a character: printable bytes map to themselves, and the
# rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# The ByteLevel pre-tokenizer's built-in word pattern, applied when ``use_regex`` is set.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BEYOND_COMMON_LATIN = re.compile("[^\x00-\u021f]")


def chars_to_bytes(chars: str) -> bytes:
    """Convert a string of ``BYTE_TO_CHAR`` characters back to bytes."""
    return chars.translate(_CHAR_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Applies the added tokens, normalizers and pre-tokenizers of a byte-level tokenizer.

    Python and the ``tokenizers`` library may use different Unicode versions, so the rare text with
    a letter, digit or mark added after Unicode 3.2 is normalized and split by the library instead.

    Raises:
        ValueError: the definition has an unsupported step.
    """

    def __init__(self, definition: dict):
        self._steps = {
            name: definition[name] for name in ("normalizer", "pre_tokenizer")
        }
        self._normalizers = list(
            map(_build_normalizer, _members(definition["normalizer"]))
        )
        self._word = regex.compile(_word_pattern(_members(definition["pre_tokenizer"])))

        added_tokens = definition["added_tokens"]
        options = "single_word", "lstrip", "rstrip", "normalized"
        if any(token[option] for token in added_tokens for option in options):
            raise ValueError("added tokens must be matched just as they stand")
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the flattened words, per-text offsets, and added token ids keyed by position."""
        words, offsets, added_ids = [], [0], {}
        for text in texts:
            for index, part in enumerate(self._any_added.split(text)):
                if index % 2:
                    added_ids[len(words)] = self._added[part]
                    words.append(part)
                else:
                    words += self._words(part)
            offsets.append(len(words))
        return words, offsets, added_ids

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_recent_unicode, set(_BEYOND_COMMON_LATIN.findall(text)))
        ):
            return self._words_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)

    def _words_by_library(self, text: str) -> list[str]:
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [chars_to_bytes(word).decode() for word, _ in words]

    @cached_property
    def _library(self) -> Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return Tokenizer.from_str(json.dumps({**self._steps, "model": empty_model}))


@lru_cache(maxsize=1 << 16)
def _is_recent_unicode(character: str) -> bool:
    """Return whether a character is unassigned in Unicode 3.2, excluding symbols.

    Symbols such as emoji are split like unassigned characters, so their version doesn't matter.
    """
    is_recent = unicodedata.ucd_3_2_0.category(character) == "Cn"
    is_symbol = regex.match(
        r"[\p{S}\p{P}]", character
    ) and not unicodedata.decomposition(character)
    return is_recent and not is_symbol


def _members(step: dict | None) -> list[dict]:
    """Flatten a step, which may be a nested ``Sequence``, into a list of steps."""
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [member for child in children for member in _members(child)]
    return [step] if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The library lowercases one character at a time, so it never emits a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that avoids matching every single space.
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
        case {"type": "Replace", "pattern": {"String": old}, "content": new}:
            return lambda text: text.replace(old, new)
    raise ValueError(f"the normalizer {step['type']} isn't supported")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(
        "only byte-level pre-tokenizers that find words by one pattern are supported"
    )
