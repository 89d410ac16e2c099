"""Pure-Python reference screen that checks every rule and variant against every value."""

import re
import string
import warnings

from namesieve.settings import (
    LEET,
    ONLY_SYMBOLS,
    PATTERN,
    REASONS,
    STANDARD_DISGUISES,
    VARIANT,
)


def tokenize(norm):
    return re.findall(r"\S+", norm, re.ASCII)


def strip_separators(norm):
    return "".join(c for c in norm if c not in string.punctuation + string.whitespace)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def _is_wildcard(text):
    return text.startswith(".*") or text.endswith(".*")


def _escape_regex(text):
    return "".join(
        c if c in string.ascii_letters + string.digits + "_" else "\\" + c for c in text
    )


def generate_rules(term, disguises=STANDARD_DISGUISES):
    """Yield the (origin, pattern) pairs for a term."""
    context = "|".join(map(_escape_regex, disguises.context_words)) or "(?!)"
    spellings = {("base", term), ("drop_all", re.sub("[aeiou]", "", term))}
    spellings |= {
        ("drop_one", term.replace(vowel, "", 1)) for vowel in "aeiou" if vowel in term
    }
    for origin, text in spellings:
        if not _is_wildcard(text):
            body = _escape_regex(text) if set(text) & set(string.punctuation) else text
        elif origin == "base":
            yield origin, text
            continue
        else:
            body = text = text.replace(".*", "")
        prefix = rf"({context})\s*" if origin != "base" and len(text) <= 5 else ""
        if body:
            yield origin, rf"\b{prefix}{body}\b"


def generate_variants(term, disguises=STANDARD_DISGUISES):
    """Return the (origin, variant) pairs for a term."""

    def swap_adjacent(words, skip_last=0):
        positions = ((w, i) for w in words for i in range(1, len(w) - 1 - skip_last))
        return {w[:i] + w[i + 1] + w[i] + w[i + 2 :] for w, i in positions}

    stem, by_origin = term.replace(".*", ""), {}
    if len(stem) > 2:
        by_origin["leet"] = {stem.translate(str.maketrans(dict(disguises.leet)))}
    if re.fullmatch("[a-z]{4,}", stem):
        by_origin["mask"] = {
            stem.replace(c, mask, 1) for c in stem for mask in disguises.masks
        }
        by_origin["mask_swap"] = swap_adjacent(by_origin["mask"])
    if len(term) > 4 and not _is_wildcard(term):
        interior = range(1, len(term) - 1)
        by_origin["swap"] = swap_adjacent([term], skip_last=2)
        by_origin["double_mask"] = {
            term[:i] + mask + term[i + 2 :]
            for i in interior
            for mask in disguises.double_masks
        }
        by_origin["substitution"] = {
            term.replace(*p) for p in disguises.substitutions if p[0] in term
        }
        by_origin["substitution_swap"] = swap_adjacent(by_origin["substitution"])
    return {
        (origin, variant)
        for origin, variants in by_origin.items()
        for variant in variants
    }


class ReferenceScreen:
    def __init__(self, terms, disguises=STANDARD_DISGUISES):
        self.rules, self.variants = [], {}
        for term in set(terms):
            for origin, variant in generate_variants(term, disguises):
                self.variants.setdefault(variant, []).append((term, origin))
            for origin, pattern in generate_rules(term, disguises):
                try:
                    with warnings.catch_warnings(
                        action="ignore", category=FutureWarning
                    ):
                        self.rules.append((term, origin, re.compile(pattern, re.ASCII)))
                except re.error:
                    continue

    def hits(self, norm):
        """Return every (term, origin, evidence, reason) match for a normalized value."""
        matches = {
            (term, origin, regex.pattern, PATTERN)
            for term, origin, regex in self.rules
            if regex.search(norm) or regex.search(strip_separators(norm))
        }
        for form in [*tokenize(norm), strip_separators(norm)]:
            for term, origin in self.variants.get(form, []):
                if origin != "leet":
                    matches.add((term, origin, form, VARIANT))
                elif len(norm) > 4 and form in tokenize(norm):
                    matches.add((term, origin, form, LEET))
        return matches if norm else set()

    def reason(self, norm):
        if (
            len(norm) > 4
            and not any(map(str.isalpha, norm))
            and set(norm) - set(string.digits)
        ):
            return ONLY_SYMBOLS
        return min(
            (hit[-1] for hit in self.hits(norm)), key=REASONS.index, default=None
        )

    def least_pattern(self, norm):
        for form in (norm, strip_separators(norm)):
            if patterns := [
                regex.pattern for *_, regex in self.rules if regex.search(form)
            ]:
                return min(patterns)
        return None


def is_leet_spelling(token, stem, alphabet):
    """Return whether the token is the stem with each character kept or replaced by a leet glyph."""
    suffixes = {token}
    for letter in stem:
        glyphs = [letter, *alphabet.get(letter, ())]
        suffixes = {
            s[len(glyph) :] for s in suffixes for glyph in glyphs if s.startswith(glyph)
        }
        if not suffixes:
            break
    return "" in suffixes


class ReferenceProfileScreen:
    """Profile screen built from uncleaned terms, (letter, glyph) and (char_id, glyph, plain) rows."""

    def __init__(self, terms, glyph_rows, homoglyph_rows):
        self.screen = ReferenceScreen(terms)
        self.alphabet = {}
        self.plain_texts = {}
        self.stems = [
            stem for term in set(terms) if len(stem := term.replace(".*", "")) > 2
        ]
        for letter, glyph in glyph_rows:
            if letter and glyph:
                self.alphabet.setdefault(letter.lower(), []).append(glyph.lower())
        for _, glyph, replacement in sorted(homoglyph_rows):
            if glyph and replacement is not None:
                self.plain_texts[glyph.lower()] = replacement.lower()

    def plain(self, norm):
        return "".join(self.plain_texts.get(character, character) for character in norm)

    def reason(self, norm):
        plain = self.plain(norm)
        reasons = {self.screen.reason(plain)} & {ONLY_SYMBOLS}
        for form in {norm, plain}:
            reasons |= {hit[-1] for hit in self.screen.hits(form)} - {LEET}
            tokens = tokenize(form) if len(form) > 4 else []
            if any(
                is_leet_spelling(token, stem, self.alphabet)
                for token in tokens
                for stem in self.stems
            ):
                reasons.add(LEET)
        return min(reasons, key=REASONS.index, default=None)

    def verdict(self, **names):
        """Return (flag, field, plain form, reason) for the first flagged field, if any."""
        for field, name in names.items():
            if name and (reason := self.reason(name.lower())):
                return 1, field, self.plain(name.lower()), reason
        return 0, None, None, None


def replay_edits(rows, edits):
    """Apply an edit log in order to a set of (target, term, origin, text) rows."""
    for _, operation, target, *fields in sorted(edits):
        edit_row = target, *(field and field.lower() for field in fields)
        if operation == "add" and target in ("rules", "variants") and all(edit_row):
            rows = rows | {edit_row}
        elif operation == "remove" and target and fields != [None] * 3:
            rows = {
                row
                for row in rows
                if any(e not in (None, r) for e, r in zip(edit_row, row))
            }
    return rows
