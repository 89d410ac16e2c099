"""Default obfuscation settings and detector reason codes."""

from __future__ import annotations

from dataclasses import dataclass

# Verdict reason codes, in detector evaluation order.
ONLY_SYMBOLS = "ONLY SYMBOLS"
PATTERN = "REGEXP"
VARIANT = "TRANSPOSITION/SYMBOLS/VOWELS"
LEET = "LEET SPEAK"
REASONS = (ONLY_SYMBOLS, PATTERN, VARIANT, LEET)

# Reason label used in reports for names with no match.
NO_REASON = "NONE"

# Columns screened by default.
NAME_COLUMNS = ("first_name", "last_name")

VOWELS = "aeiou"

# Vowel-dropped variants up to this length only match after a context word.
CONTEXT_LENGTH = 5

# Default obfuscations: context words, one- and two-character masks, and letter-to-symbol
# mappings applied individually (substitutions) or all together (leet).
CONTEXT_WORDS = tuple("""
    mother mothered motherhood mothering motherland motherless motherlike motherly mothers
    motherwort father fathered fatherhood fathering fatherland fatherless fatherlike fatherly
    fathers fathership stepfather stepsister stepson stepsons sis sisal siseraries siserary siskin
    siskins siss sisses sissier sissies sissiest sissified sissoo sissoos sissy sist sisted sister
    sistered sisterhood sistering sisterless sisterly sisters sisting holy holystone holystoned
    holystones
    """.split())
MASKS = ("@", "#", "$", "%", "^", "&", "*", "_")
DOUBLE_MASKS = ("**", "--", "@@", "##", "$$", "%%", "^^", "&&", "__")
SUBSTITUTIONS = (
    ("s", "$"),
    ("i", "!"),
    ("l", "1"),
    ("a", "@"),
    ("e", "3"),
    ("g", "8"),
    ("o", "0"),
    ("h", "#"),
    ("t", "+"),
    ("u", "4"),
)
LEET_LETTERS = (("a", "4"), ("e", "3"), ("i", "1"), ("o", "0"), ("s", "5"), ("t", "7"))


@dataclass(frozen=True)
class Disguises:
    """Obfuscation settings used to expand a word list. All values are lowercase.

    Attributes:
        context_words: literal words, one of which must precede a short vowel-dropped variant.
        masks: characters that mask one letter, as in ``b*lt``.
        double_masks: character pairs that mask two adjacent letters, as in ``wi--et``.
        substitutions: (letter, symbol) pairs applied individually, as in ``widg3t``.
        leet: (letter, symbol) pairs applied together, as in ``w1dg37``.
    """

    context_words: tuple[str, ...] = CONTEXT_WORDS
    masks: tuple[str, ...] = MASKS
    double_masks: tuple[str, ...] = DOUBLE_MASKS
    substitutions: tuple[tuple[str, str], ...] = SUBSTITUTIONS
    leet: tuple[tuple[str, str], ...] = LEET_LETTERS

    def __post_init__(self) -> None:
        mapping_chars = [
            char for pair in (*self.substitutions, *self.leet) for char in pair
        ]
        if any(len(char) != 1 for char in (*self.masks, *mapping_chars)):
            raise ValueError(
                "masks, letters and their replacements must be single characters"
            )
        if any(len(mask) != 2 for mask in self.double_masks):
            raise ValueError("double masks must have two characters")
        if "" in self.context_words:
            raise ValueError("context words must not be empty")


STANDARD_DISGUISES = Disguises()
