"""Generate a small synthetic dataset covering the edge cases that the schemas allow.

It includes nulls, duplicates, tied timestamps, hot keys, very large and negative ids, and pre-1970
dates. Words use a small alphabet to force collisions, and some contain quotes, backslashes, control
characters or emoji.
"""

import random
from datetime import datetime, timedelta

from namesieve.sources.tables import SCHEMAS
from tests.brute_force import generate_variants
from tests.support import table

_EDGE_CASE_LINES = [
    *(
        "Ab\rcDefg\n",
        "",
        " \t",
        "a",
        "0",
        "12345",
        "null",
        "ouiae",
        "a,b,c,d",
        "___a_",
        "%s%d%%",
    ),
    *(
        "o'bel\\t",
        '"quo"te',
        "${x}yz",
        "tab\there",
        "\0nul\0x",
        "x\x85yzab",
        "nb\xa0sp.",
    ),
    *("é🙂é🙂é", "straße", "ｆｕｌｌｗ", ".*bl[ox]b", "^sat.*", ".*(ab", ".*ta{2,3}l"),
    ".*sl(ab|o|e)+t",
]
_GLYPHS = [
    *(("l", glyph) for glyph in ("|", "|_", "| _", "1", "", None)),
    *(
        ("A", "/\\"),
        ("a", "4"),
        ("a", "4"),
        ("b", "|3"),
        ("e", "3"),
        ("o", "()"),
        ("s", "Z"),
    ),
    *(
        ("t", "'"),
        ("t", "${"),
        ("st", "5"),
        ("é", "🙂"),
        ("", "~"),
        (None, "?"),
        ("\t", "_"),
    ),
]
_LOOKALIKES = [
    *(
        ("ö", "x"),
        ("Ö", "O"),
        ("ö", None),
        ("𝐚", "a"),
        ("ﬆ", "st"),
        ("\u200b", ""),
        ("\xa0", " "),
    ),
    *(
        ("ё", "é"),
        ("é", "e"),
        ("$", "s"),
        ("]", "\\"),
        ("ab", "x"),
        ("", "x"),
        (None, "x"),
    ),
]
_MANUAL_PATTERNS = [
    *(
        r"\bsal(?:t|te|[0-9]{1,3})+\b",
        r"^([a-z]|\s){11,}",
        r"t(\.|-|\s)*o(\.|-|\s)*b",
        "BOO|tt$",
    ),
    *("(ab", "le[a-", "", None, ".*bl[ox]b"),
]
_SETTINGS = [
    *(("mask", None, symbol) for symbol in ("'", "\\", "🙂", "E", None)),
    ("double_mask", None, "${"),
    ("substitution", "A", "'"),
    ("substitution", "🙂", "x"),
    ("leet", "e", "\\"),
    ("leet", "\\", "e"),
    ("context", None, "St."),
    (None, None, None),
]


class _RandomDataGenerator(random.Random):
    def __init__(self):
        super().__init__(11)
        self.listed = [self.word() for _ in range(30)] + _EDGE_CASE_LINES
        self.submitted = [self.word() for _ in range(120)] + self.listed[25:]
        self._terms = [line for line in self.listed + self.submitted if line.islower()]
        self._variants = [
            v for term in self._terms for _, v in sorted(generate_variants(term))
        ]

    def word(self):
        return "".join(self.choices("abelost", k=self.randint(4, 6)))

    def name(self):
        if self.random() < 0.08:
            return self.choice([None, "", "0", " ", "     ", "12345\n", "bél\u200bost"])
        parts = [self.piece() for _ in range(self.choice([1, 1, 1, 2]))]
        return self.choice([" ", "", "-", "\n", "\v", "é", ","]).join(parts)

    def piece(self):
        term = self.choice(self._terms[: self.choice([50, None])]).replace(".*", "")
        shortened = self.choice(["sis", "Holy ", "st."]) + term.replace(
            self.choice("aeo"), "", 1
        )
        obfuscated = [
            term,
            term.replace("o", "ö"),
            shortened,
            self.choice(self._variants),
        ]
        return self.choice([*obfuscated, *(self.word().upper() for _ in range(4))])

    def decorated(self):
        """Return a name with random leetspeak and homoglyph substitutions, some of them unmapped."""
        substitutions = [
            *_GLYPHS,
            *((plain, glyph) for glyph, plain in _LOOKALIKES),
            ("b", "ƀ"),
        ]
        name = self.name()
        for letter, glyph in self.sample(substitutions, 6):
            if name and letter and glyph:
                name = name.replace(letter.lower(), glyph, self.randint(1, 2))
        return name

    def hand_edit(self):
        term = self.choice(self.listed[:20])
        origin, variant = self.choice(sorted(generate_variants(term)))
        target = self.choice(["rules", "variants"] * 4 + ["Rules", None])
        texts = [variant, variant.upper(), self.word(), "0", "a b", None]
        if target == "rules":
            origin = self.choice(["base", "drop_one"])
            texts = [rf"\b{term}\b", *_MANUAL_PATTERNS]
        fields = [term, self.choice([origin, "Hand", "leet"]), self.choice(texts)]
        kind = self.choice(["add", "add", "remove"] * 3 + ["Add", None])
        if kind == "remove":
            selected_indices = self.choice(
                [(), (0,), (2,), (0, 1), (0, 1), (0, 2), (1, 2), (0, 1, 2)]
            )
            fields = [
                field if i in selected_indices else None
                for i, field in enumerate(fields)
            ]
        return kind, target, *fields

    def key(self):
        return self.choice(
            ["hot"] * 3 + [None, "", "0", " 1"] + [f"{self.randrange(40):010}"] * 3
        )

    def source(self):
        return self.choice(["A", "A", "a", "", "q'"])

    def time(self, n_steps, start=datetime(2025, 3, 9)):
        jitter = self.choice([0, 0, 0, 1])
        return start + timedelta(
            minutes=10 * self.randrange(n_steps), microseconds=jitter
        )

    def entry(self, number):
        entry_id = self.choice([-1, 1]) * (number * 10**14 + 1)
        source = self.choice([None, self.source()])
        kind = self.choice([*"ACCDd", None])
        near_epoch = self.time(12, datetime(1969, 12, 31, 23))
        updated_at = self.choice([None, self.time(30), self.time(300), near_epoch])
        names = [self.name() for _ in range(4)]
        return entry_id, self.key(), source, kind, *names, updated_at, self.time(2000)

    def record_line(self):
        fields = [self.key(), *"1234", self.name(), "0", self.name(), *["x"] * 74]
        return _remove_line_breaks(
            ",".join(f or "" for f in fields[: self.choice([0, 1, 8, 81, 81, 82])])
        )

    def tagged_line(self):
        suffix = self.choice(["", ":", "::a,b", "x"])
        detail_line = f"detail,{self.name()} contains profanity ( REGEXP ){suffix},1"
        output_line = f"output,{self.key()},{self.choice(['0', '1', '1', '01', '1,'])}"
        return _remove_line_breaks(
            self.choice(["", "detail,", "output", *[detail_line, output_line] * 3])
        )


def _remove_line_breaks(text):
    return text.replace("\n", "").replace("\r", "")


def write_edge_case_tables(spark, output_dir):
    generator = _RandomDataGenerator()
    entries = [generator.entry(number) for number in range(1200)]
    edit_times = [entry[-1] for entry in entries[:20]]
    edit_kinds = ["add", "remove", "add", "remove", "Add", None]
    edited_terms = [*generator.listed[20:36], *generator.submitted[:8], None]
    texts = [None, "", " \n", "SCUM\vsc*m (idiot) 1d107 ----- holytrsh scum", "x l0ser"]
    tables = {
        "name_records": entries + entries[:100] + [entries[7]] * 500,
        "word_list": enumerate(generator.listed),
        "source_terms": [
            (n - 50, generator.source(), x)
            for n, x in enumerate(generator.submitted * 2)
        ],
        "word_list_edits": [
            (2**62 + n, *map(generator.choice, (edit_times, edit_kinds, edited_terms)))
            for n in range(60)
        ],
        "screen_settings": [(n, *setting) for n, setting in enumerate(_SETTINGS)],
        "record_lines": [
            (n * 7 - 99, generator.choice("fg"), generator.record_line())
            for n in range(300)
        ],
        "tagged_lines": [
            (n * 10**12, generator.choice("fffg"), generator.tagged_line())
            for n in range(300)
        ],
        "name_reviews": [
            (
                n,
                generator.choice(entries[:200])[4],
                generator.time(5),
                generator.choice([0, 1, 0, 1, 2, None]),
            )
            for n in range(400)
        ],
        "documents": enumerate(texts),
        "leet_alphabet": [(n, *pair) for n, pair in enumerate(_GLYPHS)],
        "lookalike_chars": [(n - 5, *pair) for n, pair in enumerate(_LOOKALIKES)],
        "profile_names": [
            (n, generator.key(), generator.decorated(), generator.decorated())
            for n in range(1200)
        ],
        "expansion_edits": [(n - 9, *generator.hand_edit()) for n in range(90)],
    }
    for name, rows in tables.items():
        table(spark, SCHEMAS[name], rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
