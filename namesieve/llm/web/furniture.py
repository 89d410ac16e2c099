"""Detect boilerplate (navigation, ads, comments, etc.) from a page's markup.

Tag and class names are unreliable: an article may be nested in a ``widget``, a
``content-sidebar-wrap`` or a form. A matching name therefore only assigns the element a *weight*,
which multiplies the scores inside it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

from namesieve.llm.web.html_tree import HEADINGS, Element, Page, Paragraph

MIN_PARAGRAPH_CHARS = 25

# Weights for boilerplate that, respectively, may wrap the article, is selected only as a
# fallback, and is never selected.
_DOUBTFUL = 1 / 3
_LAST_RESORT = 1 / 20
_CERTAIN = 0

# Elements that never contain body text.
_INVISIBLE_TAGS = frozenset(
    """annotation annotation-xml audio button canvas datalist dialog iframe noembed noframes
    noscript object script select style svg template textarea title video""".split()
)
_LANDMARK_TAGS = frozenset("aside footer menu nav".split())
_BOILERPLATE_TAGS = _LANDMARK_TAGS | {"fieldset", "form", "header", "label"}
# Tags and class, id or role tokens that mark the main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words that indicate boilerplate regardless of the other words in the name.
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    """alertdialog aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies copyright footer gdpr masthead menu menubar modal nav navbar navigation newsletter
    notice pager pagination popup promo sidebar signup sponsor subscribe toolbar""".split()
).union(_COMMENT_WORDS, _ADVERT_WORDS)
# Words that indicate boilerplate only if the rest of the name is known words, such as layout
# words: "related-posts" matches, "related-work" doesn't.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "alert dialog discussion header related responses search share sharing social widget".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form icons inner item left links list
    media page panel posts primary right section site slot stories thread tools top wrap
    wrapper""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
_KNOWN_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS | _CONTENT_WORDS
# Concatenations of two known words, such as "commentlist" or "topnav".
_COMPOUNDS = {
    first + second: (first, second)
    for first, second in product(sorted(_KNOWN_WORDS), repeat=2)
    if _BOILERPLATE_WORDS & {first, second} and first + second not in _KNOWN_WORDS
}

# Modifiers such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS = re.compile(
    r"\A(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled|free)\Z"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Common CSS classes for screen-reader-only text.
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text skip-link sr-only visually-hidden visuallyhidden".split()
)
# Captions that label ad slots within an article.
_ADVERT_CAPTION = re.compile(
    r"""[\W_]*+ ( advertisement | sponsored(\ content)? | anzeige | publicité | publicidad
                | (article|story)\ continues\ below(\ (this\ )?ad(vertisement)?)? ) [\W_]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Headings that start a trailing section (comments, related posts), regardless of its markup.
_APPENDIX_HEADING = re.compile(
    r"""(?P<count> \d[\d,.]*+k?\ *+ | (no|one)\ )?
        ( ((reader|user)\ )?comments?(\ so\ far|\ yet)? | replies
        | kommentare | commentaires | comentarios
        | (?(count) (reply|responses?|kommentar|commentaire|comentario) | (?!) )
        | (?(count) (comments?|repl(y|ies)|responses?|thoughts?)\ (on|to)
                    \ (["“„«‘'].*+|this\ (article|post|story)) | (?!) )
        | leave\ a\ \w++ | (add|post|write)\ a\ comment | join\ the\ (conversation|discussion)
        | related(\ (articles|links|posts|stories))? | you\ (may|might)\ also\ like | read\ next
        ) [\d ,():]*""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True)
class _Outline:
    """Summary of the text in an element's subtree.

    Attributes:
        first: the first paragraph.
        last: the number of the last paragraph.
        n_prose: the count of prose paragraphs.
        tags: the heading, ``article``, ``footer`` and ``main`` tags that contain text.
    """

    first: Paragraph
    last: int = 0
    n_prose: int = 0
    tags: set[str] = field(default_factory=set)

    @property
    def is_like_article(self) -> bool:
        return (
            self.n_prose + (not self.tags.isdisjoint(HEADINGS)) >= 2
            or "article" in self.tags
        )

    @property
    def holds_main_part(self) -> bool:
        return "main" in self.tags or "h1" in self.tags and self.n_prose > 0


def is_unseen(element: Element) -> bool:
    """Return whether an element is hidden or non-textual, such as a script or form control."""
    if element.tag in _INVISIBLE_TAGS:
        return True
    if not (attributes := element.attributes) or element.tag in (
        "html",
        "body",
        "main",
    ):
        return False
    # hidden="until-found" marks a collapsed section, which still counts as content.
    is_hidden = attributes.get("hidden", "until-found").lower() != "until-found"
    is_sr_only = not _SCREEN_READER_CLASSES.isdisjoint(
        attributes.get("class", "").split()
    )
    return (
        is_hidden
        or is_sr_only
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def has_content_marker(element: Element) -> bool:
    """Return whether an element's tag or attributes mark it as main content."""
    names = (
        _tokenize_attributes(element, "class", "id", "itemprop", "role")
        if element.attributes
        else ()
    )
    return element.tag in _CONTENT_WORDS or any(
        name & _CONTENT_WORDS and not name & _BOILERPLATE_WORDS for name in names
    )


def remove_advert_captions(page: Page) -> Page:
    """Drop paragraphs that are just a caption like "Advertisement". Keep headings and list items."""
    caption_numbers = {
        number
        for number, text, block, _ in page.paragraphs
        if block.tag in ("div", "p") and _ADVERT_CAPTION.fullmatch(text)
    }
    return _remove_paragraphs(page, caption_numbers) if caption_numbers else page


def remove_appendices(page: Page) -> Page:
    """Drop headings such as "3 Comments" and the content after them within the same parent."""
    if not any(map(_is_appendix_heading, page.paragraphs)):
        return page
    outlines = _build_outlines(page)
    appendix_numbers = set()
    heading, appendix_end, last_prose = None, -1, -1
    for paragraph in page.paragraphs:
        if paragraph.number <= appendix_end and not _starts_next_section(
            paragraph, heading
        ):
            appendix_numbers.add(paragraph.number)
            continue
        appendix_end = -1
        if _is_appendix_heading(paragraph):
            enclosing = _enclosing_outline(paragraph, outlines)
            # Between the title and the body, such a heading is just a comment count.
            if enclosing.first is paragraph or enclosing.first.number <= last_prose:
                heading, appendix_end = paragraph, enclosing.last
                appendix_numbers.add(paragraph.number)
        elif (
            _is_prose(paragraph)
            or paragraph.block.tag == "p"
            and paragraph.text[-1] in ".!?"
        ):
            last_prose = paragraph.number
    return _remove_paragraphs(page, appendix_numbers)


def score_boilerplate(page: Page) -> dict[Element, float]:
    """Return the weight of each element that is likely boilerplate."""
    outlines, weights = _build_outlines(page), {}
    comment_articles = _find_comment_articles(outlines)
    in_article = set()
    in_code = set()
    in_boilerplate = set()
    for element in page.elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if element.tag in ("pre", "code") or element.parent in in_code:
            in_code.add(element)
        elif element.attributes or element.tag in _BOILERPLATE_TAGS:
            if (
                weight := _boilerplate_weight(
                    element, outlines.get(element), element in in_article
                )
            ) < 1:
                weights[element] = weight
        if element in comment_articles and element.parent in in_article:
            weights.setdefault(element, _DOUBTFUL)
        if weights.get(element, 1) < _DOUBTFUL or element.parent in in_boilerplate:
            in_boilerplate.add(element)

    # An empty <article> or <main> means the page has no main text, so no fallback is needed.
    has_empty_content = any(
        element.tag in ("article", "main")
        and element not in outlines
        and element not in in_boilerplate
        for element in page.elements
    )
    n_content = sum(
        block not in in_boilerplate and not link_chars
        for _, _, block, link_chars in page.paragraphs
    )
    if has_empty_content or n_content >= 2:
        return {
            e: _CERTAIN if weight == _LAST_RESORT else weight
            for e, weight in weights.items()
        }
    return weights


def _remove_paragraphs(page: Page, numbers: set[int]) -> Page:
    return Page(
        page.elements, [run for run in page.runs if run.paragraph not in numbers]
    )


def _find_comment_articles(outlines: dict[Element, _Outline]) -> set[Element]:
    """Find sibling articles with a footer and no heading, the HTML spec's markup for comments."""
    candidates = [
        element
        for element, outline in outlines.items()
        if element.tag == "article"
        and "footer" in outline.tags
        and outline.tags.isdisjoint(HEADINGS)
    ]
    counts_by_parent = Counter(article.parent for article in candidates)
    return {article for article in candidates if counts_by_parent[article.parent] > 1}


def _boilerplate_weight(
    element: Element, outline: _Outline | None, in_article: bool
) -> float:
    """Return an element's score multiplier, which is 1 if it isn't boilerplate.

    ``outline`` is ``None`` if the element contains no paragraphs, i.e. it is empty or inline.
    """
    if element.tag in ("html", "body", "main") or not (
        names := _boilerplate_names(element, outline)
    ):
        return 1
    words = frozenset().union(*names)
    if words & (_BOILERPLATE_WORDS | {"form", "site"}) == {"header"}:
        has_title = outline and outline.tags & HEADINGS
        is_content_header = has_title and (
            element.parent.tag == "section" or has_content_marker(element.parent)
        )
        if (
            in_article
            or is_content_header
            or words & _CONTENT_WORDS
            or element.tag in ("tr", "th")
        ):
            return 1
    if not outline or not outline.is_like_article and not outline.holds_main_part:
        return _CERTAIN
    is_post = has_content_marker(element) and outline.first.block.tag in ("h1", "h2")
    if outline.holds_main_part or is_post:
        return _DOUBTFUL
    if words & _COMMENT_WORDS or element.tag in _LANDMARK_TAGS:
        return _CERTAIN
    is_unambiguous = any(
        name <= _KNOWN_WORDS - _CONTENT_WORDS and name & _STRONG_BOILERPLATE_WORDS
        for name in names
    )
    return (
        _LAST_RESORT if is_unambiguous and "article" not in outline.tags else _DOUBTFUL
    )


def _boilerplate_names(
    element: Element, outline: _Outline | None
) -> list[frozenset[str]]:
    """Return the tokenized tag, class, itemprop, role and id names that indicate boilerplate."""
    keywords = (
        _STRONG_BOILERPLATE_WORDS if element.tag in HEADINGS else _BOILERPLATE_WORDS
    )
    candidates = _tokenize_attributes(element, "class", "itemprop", "role")
    # A post's other classes name its author and topics, which may include keywords like "cookies".
    is_post = element.tag == "article" and any(
        name and name <= _CONTENT_WORDS for name in candidates
    )
    strong_keywords = _COMMENT_WORDS if is_post else _STRONG_BOILERPLATE_WORDS
    names = [
        n
        for n in candidates
        if n & keywords and (n <= _KNOWN_WORDS or outline and n & strong_keywords)
    ]
    if element.tag in _BOILERPLATE_TAGS:
        names.append(frozenset([element.tag]))
    # aria-hidden marks decorative elements, but also the whole page while a dialog is open.
    if element.attributes.get("aria-hidden") == "true":
        names.append(frozenset(["hidden"]))

    # An id is often just a section anchor generated from the heading.
    title = (
        outline.first.text if outline and outline.first.block.tag in HEADINGS else ""
    )
    for name in _tokenize_attributes(element, "id"):
        is_known = name <= _KNOWN_WORDS
        strong_matches = name & _STRONG_BOILERPLATE_WORDS
        is_slug = (
            len(title) < 200
            and name == _words(title)
            and not (is_known and strong_matches)
        )
        is_widget = (
            name & (_ADVERT_WORDS | _COMMENT_WORDS)
            or element.tag == "div"
            and strong_matches
        )
        if (
            name & keywords
            and (is_known or is_widget)
            and not is_slug
            and name != {"discussion"}
        ):
            names.append(name)
    return names


def _tokenize_attributes(element: Element, *attributes: str) -> list[frozenset[str]]:
    names = " ".join(
        element.attributes.get(attribute, "") for attribute in attributes
    ).split()
    return [_words(name) for name in names if not _MODIFIER_CLASS.search(name)]


@lru_cache(maxsize=4096)
def _words(name: str) -> frozenset[str]:
    words = map(str.lower, _WORD.findall(name))
    return frozenset(part for word in words for part in _COMPOUNDS.get(word, [word]))


def _build_outlines(page: Page) -> dict[Element, _Outline]:
    outlines = {}
    for paragraph in page.paragraphs:
        ancestor = paragraph.block
        while ancestor and ancestor not in outlines:
            outlines[ancestor], ancestor = _Outline(paragraph), ancestor.parent
        outlines[paragraph.block].last = paragraph.number
        outlines[paragraph.block].n_prose += _is_prose(paragraph)
    for element in page.elements[:0:-1]:
        if outline := outlines.get(element):
            if element.tag in HEADINGS or element.tag in ("article", "footer", "main"):
                outline.tags.add(element.tag)
            ancestor = outlines[element.parent]
            ancestor.last, ancestor.n_prose = (
                max(ancestor.last, outline.last),
                ancestor.n_prose + outline.n_prose,
            )
            ancestor.tags |= outline.tags
    return outlines


def _enclosing_outline(
    paragraph: Paragraph, outlines: dict[Element, _Outline]
) -> _Outline:
    """Return the outline of the nearest enclosing element with more than one paragraph."""
    element = paragraph.block
    while element.parent and outlines[element].first.number == outlines[element].last:
        element = element.parent
    return outlines[element]


def _is_prose(paragraph: Paragraph) -> bool:
    non_link_chars = len(paragraph.text) - paragraph.link_chars
    return non_link_chars >= MIN_PARAGRAPH_CHARS and paragraph.block.tag not in HEADINGS


def _is_appendix_heading(paragraph: Paragraph) -> bool:
    _, text, block, link_chars = paragraph
    is_heading = block.tag in HEADINGS and block.tag != "h1" and link_chars < len(text)
    return is_heading and bool(_APPENDIX_HEADING.fullmatch(text))


def _starts_next_section(paragraph: Paragraph, heading: Paragraph) -> bool:
    """Return whether a paragraph is an ``h1`` or a higher-level sibling of ``heading``."""
    block = paragraph.block
    heading_block = heading.block
    is_sibling_heading = block.tag in HEADINGS and block.parent is heading_block.parent
    return block.tag == "h1" or is_sibling_heading and block.tag < heading_block.tag
