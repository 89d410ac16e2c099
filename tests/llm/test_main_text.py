"""Tests for main-text extraction on synthetic HTML pages."""

import html
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm.web.main_text import main_text, with_main_text
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset

A, B, C, OTHER = (" ".join(generate_text(60, seed).split()) for seed in "abcd")
LINKS = "".join(
    f'<li><a href="/{n}">Section number {n}, and more</a>' for n in range(30)
)
COMMENTS = f"<div><b>Name</b><p>{OTHER}</div>" * 9
FRAGMENTS = [
    *"<>/&;!?-[]=\"' x\x00",
    *(
        "<p>",
        "<div>",
        "</div>",
        "<article>",
        "<li>",
        "<a href>",
        "</b>",
        "<![",
        "<![CDATA[",
    ),
    *(
        "&#",
        "&#x",
        "9" * 5000,
        "0" * 5000,
        "<script>",
        "<form>",
        "<header>",
        "<h1>",
        "<main>",
    ),
    *(
        "<h3>2 Comments</h3>",
        "<i class=ad>",
        "<div class=widget>",
        "<nav>",
        "</body>",
        "<!--",
        A,
    ),
]
PAGES = {
    "marked up by its tags": f"""<head><title>Site</title><style>p{{}}</style>
        <script>var t = "</p>";</script></head><header>{OTHER}</header><nav><ul>{LINKS}</ul></nav>
        <article><p>{A}<aside>{OTHER}</aside><p>{B}<form>{OTHER}</form><p>{C}</article>
        <footer>{OTHER}</footer>""",
    "marked up by its classes": f"""<body class="with-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="post has-comments"><p>{A}</p><div class="ad-slot">{OTHER}</div><p>{B}
        <span class="sponsored">{OTHER}</span></p><p hidden>{OTHER}</p><p>{C}</p></div>
        <div class="comment-list">{f"<article><p>{OTHER}</article>" * 20}</div>""",
    "without any hint": f"""<div><ul>{LINKS}</ul></div><div><p>{A}<p>{B}<ul>{LINKS}</ul><p>{C}</div>
        <div><p>Short.</p><p>Tiny.</p></div>""",
    "outweighed by links": f"""<div>{f'<p><a href="/">{OTHER}</a> Hi' * 9}</div>
        <div><p>{A}<p>{B}<p>{C}</div>""",
    "split among siblings": f"""<div><div class="k"><p>{A}<p>{B}</div><div class="z"><ul>{LINKS}
        </ul></div><div class="k"><p>{C}</div></div>""",
    "split into sections": f"""<article><section><div><p>{A}<p>{B}</div></section>
        <section><div><div><p>{C}</div></div></section></article><div><p>{OTHER}</div>""",
    "within a form and a table": f"""<form><table><tr><td><ul>{LINKS}</ul><td><h1>{A}</h1>{B}<br>
        <br>{C}</table></form>""",
    "beside comments that no class names": f"""<div class="x1">{OTHER}</div><div class="x2"><p>{A}
        <p>{B}<p>{C}<div><h3>2 Comments</h3><p>{OTHER}</div></div>
        <div class="x3">{f"<div><b>Name</b><p>{OTHER}</div>" * 4}</div>""",
    "in divisions": f"<div><div>{A}</div><div>{B}</div><div>{C}</div></div><ul>{LINKS}</ul>",
    "with stray and misnested tags": f"</div><b><div>{A}</b> {B}</span></p>{C}<!-- {OTHER} -->",
    "open for comments": f'<article class="post comments-open"><p>{A}<p>{B}<p>{C}</article>',
    "with sharing turned on": f'<article class="post social-enabled"><p>{A}<p>{B}<p>{C}</article>',
    **{
        f"inside <{start}>": f"""<ul>{LINKS}</ul><{start}><div><h3>{A}</h3><p>{B}<p>{C}</div>
            <div class="sidebar"><h3>About</h3><p>{OTHER}<p>{OTHER}<p>{OTHER}<p>{OTHER}</div>
            </{start.split()[0]}><div>Made by hand, with all rights reserved.</div>"""
        for start in ("form", "div class=content-sidebar-wrap", "div class=widget")
    },
    "directly inside a widget": f"""<main><div>Welcome to these pages, dear reader.</div><div>
        <div class="widget"><h2>{A}</h2><p>{B}<p>{C}</div>
        <div class="widget"><h2>About</h2><p>{OTHER}</div></div></main>""",
    "inside nothing but furniture": f'<div class="sidebar-left"><h2>{A}</h2><p>{B}<p>{C}</div>',
    "after a menu that never ends": f"<nav><ul>{LINKS}</ul><main><p>{A}<p>{B}<p>{C}</main>",
    "in sections named by subject": f"""<article><section id="related-work"><p>{A}</section>
        <section id="discussion"><h2 id="binary-search">{B}</h2></section>
        <p><span class="hljs-comment">{C}</span><section id="comments"><p>{OTHER}</section>
        <div id="div-gpt-ad-1">{OTHER}</div><div class="share-buttons">{OTHER}</div></article>""",
    "with a header of its own": f"""<header><h1>Site</h1><p>{OTHER}</header>
        <article><header><h1>{A}</h1><p>{B}</p></header><p>{C}<footer>{OTHER}</footer></article>""",
    "with comments as further paragraphs": f"""<div><p>{A}<p>{B}<p>{C}<h3>3 Comments</h3>
        <p>{OTHER}<h3>Name</h3>{OTHER}{COMMENTS}</div>""",
    "with a wrapped heading before its comments": f"""<article><p>{A}<p>{B}<p>{C}
        <div><h2>Leave a reply</h2></div>{COMMENTS}</article>""",
    "after a link that never ends": f'<a href="/">Home<div><p>{A}<p>{B}<p>{C}</div>',
    "beside teasers that are links as a whole": f"""<div><p>{A}<p>{B}<p>{C}</div>
        <div>{f'<a href="/"><div><p>{OTHER}</div></a>' * 9}</div>""",
    "behind an open dialog": f"""<div aria-hidden="true"><article><p>{A}<i aria-hidden="true">*</i>
        <p>{B}<p>{C}</article></div><div role="dialog"><p>{OTHER}</div>""",
    "partly folded": f'<article><p>{A}<div hidden="until-found"><p>{B}<p>{C}</div></article>',
    "filed under cookies": f"""<article class="post author-ad-lee topic-cookies"><p>{A}<p>{B}<p>{C}
        </article><div><p>{OTHER}<p>{OTHER}</div>""",
    "among names without hyphens": f"""<div class="topnav">{OTHER}</div><div id="cookiebanner">
        {OTHER}</div><p>{A}<ins class="adsbygoogle">{OTHER}</ins><p>{B}<p>{C}
        <ol class="commentlist">{f"<li><p>{OTHER}" * 7}</ol><div id="sitefooter">{OTHER}</div>""",
    "marked up by microdata": f"""<div itemprop="articleBody"><p>{A}<p>{B}<p>{C}</div>
        <div>{f'<div itemprop="comment"><p>{OTHER}</div>' * 9}</div>""",
    "with comments as inner articles": f"""<article><p>{A}<p>{B}<p>{C}
        <section>{f"<article><footer>By Name</footer><p>{OTHER}</article>" * 5}</article>""",
    "made of inner articles": f"""<article><p>{A}<article><h2>{B}</h2><footer>Noon</footer>
        </article><article><p>{C}</article></article>""",
    "as a signed inner article": f"""<article><h1>{A}</h1>
        <article><p>{B}<p>{C}<footer>By Name</footer></article></article>""",
    "with captions and controls": f"""<article><a class="skip-link" href="#a">Skip to content</a>
        <p>{A}<div>- Advertisement -</div><p>{B}<math><annotation>x^2</annotation></math><p>{C}
        <fieldset><legend>Vote</legend><label>Yes<input></label></fieldset></article>""",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == f"{A} {B} {C}"


@pytest.mark.parametrize(
    "heading",
    [
        *(
            "One comment",
            "No comments yet",
            "1,204 comments",
            "Comments (1,204)",
            "3 Kommentare",
        ),
        *(
            "3 thoughts on “Title”",
            '12 Responses to "Title"',
            "4 comments on this post",
        ),
        *("1 commentaire", "Join the discussion", "You may also like"),
    ],
)
def test_drops_content_after_boilerplate_heading(heading):
    assert (
        main_text(f"<div><p>{A}<p>{B}<h2>{heading}</h2>{COMMENTS}</div>") == f"{A} {B}"
    )


@pytest.mark.parametrize(
    "heading",
    [
        "5 thoughts on baking",
        "Comments on the method",
        "Responses",
        "Kommentar",
        "Advertisement",
    ],
)
def test_keeps_section_whose_heading_resembles_boilerplate(heading):
    assert (
        main_text(f"<div><p>{A}<h2>{heading}</h2><p>{B}</div>") == f"{A} {heading} {B}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain\n text", "plain text"),
        ("<p>f<b>oo</b> 1 < 2", "foo 1 < 2"),
        ("&amp;amp; &lt;p&gt; &#233;&eacute;&#x1F642;", "&amp; <p> éé🙂"),
        ('<div class="x"><p>first</div><div class="y"><p>other</div>', "first"),
        ("<article><h1>Hi</h1><p>a<br>b<li>c<li>d</article><p>" + OTHER, "Hi a b c d"),
        (f'<div class="ad">{OTHER}</div><article></article><footer>{OTHER}', ""),
        (f"<ul>{LINKS}</ul>", ""),
        (f'<article><p>{A}<p><a href="/">A link.</a></article>', f"{A} A link."),
        ("<p>text<script>never closed", "text"),
        (
            f"<div><p>Short news.</div><div><h3>9 Comments</h3>{COMMENTS}</div>",
            "Short news.",
        ),
        (
            f"<div><h1>News</h1><p>Short.</div><div id=sidebar><h3>Us</h3>{COMMENTS}",
            "News Short.",
        ),
        (f"<article></article><div id=sidebar><h3>Us</h3>{COMMENTS}</div>", ""),
        (
            f"<article><h1>T</h1><h4>3 Comments</h4><p>{A}</article>",
            f"T 3 Comments {A}",
        ),
        (
            f'<article><p>{A}<div id="oat-cookies"><h2>Oat cookies</h2>Mm.',
            f"{A} Oat cookies Mm.",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("<p>a <![foo bar]> b <?php c ?> d</p>", "a b d"),
        (
            f"<p>a &#{'1' * 5000}; b &#{'0' * 5000}65; &#x{'f' * 5000}",
            "a \ufffd b A \ufffd",
        ),
        ("<p>if x<y then y>x, or a<b<c<d e.</p>", "if xx, or a<c<d e."),
        ("<p>if x<y then go on.</p>", "if x<y then go on."),
        ('<p title=\'a>b\' id="<">Next<a href="/cut', "Next"),
        ("<p>a<SCRIPT src=x />b<script><!-- </scripty> </script >c<br/>d", "abc d"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<a ",
        "if x<y then ",
        '<a b="',
        "<a b='<c' ",
        "<!--",
        "<![",
        "<",
        "&#1",
        "<h3>1 Comment",
    ],
)
def test_parses_one_megabyte_of_malformed_markup_within_time_limit(unit):
    start_time = time.process_time()
    main_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_extracts_full_text_from_edge_case_rows(spark):
    long_text = generate_text(200_000, "long") + ' <"end">'
    paragraphs = "".join(f"<p>{html.escape(line)}" for line in long_text.split("\n"))
    rows = [(1, None), (2, ""), (None, "<p>a"), (3, "<p>b"), (3, "<p>b")]
    rows += [(4, paragraphs), (5, "<div><b>" * 20_000 + "deep")]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text", "page"
    )
    extracted_df = with_main_text(pages_df)
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, " ".join(long_text.split())),
    ]
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        [*expected, (5, "deep")]
    )
    assert_conflicting_columns_preserved(extracted_df, "page")
    assert with_main_text(pages_df.limit(0)).collect() == []
