"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import evaluate_expression
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import generate_prose
from truestars.llm import html_text
from truestars.llm.html_text import (
    cluster_threshold,
    extract_article,
    gaussian_smooth,
    main_text,
)
from truestars.llm.queries import page_main_text
from truestars.sources.tables import read_table

BLOCKS = [
    "Short start.",
    generate_prose(1),
    generate_prose(2, 40),
    "Yes.",
    generate_prose(3, 120),
    "The end.",
]
ARTICLE = " ".join(["Title", *BLOCKS])
HEADLINE = "<h1>Title</h1>"


def render_each(template, texts):
    return "".join(template.format(text) for text in texts)


PARAGRAPHS = render_each("<p>{}</p>", BLOCKS)
MENU = (
    "<ul>"
    + render_each('<li><a href="/">{}</a></li>', generate_prose(4, 8).split())
    + "</ul>"
)
NOTICE = generate_prose(5, 25)
BLURB = generate_prose(6, 30)
COMMENTS_HTML = render_each(
    "<div><span><b>someone</b></span><p>{}</p></div>",
    [generate_prose(n, 50) for n in range(7)],
)
LONG_POSTS = [generate_prose(n, 200) for n in range(20, 32)]
THREAD_HTML = render_each("<div><b>someone</b><p>{}</p></div>", LONG_POSTS)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{HEADLINE}"
    f"{PARAGRAPHS}</article><section>{COMMENTS_HTML}</section></main><aside><p>{BLURB}</p></aside>"
    f"<form><p>{NOTICE}</p><input><button>Go</button></form><footer>{NOTICE}</footer>",
    "named": f'<div id="cookieBanner"><p>{NOTICE}</p></div><div class="post has-comments">'
    f'{HEADLINE}<div class="ad-slot">{BLURB}</div>{PARAGRAPHS}<div class="comments">{COMMENTS_HTML}'
    f'</div></div><div class="side_bar widget"><p>{BLURB}</p></div>',
    "without any hints": f"<div>{MENU}</div><div>{NOTICE}</div><div>{HEADLINE}{PARAGRAPHS}</div>"
    f"<div>{MENU}</div><div>{COMMENTS_HTML}</div><div>{BLURB}</div>",
    "opaque names": f'<div class="c1">{MENU}</div><div class="c2"><p>{NOTICE}</p></div>'
    f'<div class="c3">{HEADLINE}<div class="c4">{PARAGRAPHS}{MENU}</div><div class="c5">{COMMENTS_HTML}'
    f'</div></div><div class="c6"><p>{BLURB}</p></div>',
    "table": f"<table><tr><td>{MENU}<td>{HEADLINE}{'<br><br>'.join(BLOCKS)}"
    f"<tr><td>{NOTICE}</table>",
    "a div for each paragraph": f"<div>{MENU}</div><div>{HEADLINE}"
    f"{render_each('<div class=t>{}</div>', BLOCKS)}</div><div>{MENU}{NOTICE}</div>",
    "sections": f"{MENU}<div>{HEADLINE}<section>{render_each('<p>{}', BLOCKS[:3])}</section>"
    f"<section>{render_each('<p>{}', BLOCKS[3:])}</section></div><div>{NOTICE}</div>",
    "inside a form": f'<form><div class="sidebar-left">{MENU}<div>{HEADLINE}{PARAGRAPHS}</div>'
    f"</div></form>",
    "header in the article": f"<article><header>{HEADLINE}<p>By someone</p></header>{PARAGRAPHS}"
    f"<footer>{MENU}</footer></article>",
    "comments as inner articles": f"<article>{HEADLINE}{PARAGRAPHS}<article><p>{BLURB}</article>",
    "comments as other articles": f"<div>{HEADLINE}{PARAGRAPHS}</div>"
    + render_each("<article><p>{}</p></article>", [BLURB] * 8),
    "a sidebar that looks alike": f"<div>{HEADLINE}{PARAGRAPHS}</div><div><p>{BLURB}</p></div>",
    "split around links": f"<div>{HEADLINE}<div class=a>{render_each('<p>{}', BLOCKS[:3])}</div>{MENU}"
    f"<div class=b>{render_each('<p>{}', BLOCKS[3:])}</div></div><div>{NOTICE}</div>",
    "bare body": f"{MENU}{HEADLINE}{PARAGRAPHS}<div>{MENU}<small><b>Small</b> print</small></div>",
    "a far longer thread": f"<div class=a>{HEADLINE}{PARAGRAPHS}</div><div class=b>{THREAD_HTML}</div>",
    "a far longer sidebar": f"<div>{HEADLINE}{PARAGRAPHS}</div>"
    f"<div class=z>{render_each('<p>{}', LONG_POSTS)}</div>",
    "comments under a heading": f"<article>{HEADLINE}{PARAGRAPHS}<h2>Comments</h2>{THREAD_HTML}",
    "comments as a list": f"<div>{HEADLINE}{PARAGRAPHS}<h3>12 Responses</h3>"
    f"<ol>{render_each('<li>someone<p>{}', LONG_POSTS)}</ol></div>",
    "named for machines": f"<article>{HEADLINE}{PARAGRAPHS}<div itemprop=comment>{BLURB}</div>"
    f'<section aria-label="Reader comments">{COMMENTS_HTML}</section></article>',
    "a labelled advert": f"<article>{HEADLINE}<div><p>Advertisement<p>{BLURB}</div>{PARAGRAPHS}",
    "links under a heading": f"<article>{HEADLINE}{PARAGRAPHS}<h3>More</h3>{MENU}</article>",
    "names of states": '<div class="content-sidebar-wrap"><div class="post comments-open">'
    f"<div class=entry-header>{HEADLINE}</div><div class=entry-content>{PARAGRAPHS}</div></div>"
    f"<div id=comments>{THREAD_HTML}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x="<p>no</p>"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}<!-- <p>no</p> --></body></html>"
    assert extract_article(page) == ARTICLE
    assert extract_article(page.replace("><", ">\n  <")) == ARTICLE


WRAPPERS = {
    "sections": "<section><div>{}</div></section>",
    "grid": '<div class="row"><div class="col">{}</div></div>',
    "plain": "<div><div><div>{}</div></div></div>",
}


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("holder", ["main", "div", "body"])
def test_keeps_all_separately_wrapped_sections(holder, wrapper):
    sections = render_each(WRAPPERS[wrapper].format("<p>{}</p>"), BLOCKS)
    boilerplate = (
        f"<aside><p>{BLURB}</p></aside><div><h3>Your views</h3>{COMMENTS_HTML}</div>"
    )
    page = f"<{holder}>{MENU}{HEADLINE}{sections}{boilerplate}</{holder}><div class=z>{NOTICE}</div>"
    assert extract_article(page) == ARTICLE


@pytest.mark.parametrize("wrapper", ["sections", "grid"])
@pytest.mark.parametrize("beside_headline", [0, 2])
def test_handles_headline_in_section_wrapper(wrapper, beside_headline):
    first_section = HEADLINE + render_each("<p>{}</p>", BLOCKS[:beside_headline])
    sections = [
        first_section,
        *(f"<p>{block}</p>" for block in BLOCKS[beside_headline:]),
    ]
    page = f"{MENU}{render_each(WRAPPERS[wrapper], sections)}<div class=z><p>{BLURB}</p></div>"
    assert extract_article(page) == ARTICLE


def test_sections_with_different_markup_preserve_headings_and_order():
    a, b, c, d = LONG_POSTS[:4]
    page = f"<main><div class=a>{HEADLINE}<p>{a}</p></div>{MENU}<div class=ad>{BLURB}</div>"
    page += f"<section><h2>Two</h2><div class=b><p>{b}</p></div></section><div class=c>{c}</div>"
    page += f"<div><div class=d><p>{d}</p><p>End.</p></div></div></main><p>{NOTICE}</p>"
    assert extract_article(page) == f"Title {a} Two {b} {c} {d} End."


def test_title_tag_distinguishes_headline_from_site_name():
    page = f"<title>A short story | Site</title><body><div><h1>Site</h1><p>{NOTICE}</p></div>"
    page += f'{MENU}<div class="x"><h2>A short story</h2><p>{BLURB}</p></div>'
    assert extract_article(page) == f"A short story {BLURB}"


def test_prefers_single_paragraph_article_over_longer_comment_thread():
    page = f"<div class=a>{HEADLINE}<p>{generate_prose(1)}</p></div><div class=b>{THREAD_HTML}</div>"
    assert extract_article(page) == f"Title {generate_prose(1)}"


def test_keeps_article_section_titled_comments():
    page = (
        f"<article>{HEADLINE}{PARAGRAPHS}<section><h2>Comments</h2><p>{BLURB}</section>"
    )
    assert extract_article(page) == f"{ARTICLE} Comments {BLURB}"


A = generate_prose(40, 45)
B = generate_prose(41, 35)
TWO_PARAGRAPHS = f"<p>{A}</p><p>{B}</p>"
ADVERT = '<div><a href="/"><img></a><span><b>Buy</b> <i>now</i></span><span><b>9</b>$</span></div>'

MISLEADING_PAGES = {
    f'<main>{HEADLINE}<div class="elementor-widget">{TWO_PARAGRAPHS}</div></main>': f"Title {A} {B}",
    f'{MENU}<main><div class="elementor-widget">{TWO_PARAGRAPHS}</div></main><p>{NOTICE}': f"{A} {B}",
    f'<div class="widget Blog"><h3>Title</h3><div>{TWO_PARAGRAPHS}</div></div><div>{NOTICE}</div>': (
        f"Title {A} {B}"
    ),
    f'{HEADLINE}<div class="sidebar">{TWO_PARAGRAPHS}</div>': f"Title {A} {B}",
    f'{HEADLINE}<article class="recipe cookie-recipe">{TWO_PARAGRAPHS}</article>{NOTICE}': f"Title {A} {B}",
    f'<article>{HEADLINE}{PARAGRAPHS}<section id="related-work"><h2>Others</h2><p>{A}</section>'
    f'<section id="social-history"><p>{B}</section></article>': f"{ARTICLE} Others {A} {B}",
    f'<article>{TWO_PARAGRAPHS}<p>At <span class="share-price">41</span> <i class=ad>or</i> so.</article>': (
        f"{A} {B} At 41 or so."
    ),
    f"<article><header><span>News</span>{HEADLINE}<p>{BLURB}</p></header><section>"
    f"<header><h2>Part</h2></header>{TWO_PARAGRAPHS}</section></article>": f"News Title {BLURB} Part {A} {B}",
    f'<article>{TWO_PARAGRAPHS}<ul><li>See <a href="/">the full annual report</a></ul></article>': (
        f"{A} {B} See the full annual report"
    ),
    f"<article>{HEADLINE}<p>{A}</p>{ADVERT}<p>{B}</p><div>{COMMENTS_HTML}</div>": f"Title {A} {B}",
    f"<main><section>{HEADLINE}{TWO_PARAGRAPHS}</section><section>{COMMENTS_HTML}</section>": f"Title {A} {B}",
    f"<div class=a>{HEADLINE}<p>{BLURB}</div><div class=b>{TWO_PARAGRAPHS}</div>": f"Title {BLURB} {A} {B}",
    f"<title>Site</title><div>{HEADLINE}{PARAGRAPHS}</div><div><h4>Site</h4>{NOTICE}": ARTICLE,
    f'<div class="sidebar-left"><h2>Title</h2>{TWO_PARAGRAPHS}</div><div>{NOTICE}</div><div class=t>{THREAD_HTML}': (
        f"Title {A} {B}"
    ),
    f"<article><p>{A}</p></article><div><p>{LONG_POSTS[0]}</p></div>": A,
    f"<div class=post><header>{HEADLINE}</header><div>{TWO_PARAGRAPHS}</div></div>": f"Title {A} {B}",
    f"<article><p>{A}</p><div><figure><img><figcaption>A small cat</figure></div><p>{B}": (
        f"{A} A small cat {B}"
    ),
    f"<article>{HEADLINE}</article><div class=ad>{NOTICE}</div>": "Title",
    f"<nav>{MENU}</nav><div class=ad>{NOTICE}</div><footer>{BLURB}</footer>": "",
    f"<article>{TWO_PARAGRAPHS}<div><table>{'<tr><td>1<td>kg' * 9}</table></div><span class=ad>{BLURB}</span>"
    f"<div><pre>{'<span class=comment>#</span> ' * 30}</pre></div></article>": (
        " ".join([A, B, *["1 kg"] * 9, *"#" * 30])
    ),
}


@pytest.mark.parametrize("page", MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES)))
def test_separates_content_from_boilerplate_with_misleading_or_missing_hints(page):
    assert extract_article(page) == MISLEADING_PAGES[page]


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("name", ["", "comments"])
@pytest.mark.parametrize("count", [0, 1, 3, 200])
def test_extraction_is_independent_of_comment_count(heading, name, count):
    posts = render_each(
        "<div><b>someone</b><p>{}</p></div>",
        [generate_prose(n, 900) for n in range(count)],
    )
    page = f'<div class="layout sidebar-left"><article><{heading}>Title</{heading}>{TWO_PARAGRAPHS}</article>'
    assert (
        extract_article(f'{page}</div><div class="{name}">{posts}</div>')
        == f"Title {A} {B}"
    )


def test_smoothing_and_threshold_control_retained_text(monkeypatch):
    page = f"<article>{HEADLINE}{TWO_PARAGRAPHS}<div class=n>Note.</div>{TWO_PARAGRAPHS}{ADVERT}{TWO_PARAGRAPHS}</article>"
    assert extract_article(page) == f"Title {A} {B} Note. {A} {B} {A} {B}"
    assert "Note." not in extract_article(page, smoothing=0)
    monkeypatch.setattr(html_text, "cluster_threshold", lambda _: 0)
    assert "Buy now" in extract_article(page)


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        " plain\n text ": "plain text",
        f"<nav>{MENU}</nav>": "",
        "<p>a<b>b</b>c &amp;lt; &#233;&eacute;&nbsp;\t&am<br>d": "abc &lt; éé &am d",
        "<p>1 < 2<![what]></p><p hidden>no</p></div></p>": "1 < 2",
        '<p>see <a href="/">this</a> for more</p>': "see this for more",
        "<div>" * 20_000 + "deep": "deep",
        f"<article>{'<p>word and word' * 20_000}": " ".join(["word and word"] * 20_000),
    }
    assert evaluate_expression(spark, main_text, "string", expected_by_page) == list(
        expected_by_page.values()
    )
    assert evaluate_expression(spark, main_text, "string", []) == []


TAGS = "p div a li td table article header h1 form script nav span".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += ["text ", "<", "&#", "<![", "<!--"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = gaussian_smooth(
        np.array([1, 0, 1, 0, 1, 300, 2, 400, 0, 1, 0, 1, 0.0]), 1.0
    )
    is_dense = smoothed >= cluster_threshold(smoothed)
    assert is_dense[5:8].all() and not is_dense[:3].any() and not is_dense[-3:].any()
    np.testing.assert_allclose(gaussian_smooth(np.full(2, 7.0), 1.0), 7.0)


def article(page):
    inner_html = re.search(r"(?s)<article>(.*)</article>", page)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())


def test_extracts_sample_pages_without_semantic_tags_or_class_names(
    tables_of_two_sizes,
):
    for page in pq.read_table(f"{tables_of_two_sizes}/pages.parquet")[
        "html"
    ].to_pylist():
        stripped_page = re.sub(
            r"<(/?)(?:article|div|footer|nav)\b[^>]*>", r"<\1div>", page
        )
        assert extract_article(stripped_page) == extract_article(page) == article(page)


def test_extracts_exact_article_from_sample_pages_without_shuffle(spark, sample_tables):
    pages_df = read_table(spark, sample_tables, "pages")
    expected = [
        (page_id, url, article(page)) for page_id, url, page in collect_rows(pages_df)
    ]
    assert_same_rows(
        page_main_text(spark, sample_tables), [(*row, len(row[2])) for row in expected]
    )
    assert "Exchange" not in get_query_plan(pages_df.select(main_text("html")))
