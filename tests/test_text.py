"""Test text expressions against Python's string methods and HTML entity tables."""

import html
import re
import unicodedata
from html.entities import html5
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import evaluate_expression, create_listings_df
from tests.compare import assert_same_rows, collect_rows
from truestars.functions import markup, text
from truestars.operators.listings import extract_description_text
from truestars.plans.reshaping import normalize_broken_markup

ALPHABET = "aZéÉßǆяЖブ3½ _-'.<&😀́​" + text.WHITE_SPACE


# Markup fragments mapped to their expected normalized text.
FRAGMENTS = {
    **dict.fromkeys(["<br />", "</B>", '<a href="x?a&amp;b">', "<!-- > -->"], ""),
    **dict.fromkeys(["<script>a<b</script>", "<STYLE>p > i</STYLE>"], ""),
    **{
        "Word": "word",
        " ": " ",
        "< ": "< ",
        "<3": "<3",
        ">": ">",
        "& ": "& ",
        ";": ";",
    },
    **{"&amp;": "&", "&lt;": "<", "&#39;": "'", "&Egrave;": "è", "lt;": "lt;"},
}


def python_words(value):
    runs = groupby(value, lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(chars) for is_word, chars in runs if is_word]


@pytest.mark.parametrize(
    "expression, in_python",
    [
        (text.strip, str.strip),
        (text.title_case, str.title),
        (text.remove_special_chars, lambda value: re.sub(r"[^\sA-Za-z0-9]", "", value)),
        (text.words, python_words),
    ],
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(values=st.lists(st.text(ALPHABET, max_size=12), min_size=60, max_size=60))
def test_expression_matches_python(spark, expression, in_python, values):
    assert evaluate_expression(spark, expression, "string", values) == list(
        map(in_python, values)
    )


def test_truncate_text_counts_code_points(spark):
    values = ["x" * 50, "😀" * 51, None]
    truncated = evaluate_expression(
        spark, lambda value: text.truncate_text(value, 50), "string", values
    )
    assert truncated == ["x" * 50, "😀" * 47 + "...", None]


def test_decodes_all_named_references_and_numeric_edge_cases(spark):
    code_points = [
        0,
        9,
        38,
        65,
        128,
        129,
        159,
        160,
        0xD800,
        0xFEFF,
        0x1F44D,
        0x110000,
        10**30,
    ]
    values = [f"a&{name}b" for name in html5 if name.endswith(";")]
    values += [f"&#{n};&#x{n:x};&#X000{n:X};;" for n in code_points]
    assert evaluate_expression(
        spark, markup.decode_references, "string", values
    ) == list(map(html.unescape, values))


def test_normalize_text(spark):
    cases = {
        None: "",
        " <b>A</b><br>B &amp; C ": "ab & c",
        "I <3 it, 1 < 2 > 0": "i <3 it, 1 < 2 > 0",
        "(paid < 20)<br>then<3<i>x</i>": "(paid < 20)then<3x",
        "&lt;b&gt;kept&lt;/b&gt; &amp;amp; R&D; && &": "<b>kept</b> &amp; r&d; && &",
        "<STYLE a=1>p > i {}</Style >x<script>if (a<b) '</p>'</script>y": "xy",
        "<!-- <script> > -->a<script><!--</script>b-->": "ab-->",
        "<scripted>stays</scripted><?pi?><!DOCTYPE x>": "stays",
        "&nbsp;CR&Egrave;ME \n Ω\x1f": "crème \n ω",
        "&am<b>p; cut <a href=": "& cut <a href=",
        "amp; starts like a reference&lt;": "amp; starts like a reference<",
    }
    assert evaluate_expression(spark, markup.normalize_text, "string", cases) == list(
        cases.values()
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    documents=st.lists(
        st.lists(st.sampled_from(list(FRAGMENTS))), min_size=60, max_size=60
    )
)
def test_fragment_normalization_is_context_independent(spark, documents):
    actual = evaluate_expression(
        spark, markup.normalize_text, "string", map("".join, documents)
    )
    assert actual == [
        "".join(map(FRAGMENTS.get, fragments)).strip() for fragments in documents
    ]


def test_recover_text_from_broken_markup(spark):
    # Synthetic, deliberately malformed markup.
    cases = {
        None: "",
        "<ul><li>Soft<li>Strong</b> R&D &copy 2020": "Soft Strong R&D © 2020",
        '<img alt="a > b" src=x>Seen<BR/>next <i>li</i>ne': "Seen next line",
        "<![CDATA[Kept words]]><style>p {}</style>": "Kept words",
        "Ends here <span class=": "Ends here",
        'One <a href="cut <b>two</b> <div': "One two",
        "Cheap (I paid < 20, x<y or so) <3": "Cheap (I paid < 20, x<y or so) <3",
        "Shown<!-- never closed": "Shown",
        "it&#39s ?a=1&copy=2 &amp;amp;": "it's ?a=1&copy=2 &amp;",
    }
    assert evaluate_expression(spark, markup.recover_text, "string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("expression", [markup.normalize_text, markup.recover_text])
def test_long_pathological_inputs_are_fully_processed(spark, expression):
    # Synthetic, deliberately pathological inputs.
    values = [
        fragment * 100_000 + "--></script>]]> end"
        for fragment in ("<a ", "<!--", "<script ", "&a")
    ]
    values.append("<a " + 'x="y" ' * 100_000 + "> end")
    assert all(
        result.endswith("end")
        for result in evaluate_expression(spark, expression, "string", values)
    )


def test_unclosed_markup_does_not_affect_next_paragraph(spark):
    meta = create_listings_df(
        spark, [{"description": ["One <!-- open", None, "<p>Two"]}, {}]
    )
    assert_same_rows(
        extract_description_text(meta),
        [(0, None, ["One", "", "Two"], "One\nTwo"), (1, None, [], "")],
    )


def test_no_markup_is_left_in_the_sample_descriptions(spark, sample_tables):
    texts = collect_rows(
        normalize_broken_markup(spark, sample_tables).select("description_text")
    )
    markup_pattern = re.compile(
        r"(?i)</?(a|b|br|div|img|li|p|script|span|style|ul)\b|CDATA|<!--|&#"
    )
    assert any(value for (value,) in texts)
    assert not [value for (value,) in texts if markup_pattern.search(value)]
