"""Tests for exact belief propagation and main text extraction on seen and unseen page layouts."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import folder, queries
from gaugeworks.llm.extraction import (
    FRAME,
    Forest,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    load,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

LABELLED_PAGES_SCHEMA = "html string, main_text string"

# Synthetic test pages.
A, B, C = (make_text(seed, 40).capitalize() + "." for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About"))
    + "</ul>"
)
LAYOUTS = {
    "every kind of clutter": (
        f"""<title>T</title><header><h1>Site</h1>{MENU}</header><div id="cookieNotice">We use cookies.</div>
        <main><article><header><h1>Title</h1></header><p>{A}<div class="ad">Buy!</div><p>{B}</p>
        <form><label>Mail</label><button>Go</button></form><footer>Tags</footer><section class="comments">
        {f"<article><p>{C}</p></article>" * 40}</section></article><aside><p>{C}</p></aside></main><footer>{C}""",
        ["Title", A, B],
    ),
    "rich article": (
        f"""<nav>{MENU}</nav><article><h2>Head</h2><div>Lead</div><ul><li>one<li>two</ul><blockquote>{A}</blockquote>
        <table><tr><td>1<td>2<tr><td>3</table><pre>x = 1 <span class="comment"># set</span></pre>
        <p>See <a href="a>b">this</a>, <em>un</em>broken <span class="x">a</span> <span class="y">b</span>
        <span hidden>secret</span> end.<p><a href="/">A link alone</a><p>All rights reserved.</article>""",
        [
            "Head",
            "Lead",
            "one",
            "two",
            A,
            "1",
            "2",
            "3",
            "x = 1 # set",
            "See this, unbroken a b end.",
            "A link alone",
            "All rights reserved.",
        ],
    ),
    "named divisions": (
        f"""<div class="page has-sidebar"><div id="menu">{MENU}</div><div class="post"><h1>Title</h1><div>{A}</div>
        <div>Short.</div><div>{B}</div></div><div class="sidebar"><p>{C}</p></div></div><div id="footer">Bye</div>""",
        ["Title", A, "Short.", B],
    ),
    "remarks in names": (
        f'<div class="no-sidebar"><nav>{MENU}</nav><article class="tag-social"><h2>Title</h2>{A}</article></div>',
        ["Title", A],
    ),
    "nameless divisions": (
        f"<div>{MENU}</div><div><h1>Title</h1><p>{A}</p><p>Ok.</p><p>{B}</p></div><div>&copy; 2024 Site</div>",
        ["Title", A, "Ok.", B],
    ),
    "layout table in a form": (
        f"<form><table><tr><td>{MENU}</td><td><h1>Title</h1>{A}<br><br>{B}</td></tr></table></form>",
        ["Title", A, B],
    ),
    "flat": (
        f"<body>{MENU}<h1>Title</h1><p>{A}<p>{B}<div>&copy; Site</div>",
        ["Title", A, B],
    ),
    "title before the article": (
        f"<nav>{MENU}</nav><main><h1>Title</h1><article>{A}</article></main>",
        ["Title", A],
    ),
    "no article": (f"<nav>{MENU}</nav><footer>{A}</footer>", []),
    "scripts and references": (
        """<ARTICLE><script>"</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no --><p> a &lt;b&gt;
        &amp;amp; 1 < 2 &#x1F600;""",
        ["a <b> &amp; 1 < 2 😀"],
    ),
    "plain text": ("Just  some\nwords", ["Just some words"]),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        label_by_markup(
            folder.read_corpus(spark, sample_dir, "pages").filter("page_id % 2 = 0")
        )
    )


def expected_article_text(markup):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_belief_propagation_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, 1, 4]
    roles = [0, 1, 0, 0, 1, 1]
    potentials = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(2, 3, 3))
    total = 0
    marginals = np.zeros((6, 3))
    pair_marginals = np.zeros((2, 3, 3))
    for states in itertools.product(range(3), repeat=6):
        parent_states = [FRAME if parent < 0 else states[parent] for parent in parents]
        weight = np.exp(
            potentials[range(6), states].sum()
            + transitions[roles, parent_states, states].sum()
        )
        total += weight
        marginals[range(6), states] += weight
        np.add.at(pair_marginals, (roles, parent_states, states), weight)
    result = Forest([parents] * 2, [roles] * 2).infer(
        np.vstack([potentials] * 2), transitions
    )
    for actual, expected in zip(
        result,
        (
            2 * np.log(total),
            np.vstack([marginals] * 2) / total,
            2 * pair_marginals / total,
        ),
    ):
        assert actual == pytest.approx(expected)


def test_extracts_sample_pages_without_a_shuffle(spark, sample_dir):
    expected = [
        (*page, expected_article_text(markup))
        for *page, markup in load(sample_dir, "pages", "page_id", "url", "html")
    ]
    result = queries.main_texts(spark, sample_dir)
    assert_same_rows(
        result.drop("confidence"), [(*row, len(row[-1])) for row in expected]
    )
    assert "Exchange" not in get_physical_plan(result)


def test_extracts_held_out_pages_without_semantic_markup(model, sample_dir):
    held_out = [
        markup
        for page_id, markup in load(sample_dir, "pages", "page_id", "html")
        if page_id % 2
    ]
    stripped = [
        re.sub('<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", markup)
        for markup in held_out
    ]
    assert (
        np.mean(
            [
                text == expected_article_text(page)
                for text, page in zip(model.extract(stripped)["text"], held_out)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_unseen_layouts(model, layout):
    markup, blocks = LAYOUTS[layout]
    assert model.extract([markup])["text"] == ["\n".join(blocks)]


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_labelled_page(seed):
        rng = random.Random(seed)
        parts = [
            (
                rng.choice(["kern", "kern", "rand"]),
                make_text(rng.random(), rng.randint(5, 40)),
            )
            for _ in range(6)
        ]
        markup = "".join(
            f'<div class="{name}"><p>{text}</p></div>' for name, text in parts
        )
        return f"<article>{markup}</article>", "\n".join(
            text for name, text in parts if name == "kern"
        )

    pages, texts = zip(*map(make_labelled_page, range(100, 150)))
    trained = fit_extractor(
        create_local_df(
            spark,
            [*map(make_labelled_page, range(60)), (None, ""), ("<p>x", None)],
            LABELLED_PAGES_SCHEMA,
        )
    )
    untrained = fit_extractor(create_local_df(spark, [], LABELLED_PAGES_SCHEMA))
    assert (
        trained.extract(pages)["text"]
        == list(texts)
        != untrained.extract(pages)["text"]
    )
    assert untrained.extract([markup for markup, _ in LAYOUTS.values()])["text"] == [
        "\n".join(blocks) for _, blocks in LAYOUTS.values()
    ]


def test_handles_edge_case_rows(spark, model):
    # Deliberately malformed HTML.
    expected = [
        (None, ""),
        ("", ""),
        ("<![foo[ x", ""),
        ("<a " * 100_000, ""),
        ("<!--" * 100_000, ""),
        ("<p>x", "x"),
        ("<p>x", "x"),
        ("&#" + "9" * 5000, "\ufffd"),
        ("<article>" + "<div>" * 5000 + "deep", "deep"),
        ("<article>" + f"<p>{A}" * 10_000, "\n".join([A] * 10_000)),
    ]
    pages = with_conflicting_columns(
        create_local_df(
            spark, [(markup, 7) for markup, _ in expected], "html string, text int"
        )
    )
    assert_same_rows(extract_main_text(pages, model).select("html", "text"), expected)
    assert extract_main_text(pages.limit(0), model).count() == 0


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                "<b id=ad>",
                *"<p> </p> <a> </a> <li> <h1> </h2> </b> <!--".split(),
            ]
        )
    )
)
def test_extracted_lines_are_non_empty_with_collapsed_whitespace(model, fragments):
    (text,) = model.extract(["".join(fragments)])["text"]
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
