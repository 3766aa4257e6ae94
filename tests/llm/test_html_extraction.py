"""Tests for HTML main text extraction. All pages are synthetic."""

import random
import time
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pytest

from roadband.llm.boosting import BoostedTrees, fit_boosted_trees
from roadband.llm.dom import parse_pages
from roadband.llm.dom_features import TreeIndex
from roadband.llm.html_extraction import (
    decode,
    extract_main_text,
    layout_model,
    extract_main_text_batch,
    train_extractor,
)
from roadband.llm.page_layouts import generate_labelled_pages
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, table
from tests.llm.hand_written_pages import build_labelled_pages

SCHEMA = "html string, text string"

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower road had closed to all traffic in both directions."
SECOND_PARAGRAPH = "Engineers expect it to open again on Friday, once the bridge has been inspected and the debris cleared away."
READER_COMMENT = "I drive there every day, and this was bound to happen sooner or later, as anyone could have told them."
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Weather")
)
BODY = f"<h1>Road closed</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
ARTICLE = f"Road closed\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"<header><h1>The Gazette</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</article></section></main>'
    f"<aside><p>{READER_COMMENT}</aside><footer>All rights reserved.</footer>",
    "named": f'<div id="cookieNotice">We use cookies.<button>OK</button></div><ul class="top-menu">{NAV_LINKS}</ul>'
    f'<div class="wrap"><div class="post-content">{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</div></div>'
    f'<div class="comment-list"><div><p>{READER_COMMENT}</div><div><p>{READER_COMMENT} {READER_COMMENT}</div></div>',
    "unnamed": f"<div><ul>{NAV_LINKS}</ul></div><div><div>{BODY}</div><div><ul>{NAV_LINKS}</ul></div></div>© Gazette",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{BODY}</table><div>© Gazette</div>",
    "interrupted": f'<article><h1>Road closed</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{READER_COMMENT}</div>'
    f'<script>f("<p>x")</script><p>{SECOND_PARAGRAPH}</p><form><label>Your address</label><input></form>'
    f'<p style="display: none">{READER_COMMENT}</article>',
    "misleading": f'<form><div class="has-sidebar"><nav><ul>{NAV_LINKS}</ul></nav>'
    f'<article class="post author-7 comments-open">{BODY}</article><aside><p>{READER_COMMENT}</aside></div></form>',
    "bare": BODY,
    "nested deeply": f"{'<div>' * 1000}<article>{BODY}</article><aside><p>{READER_COMMENT}</aside><footer>Imprint</footer>",
    "sections named like clutter": f'<article><h1>Road closed</h1><section id="discussion"><p>{FIRST_PARAGRAPH}</section>'
    f'<section id="legal-background"><p>{SECOND_PARAGRAPH}</section></article>',
    "blocks named like clutter": f'<article><h2 id="related-work">Road closed</h2><p>{FIRST_PARAGRAPH}'
    f'<p class="border-top">{SECOND_PARAGRAPH}</article>',
    "script with a slash": f"<article>{BODY}<script src=/a/>var y=2;</script></article>",
    "empty script of XHTML": f'<script src="a"/><article>{BODY}</article><script>var y=2;</script>',
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(name):
    page = f"<!DOCTYPE html><html><head><title>Gazette</title><style>p{{}}</style></head><body>{LAYOUTS[name]}</body>"
    assert extract_main_text_batch([page], layout_model()) == [ARTICLE]


@pytest.mark.parametrize(
    "markup",
    ["{}", "<p>{}</p>", "<html><body><div>{}</div></body></html>", "<article><p>{}"],
)
@pytest.mark.parametrize("text", ["x", "Closed today", FIRST_PARAGRAPH])
def test_preserves_content_of_text_only_page(markup, text):
    assert extract_main_text_batch([markup.format(text)], layout_model()) == [text]


@pytest.mark.parametrize(
    "wrapper", ["<form>{}</form>", '<div class="content-sidebar-wrap">{}</div>']
)
@pytest.mark.parametrize("beside", ["", f"<nav><ul>{NAV_LINKS}</ul></nav>"])
def test_extracts_article_without_h1_from_misleading_wrapper(wrapper, beside):
    page = beside + wrapper.format(
        f"<h2>Road closed</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{READER_COMMENT}"
    )
    assert extract_main_text_batch([page], layout_model()) == [
        f"{ARTICLE}\n{READER_COMMENT}"
    ]


def test_article_only_pages_match_stdlib_html_parser():
    class TextBlockParser(HTMLParser):
        def __init__(self, page: str) -> None:
            super().__init__()
            self.blocks = [""]
            self.feed(page)

        def handle_starttag(self, tag, attributes):
            self.blocks += [""] * (tag in ("h1", "h2", "p", "blockquote", "br"))

        def handle_data(self, data):
            self.blocks[-1] += "" if self.cdata_elem else data

    inline = [
        "<b>bold</b>",
        '<span class="search-term">bridge</span>',
        "<math><mi>x</mi><mo>=</mo><mn>2</mn></math>",
    ]
    inline += [
        "<ruby>橋<rt>hashi</rt></ruby>",
        "&lt;&eacute;&#233;&amp;",
        "<!-- <p> -->",
        " \n\t",
        "<br>",
    ]
    inline += [
        "<svg><path d='M0'/></svg>",
        "<script>if (a<b) f('</p>')</script>",
        "<a href=/x/>y</a>",
        "<img alt='>'>",
    ]
    rng, pages = random.Random(26), []
    for _ in range(100):
        tags = ["h1", *rng.choices(["p", "p", "h2", "blockquote"], k=rng.randint(1, 6))]
        blocks = (
            f"<{tag}>{FIRST_PARAGRAPH}{''.join(rng.sample(inline, 3))} {SECOND_PARAGRAPH}</{tag}>"
            for tag in tags
        )
        pages.append(f"<article>{''.join(blocks)}</article>")
    expected = [
        "\n".join(
            " ".join(block.split())
            for block in TextBlockParser(page).blocks
            if block.strip()
        )
        for page in pages
    ]
    assert extract_main_text_batch(pages, layout_model()) == expected


def test_precision_and_recall_on_hand_written_pages():
    pages, expected_blocks = zip(*build_labelled_pages().values())
    extracted = [
        text.split("\n") for text in extract_main_text_batch(pages, layout_model())
    ]
    true_positives = sum(
        block in expected
        for actual, expected in zip(extracted, expected_blocks)
        for block in actual
    )
    assert (
        true_positives / sum(map(len, extracted)) > 0.95
        and true_positives / sum(map(len, expected_blocks)) > 0.95
    )


def test_reloaded_model_extracts_same_text(tmp_path):
    layout_model().save(tmp_path / "trees")
    assert extract_main_text_batch(
        [LAYOUTS["named"]], BoostedTrees.load(tmp_path / "trees")
    ) == [ARTICLE]


def test_precision_and_recall_on_held_out_layouts():
    pages, texts = zip(*generate_labelled_pages(300, seed=99))
    pairs = [
        (set(a.split("\n")), set(b.split("\n")))
        for a, b in zip(extract_main_text_batch(pages, layout_model()), texts)
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives / sum(len(actual) for actual, _ in pairs) > 0.98
    assert true_positives / sum(len(expected) for _, expected in pairs) > 0.98


def test_decode_selects_highest_scoring_rooted_subtree():
    tree = TreeIndex(parse_pages(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"]))
    masks = [np.array(mask) for mask in product([False, True], repeat=len(tree.parent))]
    valid_masks = [mask for mask in masks if (mask[tree.parent] | ~mask).all()]
    for log_odds in np.random.default_rng(0).normal(size=(30, len(tree.parent))):
        assert (
            decode(tree, log_odds)
            == max(valid_masks, key=lambda mask: log_odds[mask].sum())
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((4, 4000))
    labels = (features[0] > 0.4) & (features[1] < 0.6) | (features[2] > 0.8)
    model = fit_boosted_trees(features[:, :3000], labels[:3000], trees=20)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "<a ", "<!--", "<b></i>", "</p>", '<p x="', "<script ", "&#1", "1", "<"],
)
def test_adversarial_markup_takes_linear_time(fragment):
    model = layout_model()
    start_time = time.process_time()
    extract_main_text_batch(["&#" + fragment * 30_000], model)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    markup = "<article><p title='a>b'>1 &lt; 2 &amp;amp; <b>caf</b>&eacute;\n\t&#x1F600;<!-- <p>no -->"
    markup += f"<br>{FIRST_PARAGRAPH} 3 < 4"
    paragraphs = [f"{number} {FIRST_PARAGRAPH}" for number in range(5000)]
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS}</ul></nav>", ""),
        *[(markup, f"1 < 2 &amp; café 😀\n{FIRST_PARAGRAPH} 3 < 4")] * 2,
        (f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n".join(paragraphs)),
    ]
    result = extract_main_text(
        table(spark, [(page, "old") for page, _ in expected], SCHEMA)
    ).cache()
    assert_rows_equal(
        result.select("html", "text", "n_chars"),
        [(page, text, len(text)) for page, text in expected],
    )
    assert_extra_columns_unchanged(result)
    assert rows(extract_main_text(table(spark, [], SCHEMA))) == []


def test_extractor_learns_from_labelled_pages(spark):
    def make_labelled_page(number: int) -> tuple[str, str]:
        return (
            f"<div><p>{FIRST_PARAGRAPH} {number}</div><footer>Imprint {number}</footer>",
            f"Imprint {number}",
        )

    model = train_extractor(
        table(
            spark,
            [*map(make_labelled_page, range(60)), (None, "x"), ("x", None)],
            SCHEMA,
        ),
        sample_rows=40,
    )
    assert extract_main_text_batch([make_labelled_page(99)[0]], model) == ["Imprint 99"]
