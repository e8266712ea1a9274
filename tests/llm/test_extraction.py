"""Test HTML parsing, LSTM gradients and main-text extraction on unseen layouts. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colscope.llm.extraction import BiLstm, extract_main_text, fit_labeller
from colscope.llm.extraction.blocks import extract_leaf_blocks
from colscope.llm.extraction.lstm import pad
from tests.helpers import collect_dicts, table
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id long, url string, html string"

TITLE = "The mill on the river"
FIRST_PARAGRAPH = "The old mill stood by the river for three hundred years, and ground the corn of every farm in the valley."
SECOND_PARAGRAPH = "When the last miller left, the wheel stopped, and the swallows took over the loft where the sacks once lay."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = "<p>I grew up near that place and remember it well, so thank you very much for writing all of this down.</p>"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Start", "Towns", "Folk", "Maps")
    )
    + "</ul>"
)
LAYOUTS = [
    f"<header><h1>Valley Times</h1><nav>{NAV_LINKS_HTML}</nav></header><main>{ARTICLE_HTML}</main><footer>{COMMENT_HTML}</footer>",
    f'<div id="cookie-notice">{COMMENT_HTML}</div><div class="post-body">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML * 3}</div>',
    f'<article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside><section class="comments"><article>{COMMENT_HTML}</article></section></article>',
    f'<body class="has-sidebar"><form><article>{ARTICLE_HTML}</article><div class="sideBar">{COMMENT_HTML}</div></form>',
    f'<article><header><h1>{TITLE}</h1><p>By a writer</p></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{COMMENT_HTML}</div>'
    f"<p>{SECOND_PARAGRAPH}<form><label>Your name</label><button>Send</button></form></article>",
    f'<div class="menu">{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div class="footer">{COMMENT_HTML}</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2021 Valley Times. All rights reserved.</div>",
    f'<div>{COMMENT_HTML}</div><article>{ARTICLE_HTML}<p style="display: none">{FIRST_PARAGRAPH}</p></article>',
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(table(spark, SCHEMA, []))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a<b>b</b> <I>c</I><br>d &amp;lt; &#233;&nbsp;e</p>f",
            ["ab c d &lt; é e", "f"],
        ),
        (
            '<script>x = "</p>"</script><STYLE>p{}</STYLE><!-- <p>no</p> --><title>no</title>yes',
            ["yes"],
        ),
        ('<p title="a > b" x=it\'s>1 < 2<p>3<li>4<li>5', ["1 < 2", "3", "4", "5"]),
        (
            "<svg><path/><text>no</text></svg><template><p>no</template>yes<script>cut off",
            ["yes"],
        ),
        ("<b><p>one</b> two</p></i></div>three<p", ["one two", "three"]),
        ('<pre>x <span class="comment"># y</span></pre>', ["x # y"]),
    ],
)
def test_parses_html_like_a_browser(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "li",
                "a",
                "td",
                "svg",
                "nav",
                "<!--",
                '"',
                "=",
                " ",
                "&",
                "x",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        {
            name: weights.astype(float)
            for name, weights in BiLstm.untrained(3, 4, 2, rng).weights.items()
        }
    )
    lengths = np.array([5, 2, 1])
    batch = pad([rng.normal(size=(n, 3)) for n in lengths]), pad(
        [rng.integers(2, size=n) for n in lengths]
    )
    _, gradients = model.loss_and_gradients(*batch, lengths)
    for name, weights in model.weights.items():
        step = 1e-6 * rng.normal(size=weights.shape)
        model_plus, model_minus = (
            BiLstm(model.weights | {name: weights + delta}) for delta in (step, -step)
        )
        loss_diff = (
            model_plus.loss_and_gradients(*batch, lengths)[0]
            - model_minus.loss_and_gradients(*batch, lengths)[0]
        )
        assert loss_diff / 2 == pytest.approx((gradients[name] * step).sum(), rel=1e-4)


def test_bilstm_learns_labels_from_both_ends_of_sequence():
    rng = np.random.default_rng(0)

    def make_example():
        features = np.zeros((rng.integers(4, 14), 2), np.float32)
        features[0, 0], features[-1, 1] = rng.integers(2, size=2)
        return features, np.full(len(features), features.sum() == 2, np.float32)

    model = BiLstm.untrained(2, 8, 8, rng)
    held_out = [make_example() for _ in range(50)]
    model.train([[make_example() for _ in range(16)] for _ in range(200)], 0.05)
    assert all(
        (predicted == labels).all()
        for predicted, (_, labels) in zip(
            model.label([x for x, _ in held_out]), held_out
        )
    )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages_df = table(
        spark, SCHEMA, [(page_id, None, html) for page_id, html in enumerate(LAYOUTS)]
    )
    actual = dict(
        extract_main_text(pages_df, labeller).select("page_id", "text").collect()
    )
    assert actual == dict.fromkeys(
        range(len(LAYOUTS)), f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_handles_edge_case_rows_and_long_deeply_nested_pages(spark, labeller):
    long_html = f"<nav>{NAV_LINKS_HTML}</nav>{'<div>' * 5000}<article>{f'<p>{FIRST_PARAGRAPH} 🙂' * 5000}</article><footer>{COMMENT_HTML}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}"),
        (None, "u", long_html),
        (None, "u", long_html),
    ]
    actual = (
        extract_main_text(with_clashing_columns(table(spark, SCHEMA, rows)), labeller)
        .orderBy("page_id")
        .collect()
    )
    expected_text = " ".join([f"{FIRST_PARAGRAPH} 🙂"] * 5000)
    assert [(row.page_id, row.url, row.n_chars) for row in actual] == [
        (None, "u", len(expected_text)),
        (None, "u", len(expected_text)),
        (1, "u", 0),
        (2, None, 0),
        (3, "u", 0),
    ]
    assert {row.text for row in actual} == {expected_text, ""}
    assert collect_dicts(extract_main_text(table(spark, SCHEMA, []), labeller)) == []
