"""Test HTML block parsing, LSTM gradients and article extraction on unseen pages."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.html_blocks import parse_blocks
from offblock.llm.html_extraction import extract_articles, fit_labeller, with_article
from offblock.llm.html_layouts import SyntheticPageGenerator
from offblock.llm.lstm import BiLstm
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows

# A synthetic news article and its surrounding boilerplate.
ARTICLE_PARTS = [
    "Ferry returns after the winter",
    "The island ferry made its first crossing of the year on Monday, two weeks later than planned, "
    "after workers replaced the ramp that the January storm had torn from the pier.",
    "Until May it will sail three times a day. Fares stay as they were, the harbour office said, "
    "and bicycles travel free on weekdays.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*ARTICLE_PARTS)
BOILERPLATE_TEXT = "I took that boat many times as a child and I am glad that it is running again at last."
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = [
    f"<header><h1>Harbour Post</h1><nav>{LINKS}</nav></header><div id=cookieBanner>{BOILERPLATE_TEXT}</div>"
    f"<main><article>{ARTICLE_HTML}</article><section id=comments><h2>2 comments</h2><article><p>{BOILERPLATE_TEXT}"
    f"</article></section></main><aside><p>{BOILERPLATE_TEXT}</aside><footer><p>{BOILERPLATE_TEXT}</footer>",
    f"<body class=has-sidebar><div class=top-menu>{LINKS}</div><div class=post-content>{ARTICLE_HTML}"
    f"<div class=ad-slot>{BOILERPLATE_TEXT}</div></div><div class=comment-list><p>{BOILERPLATE_TEXT}</div>"
    "<form><label>Your address</label><input><button>Send</button></form>",
    f"<article><header><h1>{ARTICLE_PARTS[0]}</h1></header><p>{ARTICLE_PARTS[1]}<aside>{BOILERPLATE_TEXT}</aside>"
    f"<p>{ARTICLE_PARTS[2]}<div class=comments><p>{BOILERPLATE_TEXT}</p></div></article>",
    f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}</div><div>&copy; Harbour Post</div>",
    f"<div class=with-sidebar><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</aside></div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{LINKS}</table>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller(spark, small_tables):
    return fit_labeller(spark.read.parquet(f"{small_tables}/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a <B>b</B>c\n\t d<p>e<br/>f", ["a bc d", "e", "f"]),
        ("&lt;b&gt; &amp;amp; &#228;&#x1F600;&nbsp;x", ["<b> &amp; ä😀 x"]),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        ("<a title='1 > 0' href=it's>1 < 2</a><svg/>!", ["1 < 2!"]),
        ("</div>a<div>b<script>never closed", ["a", "b"]),
        ("<p> </p><p>cut off <a href='", ["cut off"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_omitted_end_tags_do_not_increase_depth():
    blocks = parse_blocks("<ul><li><p><b>a<li>b<ul><li>c</ul></ul><p><a>d</a>e<p>f")
    assert [block.element.depth for block in blocks] == [3, 2, 4, 1, 1]
    assert [block.link_share for block in blocks] == [0, 0, 0, 0.5, 0]


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;x", "<p>", "</p>", "<li>", "<b>", "</b>", "<tr>"])
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(parts):
    assert all(
        block.text == block.text.strip() != "" for block in parse_blocks("".join(parts))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5)
    lengths = np.array([3, 1, 6, 3])
    network.weights = {
        name: 4 * values.astype(float) for name, values in network.weights.items()
    }
    examples = [
        (rng.normal(size=(n, 5)), rng.integers(2, size=n).astype(float))
        for n in lengths
    ]
    features, labels = map(np.concatenate, zip(*examples, strict=True))

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        probabilities = network.predict(network.embed(features), lengths)
        network.weights[name] -= delta
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in network.gradients(examples).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert np.sum(gradient * step) == pytest.approx(central_diff, rel=1e-4), name


def test_bilstm_learns_from_both_ends_of_sequence():
    def make_example(first, last):
        features = np.zeros((7, 2), np.float32)
        features[0, 0], features[-1, 1] = first, last
        return features, np.full(7, first and last, np.float32)

    examples = [make_example(a, b) for a in (0, 1) for b in (0, 1)]
    network = BiLstm(2)
    network.fit(examples, 150)
    for features, labels in examples:
        assert (
            network.predict(network.embed(features), np.array([7])).round() == labels
        ).all()


def test_extracts_exact_articles_from_unseen_pages(spark, large_tables, labeller):
    pages = spark.read.parquet(f"{large_tables}/pages.parquet")
    for html, text in (
        with_article(pages, labeller).select("html", "article.text").collect()
    ):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        lines = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", inner_html)
        )
        assert text == "\n".join(filter(None, lines))


@pytest.mark.parametrize(
    "html",
    LAYOUTS,
    ids=["semantic", "classes", "nested", "anonymous", "wrapped", "table", "bare"],
)
def test_extracts_article_from_handwritten_layouts(labeller, html):
    assert extract_articles(pa.array([html]), labeller)[0]["text"].as_py() == "\n".join(
        ARTICLE_PARTS
    )


def test_labeller_generalizes_to_unseen_random_layouts(labeller):
    generator = SyntheticPageGenerator([*ARTICLE_PARTS, BOILERPLATE_TEXT] * 5, seed=1)
    pages = [generator.page() for _ in range(300)]
    texts = extract_articles(pa.array([page.html for page in pages]), labeller).field(
        "text"
    )
    intersection = union = 0
    for page, text in zip(pages, texts.to_pylist(), strict=True):
        labelled = zip(parse_blocks(page.html), page.labels, strict=True)
        expected = {block.text for block, label in labelled if label}
        actual = set(text.splitlines())
        intersection = intersection + len(expected & actual)
        union = union + len(expected | actual)
    assert intersection / union >= 0.95


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{ARTICLE_PARTS[1]}' * 15_000}</article><footer>end"
    rows = [(1, None), (2, ""), (None, f"<nav>{LINKS}</nav>"), (4, long_page)]
    rows.append((5, "<div>" * 50_000))
    pages = spark.createDataFrame(
        rows + [(3, LAYOUTS[0])] * 2, "page_id long, html string"
    )
    result = with_article(with_clashing_columns(pages), labeller).select(
        "page_id", "article.text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (4, "\n".join([ARTICLE_PARTS[1]] * 15_000)),
        (5, ""),
    ]
    assert_rows(result, expected + [(3, "\n".join(ARTICLE_PARTS))] * 2)
