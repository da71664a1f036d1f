"""Test HTML block parsing, BiLSTM gradients and text extraction from unseen layouts. All pages are synthetic."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import prose
from viewmill.llm.html_blocks import extract_leaf_blocks
from viewmill.llm.html_extraction import extract_main_text, train_block_labeller
from viewmill.llm.lstm import BiLSTM

LINKS = "<ul>" + "<li><a href='/'>Some link</a>" * 5 + "</ul>"
TRAINING_LAYOUT = (
    "<nav>{links}</nav><article>{article}</article><footer>{other}</footer>"
)
OTHER_LAYOUTS = [
    "<header><h1>Site</h1></header><main>{article}<section id=comments><p>{other}</section></main><aside>{other}",
    "<div class=cookieBar>{other}</div><div>{links}</div><div class='post-body'>{article}</div><form>{other}</form>",
    "<table><tr><td>{links}<td>{article}<td class=sidebar><p>{other}</table><div id=footer>{other}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    pages = [
        generate_page(rng, TRAINING_LAYOUT, rng.randint(1, 8))[:1] for _ in range(60)
    ]
    return train_block_labeller(spark.createDataFrame([*pages, (None,)], "html string"))


def generate_page(rng, layout, n_paragraphs):
    title, *body = texts = [
        prose(rng, 6),
        *(prose(rng, rng.randint(3, 60)) for _ in range(n_paragraphs)),
    ]
    article = f"<h1>{title}</h1>" + "".join(f"<p>{text}" for text in body)
    return layout.format(links=LINKS, article=article, other=prose(rng, 25)), "\n".join(
        texts
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a &amp;\n <b>b</b>c&#233;<br>d<p>e", ["a & bcé", "d", "e"]),
        (
            "<head><title>t</title><script>x='</p>'</script><body>a<!-- b --><style>c</style>",
            ["a"],
        ),
        (
            "<div hidden><p>a</div></span><![if x]><p>b<svg><text>c</text></svg> d",
            ["b d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=["inline", "unseen", "broken", "deep", "null"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BiLSTM.untrained(5, 3, rng).weights
    network = BiLSTM(
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in initial_weights.items()
        }
    )
    features = rng.normal(size=(9, 5))
    lengths = np.array([3, 0, 5, 1])
    labels = rng.integers(0, 2, 9)

    def compute_perturbed_loss(name, delta):
        logits = BiLSTM(
            network.weights | {name: network.weights[name] + delta}
        ).log_odds(features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, lengths, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        difference = compute_perturbed_loss(name, delta) - compute_perturbed_loss(
            name, -delta
        )
        assert difference == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


def test_extracts_articles_from_training_and_unseen_layouts(spark, random, model):
    layouts = [TRAINING_LAYOUT, *OTHER_LAYOUTS] * 25
    pages = [generate_page(random, layout, random.randint(1, 10)) for layout in layouts]
    result = extract_main_text(
        spark.createDataFrame(pages, "html string, expected string"), model
    ).collect()
    assert np.mean([row.text == row.expected for row in result]) >= 0.97


def test_handles_edge_case_pages(spark, random, model):
    pages = [
        (None, ""),
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}", ""),
        generate_page(random, TRAINING_LAYOUT, 3000),
    ]
    pages_df = spark.createDataFrame(
        [(*page, "extra") for page in pages],
        "html string, expected string, text string",
    )
    actual = [
        (row.text, row.n_chars) for row in extract_main_text(pages_df, model).collect()
    ]
    assert actual == [(expected, len(expected)) for _, expected in pages]
