"""Main-text extraction using a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM labels each
block using the whole page as context (Leonhardt et al., "Boilerplate Removal using a Neural Sequence
Labeling Model", 2020). Extraction is a single pass with no shuffle, and the model is under 100 kB.
"""

import zlib
from functools import lru_cache, partial
from itertools import chain, compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, octet_length, xxhash64
from pyspark.sql.types import StringType, StructField

from viewmill.llm import page_labels as marks
from viewmill.llm.html_blocks import Block, extract_leaf_blocks
from viewmill.llm.lstm import BiLSTM
from viewmill.llm.page_labels import LabelledPage, augment_layout, label_by_markup
from viewmill.llm.tasks import map_column, sizes_to_offsets
from viewmill.llm.words import Words

# Common path tokens get a dedicated feature; all other tokens, and all words, are hashed into a few buckets.
_PATH_VOCABULARY = dict.fromkeys(
    (
        *marks.ARTICLE_SELECTORS,
        *marks.BOILERPLATE_SELECTORS,
        *marks.HEADER_SELECTORS,
        *marks.NEUTRAL_SELECTORS,
        *marks.LEAF_TAGS,
    )
)
_FEATURE_INDEX = {name: index for index, name in enumerate(_PATH_VOCABULARY)}
_HASHED_NAMES, _HASHED_WORDS = 16, 32
_NUM_PATH_FEATURES = len(_FEATURE_INDEX) + _HASHED_NAMES
_NUM_FEATURES = _NUM_PATH_FEATURES + _HASHED_WORDS + 2
_HIDDEN, _PAGES_PER_STEP = 16, 32


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Build a feature vector per block: path tokens, hashed word frequencies, length and link density."""
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    path_indices = [_path_feature_indices(block.path) for block in blocks]
    rows = np.repeat(np.arange(len(blocks)), np.fromiter(map(len, path_indices), int))
    features[rows, np.fromiter(chain.from_iterable(path_indices), int)] = 1
    words = Words(
        pa.array([block.text for block in blocks], pa.large_string()),
        fold_ascii_case=True,
    )
    bins = np.repeat(np.arange(len(blocks)), words.counts) * _HASHED_WORDS
    bins += (words.fingerprints() % np.uint64(_HASHED_WORDS)).astype(int)
    counts = np.bincount(bins, minlength=len(blocks) * _HASHED_WORDS).reshape(
        -1, _HASHED_WORDS
    )
    features[:, _NUM_PATH_FEATURES:-2] = counts / (words.counts[:, None] + 4)
    features[:, -2] = np.tanh(np.log1p(words.counts) / 4)
    features[:, -1] = [block.link_share for block in blocks]
    return features


@lru_cache(maxsize=4096)
def _path_feature_indices(path: frozenset[str]) -> tuple[int, ...]:
    return tuple(
        _FEATURE_INDEX.get(
            name, len(_FEATURE_INDEX) + zlib.crc32(name.encode()) % _HASHED_NAMES
        )
        for name in path
    )


def train_block_labeller(
    pages: DataFrame, max_pages: int = 400, max_page_bytes: int = 128 << 10
) -> BiLSTM:
    """Train on a hash-based sample of at most `max_pages` pages with article markup, each up to `max_page_bytes`."""
    html = col("html")
    eligible = pages.select("html").filter(
        (octet_length(html) <= max_page_bytes) & html.rlike("(?i)<(article|main)")
    )
    # Sample the hashes first so that only the selected pages are transferred, regardless of the partition count.
    page_hash = xxhash64(html).alias("draw")
    sampled_hashes = (
        eligible.select(page_hash).distinct().orderBy("draw").limit(max_pages)
    )
    sample = (
        eligible.select(html, page_hash)
        .join(broadcast(sampled_hashes), "draw")
        .distinct()
        .collect()
    )
    labelled = (
        label_by_markup(extract_leaf_blocks(row.html)) for row in sorted(sample)
    )
    return fit_block_labeller([page for page in labelled if page])


def fit_block_labeller(
    pages: list[LabelledPage], steps: int = 400, seed: int = 0
) -> BiLSTM:
    """Fit the model on labelled pages with layout augmentation. Falls back to a synthetic page if `pages` is empty."""
    rng = Random(seed)
    pages = pages or [
        [
            (Block("text " * size, "p", frozenset({"article", "p"}), 0.0), True)
            for size in range(1, 60)
        ]
    ]
    block_texts = [block.text for page in pages for block, _ in page]

    def sample_example() -> LabelledPage:
        page = rng.choice(pages)
        if rng.random() < 0.75 and any(is_main for _, is_main in page):
            return augment_layout(page, block_texts, rng)
        return page

    def sample_batch() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        examples = [sample_example() for _ in range(_PAGES_PER_STEP)]
        blocks, labels = zip(*chain.from_iterable(examples))
        return (
            vectorize_blocks(blocks),
            np.array([len(page) for page in examples]),
            np.array(labels, np.float32),
        )

    return BiLSTM.untrained(_NUM_FEATURES, _HIDDEN, np.random.default_rng(seed)).train(
        sample_batch() for _ in range(steps)
    )


def extract_main_text(pages: DataFrame, model: BiLSTM) -> DataFrame:
    """Replace `html` with `text` (the page's main-content blocks joined by newlines) and its length, `n_chars`.

    A page that is null or has no main content yields an empty string. Rows are processed independently. Other
    columns are preserved, except that existing `text` and `n_chars` columns are overwritten.
    """
    df = pages.withColumn("html", col("html").cast("string"))
    extracted = map_column(
        df,
        "html",
        StructField("text", StringType()),
        partial(_extract_main_text_batch, model),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_main_text_batch(model: BiLSTM, htmls: pa.Array) -> pa.Array:
    pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
    blocks = list(chain.from_iterable(pages))
    lengths = np.array([len(page) for page in pages])
    is_main = model.log_odds(vectorize_blocks(blocks), lengths) > 0
    main_blocks = (
        compress(blocks[start:end], is_main[start:end])
        for start, end in pairwise(sizes_to_offsets(lengths))
    )
    return pa.array(
        ["\n".join(block.text for block in page) for page in main_blocks], pa.string()
    )
