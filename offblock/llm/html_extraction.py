"""Extract article text from web pages by sequence labelling.

Each page is a sequence of leaf blocks. A block's feature vector combines its tag path, a hashed
bag of words and a few numeric features. A bidirectional LSTM labels it using full-page context.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from offblock.llm.html_blocks import (
    PART_NAMES,
    PATH_NAMES,
    Block,
    parse_blocks,
    path_mask,
)
from offblock.llm.html_layouts import SyntheticPageGenerator
from offblock.llm.lstm import BiLstm
from offblock.llm.tasks import sizes_to_offsets, make_text_udf, struct_array
from offblock.llm.words import NON_ALNUM_LOWER_TABLE, TokenizedTexts

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 32_000
COMPOSED_PAGES = 1200
TRAINING_STEPS = 400

_OVERSAMPLING = 5
_WORD_BITS = 7
_NUM_NUMERIC_FEATURES = 6
_NUM_PATH_FEATURES = 3 * len(PATH_NAMES)
_NUM_FEATURES = _NUM_PATH_FEATURES + (1 << _WORD_BITS) + _NUM_NUMERIC_FEATURES
_BLOCKS_PER_BATCH = 4096

_ARTICLE_MASK = path_mask(PART_NAMES["article"])
_BOILERPLATE_MASK = (
    path_mask(name for names in PART_NAMES.values() for name in names) & ~_ARTICLE_MASK
)
_HEADER_MASK = path_mask(["header"])
_TITLE_MASK = path_mask(["h1", "h2"])


def _extract_block_features(
    page: Sequence[Block],
) -> list[tuple[bytes, str, tuple[float, ...]]]:
    """Return each block's bitmasks (path, nearest section, own tag), text and numeric features."""
    containers = [block.element.box or block.element for block in page]
    non_link_chars: Counter[int] = Counter()
    for block, container in zip(page, containers, strict=True):
        non_link_chars[id(container.parent)] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max(non_link_chars.values(), default=0) + 1
    block_features = []
    for block, container in zip(page, containers, strict=True):
        bits = block.element.path << len(PATH_NAMES) | block.element.part
        bits = bits << len(PATH_NAMES) | path_mask([container.tag])
        numeric_features = (
            math.log(min(len(block.text), 1000)) / 3 - 1,
            block.link_share,
            min(block.closed, 4) / 2,
            min(block.opened, 4) / 2,
            block.closed > 1,
            non_link_chars[id(container.parent)] / max_non_link_chars,
        )
        block_features.append(
            (
                bits.to_bytes(_NUM_PATH_FEATURES // 8 + 1, "little"),
                block.text,
                numeric_features,
            )
        )
    return block_features


def _vectorize_features(
    block_features: Sequence[tuple[bytes, str, tuple[float, ...]]],
) -> np.ndarray:
    paths, texts, numeric_features = zip(*block_features, strict=True)
    packed = np.frombuffer(b"".join(paths), np.uint8).reshape(len(paths), -1)
    path_bits = np.unpackbits(
        packed, axis=1, count=_NUM_PATH_FEATURES, bitorder="little"
    )
    words = TokenizedTexts(pa.array(texts, pa.string()), NON_ALNUM_LOWER_TABLE)
    buckets = (words.rough_hashes() >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(texts)) << _WORD_BITS, words.counts) + buckets
    )
    term_counts = np.bincount(flat_indices, minlength=len(texts) << _WORD_BITS).reshape(
        len(texts), -1
    )
    return np.hstack(
        [path_bits, term_counts / (words.counts[:, None] + 4), numeric_features],
        dtype=np.float32,
    )


def _is_marked_as_article(block: Block) -> bool:
    path = block.element.path
    boilerplate = path & _BOILERPLATE_MASK
    return bool(path & _ARTICLE_MASK) and (
        not boilerplate or boilerplate == _HEADER_MASK and bool(path & _TITLE_MASK)
    )


def train_labeller(
    sample: Sequence[str],
    synthetic_pages: int = COMPOSED_PAGES,
    steps: int = TRAINING_STEPS,
) -> BiLstm:
    """Train on sample pages with article markup and on synthetic pages built from sample text."""
    pages = [parse_blocks(html) for html in sample]
    labelled = [(page, list(map(_is_marked_as_article, page))) for page in pages]
    labelled = [(page, labels) for page, labels in labelled if any(labels)]
    generator = SyntheticPageGenerator([block.text for page in pages for block in page])
    for _ in range(synthetic_pages):
        html, labels = generator.page()
        labelled.append((parse_blocks(html), labels))
    labeller = BiLstm(_NUM_FEATURES)
    examples = [
        (
            _vectorize_features(_extract_block_features(page)),
            np.array(labels, np.float32),
        )
        for page, labels in labelled
        if page
    ]
    labeller.fit(examples, steps)
    return labeller


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BiLstm:
    """Train a labeller on ``sample_pages`` crawled pages of at most ``sample_page_bytes`` each.

    Pages are sampled by content hash, so the model does not depend on partitioning.
    """
    # Each task sends its own top-k pages, so downsample first to bound the total transferred.
    sample_modulus = pages.count() // (_OVERSAMPLING * max(sample_pages, 1)) + 1
    sample = (
        pages.select(xxhash64("page_id", "html").alias("draw"), "html")
        .filter(
            (octet_length("html") <= sample_page_bytes)
            & (col("draw") % sample_modulus == 0)
        )
        .distinct()
        .orderBy("draw")
        .limit(sample_pages)
    )
    return train_labeller([row.html for row in sample.collect()])


def extract_articles(htmls: pa.Array, labeller: BiLstm) -> pa.Array:
    """Return one article struct per page. See ``with_article`` for the fields."""
    pages = [_extract_block_features(parse_blocks(html)) for html in htmls.to_pylist()]
    blocks = [block for page in pages for block in page]
    block_counts = np.array([len(page) for page in pages])
    is_article = []
    if blocks:
        embeddings = [
            labeller.embed(
                _vectorize_features(blocks[offset : offset + _BLOCKS_PER_BATCH])
            )
            for offset in range(0, len(blocks), _BLOCKS_PER_BATCH)
        ]
        is_article = (
            labeller.predict(np.concatenate(embeddings), block_counts) > 0.5
        ).tolist()
    article_texts = [
        [text for _, text, _ in compress(blocks[start:stop], is_article[start:stop])]
        for start, stop in pairwise(sizes_to_offsets(block_counts).tolist())
    ]
    return struct_array(
        text=pa.array(["\n".join(texts) for texts in article_texts], pa.string()),
        n_blocks=block_counts,
        n_kept=np.array([len(texts) for texts in article_texts]),
    )


def with_article(
    pages: DataFrame, labeller: BiLstm, output: str = "article"
) -> DataFrame:
    """Add a struct column with the article extracted from the full ``html``, without a shuffle.

    ``text`` contains the blocks with article probability above 0.5, one per line in page order,
    with character references decoded and whitespace collapsed. ``n_blocks`` and ``n_kept`` count
    the total and retained blocks. A ``<br>`` ends a block. Null, empty and boilerplate-only pages
    produce an empty string.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        lambda htmls: extract_articles(htmls, labeller),
        "text string, n_blocks long, n_kept long",
    )
    return pages.withColumn(output, extract_udf("html"))
