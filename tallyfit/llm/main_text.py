"""Article extraction and boilerplate removal for web pages using a minimum cut.

A logistic classifier gives each text block its log-odds of being content. These become the block's
capacity from the source (content) or to the sink (boilerplate). Adjacent and sibling blocks are
connected by smoothness edges that penalise differing labels, so a short line within the article is
kept and a long one surrounded by menus is dropped.
"""

import math
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import as_list
from tallyfit.llm.article_scope import mark_headline_scope
from tallyfit.llm.frames import chunked_udf, column, sample_rows, clean_text_column
from tallyfit.llm.min_cut import find_source_side
from tallyfit.llm.page_blocks import TextBlock, Element, Zone, parse_blocks

# Log-odds weight of each block feature before training.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_length": 1.2,
    "link_share": -6.0,
    "ends_sentence": 1.0,
    "paragraph": 1.0,
    "headline": 2.5,
    "heading": 1.0,
    "legal_signs": -3.0,
}
# Log-odds adjustments from the markup, including the penalty for blocks outside a marked article.
ZONE_LOG_ODDS = {Zone.UNMARKED: 0.0, Zone.LIKELY_ARTICLE: 3.0, Zone.ARTICLE: 6.0}
BOILERPLATE_LOG_ODDS = -100.0
OUTSIDE_ARTICLE_LOG_ODDS = -8.0

NEIGHBOUR_COST = 3.0
SIBLING_COST = 0.75
MAX_TREE_DISTANCE = 8
CAPACITY_SCALE = 100
BLOCKS_PER_SAMPLED_PAGE = 40


def fit_block_weights(
    pages: DataFrame,
    sample_size: int = 500,
    prior_strength: float = 0.2,
    id_column: str = "page_id",
    html_column: str = "html",
) -> tuple[float, ...]:
    """Fit the block classifier on at most 40 blocks from each of ``sample_size`` pages.

    Blocks marked up as article or boilerplate serve as labelled examples, from which the classifier
    generalises to pages without such markup. ``prior_strength`` regularises the weights towards
    ``PRIOR_WEIGHTS``, which are returned if there are no labelled examples.
    """

    def extract_examples(chunk: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_labelled_features, as_list(chunk)),
            pa.list_(pa.list_(pa.float64())),
        )

    html_df = pages.select(
        column(id_column).alias("page_id"), clean_text_column(html_column).alias("html")
    )
    examples = chunked_udf(extract_examples, "array<array<double>>")("html")
    sample = sample_rows(html_df, sample_size, "page_id", examples)
    prior = np.array([*PRIOR_WEIGHTS.values()])
    training_data = sample.flatten().flatten().to_numpy().reshape(-1, 1 + len(prior))
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    weights = prior.copy()
    l2_penalty = prior_strength * max(len(labels), 100)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        weights -= np.linalg.solve(hessian, gradient)
    return tuple(weights.tolist())


def extract(
    pages: DataFrame,
    weights: Sequence[float],
    html_column: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add an ``output`` column with all content blocks of each page, space-separated and in order.

    Null, empty and boilerplate-only pages produce an empty string. A block is dropped if keeping
    and dropping it have equal cost. All rows are kept without a shuffle, and an existing column
    named ``output`` is replaced.
    """

    def extract_articles(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html, weights) for html in as_list(chunk)],
            pa.string(),
        )

    return pages.withColumn(
        output, chunked_udf(extract_articles, "string")(clean_text_column(html_column))
    )


def extract_article_text(html: str, weights: Sequence[float]) -> str:
    """Extract the article text from a single HTML page."""
    blocks = parse_blocks(html)
    terminal_capacities = [
        round(
            CAPACITY_SCALE
            * (sum(map(mul, weights, _extract_block_features(block))) + markup_log_odds)
        )
        for block, markup_log_odds in zip(blocks, _compute_markup_log_odds(blocks))
    ]
    content_mask = find_source_side(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_block_features(block: TextBlock) -> tuple[float, ...]:
    text, tag = block.text, block.element.tag
    return (
        1.0,
        math.log(min(max(len(text), 15), 1000) / 60),
        block.linked / len(text),
        float(text[-1] in '.!?…。:"”'),
        float(tag in ("p", "blockquote", "pre")),
        float(tag == "h1"),
        float(tag[1:].isdigit()),
        float(len(text) < 200 and ("©" in text or " | " in text)),
    )


def _extract_labelled_features(html: str) -> list[tuple[float, ...]]:
    labelled = [
        block for block in parse_blocks(html) if block.element.zone >= Zone.ARTICLE
    ]
    sampled = labelled[:: 1 + len(labelled) // BLOCKS_PER_SAMPLED_PAGE]
    return [
        (float(block.element.zone == Zone.ARTICLE), *_extract_block_features(block))
        for block in sampled
    ]


def _compute_markup_log_odds(blocks: list[TextBlock]) -> list[float]:
    """Return the markup-based log-odds adjustment for each block.

    If a marked article holds at least a quarter of the non-boilerplate prose, blocks outside it are
    penalised. Blocks outside the headline's scope are also penalised, regardless of element names.
    """
    prose_by_zone = dict.fromkeys(Zone, 0)
    for block in blocks:
        prose_by_zone[block.element.zone] += block.prose
    total_prose = sum(prose_by_zone[zone] for zone in ZONE_LOG_ODDS)
    best_zone = max(
        zone for zone in ZONE_LOG_ODDS if 4 * prose_by_zone[zone] >= total_prose
    )
    in_scope_log_odds = {
        zone: OUTSIDE_ARTICLE_LOG_ODDS if zone < best_zone else value
        for zone, value in ZONE_LOG_ODDS.items()
    }
    out_of_scope_log_odds = dict.fromkeys(ZONE_LOG_ODDS, OUTSIDE_ARTICLE_LOG_ODDS)
    return [
        (in_scope_log_odds if in_scope else out_of_scope_log_odds).get(
            block.element.zone, BOILERPLATE_LOG_ODDS
        )
        for block, in_scope in zip(blocks, mark_headline_scope(blocks, best_zone))
    ]


def _smoothness_edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block (decaying with tree distance) and the previous sibling.

    Blocks in different markup zones are not connected, so cutting between them has no cost.
    """
    last_sibling: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        element = block.element
        previous = blocks[index - 1].element
        if index and previous.zone == element.zone:
            proximity = 2 / max(_tree_distance(previous, element), 2)
            yield index - 1, index, round(
                CAPACITY_SCALE * NEIGHBOUR_COST * proximity**2
            )
        sibling_key = element.parent, element.zone
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, round(CAPACITY_SCALE * SIBLING_COST)
        last_sibling[sibling_key] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance
