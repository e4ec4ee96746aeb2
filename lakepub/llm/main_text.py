"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier gives each block its log-odds of being content, which become its terminal capacity.
Edges between blocks that are close in the page and in its DOM tree penalize differing labels.

The classifier is weakly supervised. Markup that distinguishes articles from boilerplate provides
training labels for each block shape, and the result generalizes to pages without such markup.
Pages are never shuffled; only the counts by shape are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakepub.llm.html_blocks import ARTICLE, BLOCK_TYPE, BOILERPLATE, extract_blocks
from lakepub.llm.min_cut import find_min_cut
from lakepub.llm.shards import annotate, column, text_or_empty
from lakepub.scratch import materialize

# A block's shape combines its length, link density and tag buckets. These are the bucket
# boundaries, and each bucket's contribution to the prior log-odds of content.
_CHAR_LIMITS = (20, 50, 120, 300)
_BY_CHARS = (-1.5, -1.0, 0.0, 1.5, 2.5)
_LINK_LIMITS = (0.3, 0.8)
_BY_LINKS = (0.0, -2.0, -4.0)
_PROSE_TAGS = ("blockquote", "h1", "h2", "h3", "p", "pre")
_BY_TAG = (0.0, 1.5)
# The prior's pseudo-count in blocks, and the cap on the absolute log-odds from shape alone.
_PRIOR_BLOCKS = 50
_MAX_SHAPE_LOG_ODDS = 3.0

# Capacities are integers, in hundredths of the log-odds.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class GraphCutCosts:
    """Markup adjustments to a block's log-odds, and penalties for neighbours with different labels."""

    in_article: float = 5.0
    in_boilerplate: float = -9.0
    beside_article: float = -5.0
    only_links: float = -2.5
    adjacent: float = 1.5
    same_parent: float = 0.75


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    costs: GraphCutCosts = GraphCutCosts(),
) -> DataFrame:
    """Return each page's ``keep`` columns, main ``text``, ``n_blocks`` and ``n_content_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are
    concatenated in page order, separated by a blank line. Unclosed and stray tags are tolerated.

    A null or empty page, or one without content, has an empty text. Ties between labellings go to
    the one with less content. Each row gets its own result, regardless of its id. Empty input gives
    empty output. Output columns replace ``keep`` columns of the same name.
    """
    output_columns = ["text", "n_blocks", "n_content_blocks"]
    passthrough_columns = [name for name in keep if name.lower() not in output_columns]
    aliases = [f"column_{index}" for index in range(len(passthrough_columns))]
    aliased = pages.select(
        *map(column, passthrough_columns), text_or_empty(html_column)
    ).toDF(*aliases, "html")
    arrow_type = pa.list_(to_arrow_type(DataType.fromDDL(BLOCK_TYPE)))

    def parse_blocks(shard: pa.RecordBatch) -> dict:
        return {
            "blocks": pa.array(
                map(extract_blocks, shard["text"].to_pylist()), arrow_type
            )
        }

    @F.arrow_udf("array<boolean>")
    def is_content(terminals: pa.Array, edges: pa.Array) -> pa.Array:
        labels = [
            find_min_cut(capacities.as_py(), page_edges.as_py())
            for capacities, page_edges in zip(terminals, edges)
        ]
        return pa.array(labels, pa.list_(pa.bool_()))

    parsed = materialize(
        annotate(
            aliased,
            aliases,
            {"text": F.col("html")},
            parse_blocks,
            f"blocks array<{BLOCK_TYPE}>",
        )
    )
    blocks = F.col("blocks")
    terminals = _terminal_capacities(blocks, _fit_shape_log_odds(parsed), costs)
    labelled = parsed.withColumn(
        "labels", is_content(terminals, _smoothness_edges(blocks, costs))
    )
    content = F.filter(blocks["text"], lambda _, index: F.col("labels")[index])
    text = F.array_join(content, "\n\n")
    return labelled.select(*aliases, text, F.size(blocks), F.size(content)).toDF(
        *passthrough_columns, *output_columns
    )


def _bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    return sum((value > boundary).cast("int") for boundary in boundaries)


def _shape_index(tag: Column, chars: Column, link_chars: Column) -> Column:
    """Return the flat index of a block's buckets in the Cartesian product of all buckets."""
    bucket_idx = _bucketize(chars, _CHAR_LIMITS) * len(_BY_LINKS) + _bucketize(
        link_chars / chars, _LINK_LIMITS
    )
    return bucket_idx * len(_BY_TAG) + tag.isin(*_PROSE_TAGS).cast("int")


def _fit_shape_log_odds(parsed: DataFrame) -> list[float]:
    """Estimate each shape's log-odds of content from blocks marked up as article or boilerplate."""
    fields = [
        F.col(f"blocks.{name}").alias(name)
        for name in ("tag", "chars", "link_chars", "zone")
    ]
    blocks = parsed.select(F.inline(F.arrays_zip(*fields)))
    counts_df = blocks.groupBy(
        _shape_index(*map(F.col, ("tag", "chars", "link_chars"))), "zone"
    ).count()
    counts = {(shape, zone): count for shape, zone, count in counts_df.collect()}
    log_odds = []
    for shape, prior_terms in enumerate(product(_BY_CHARS, _BY_LINKS, _BY_TAG)):
        pseudo_count = _PRIOR_BLOCKS / (1 + math.exp(-sum(prior_terms)))
        content = counts.get((shape, ARTICLE), 0) + pseudo_count
        boilerplate = counts.get((shape, BOILERPLATE), 0) + _PRIOR_BLOCKS - pseudo_count
        log_odds.append(
            max(
                -_MAX_SHAPE_LOG_ODDS,
                min(math.log(content / boilerplate), _MAX_SHAPE_LOG_ODDS),
            )
        )
    return log_odds


def _terminal_capacities(
    blocks: Column, shape_log_odds: list[float], costs: GraphCutCosts
) -> Column:
    outside_article_score = F.when(
        F.array_contains(blocks["zone"], ARTICLE), costs.beside_article
    ).otherwise(0)

    def compute_capacity(block: Column, default_score: Column) -> Column:
        shape_score = F.lit(shape_log_odds)[
            _shape_index(block["tag"], block["chars"], block["link_chars"])
        ]
        markup_score = (
            F.when(block["zone"] == ARTICLE, costs.in_article)
            .when(block["zone"] == BOILERPLATE, costs.in_boilerplate)
            .otherwise(default_score)
        )
        link_score = (
            _bucketize(block["link_chars"] / block["chars"], _LINK_LIMITS[-1:])
            * costs.only_links
        )
        return ((shape_score + markup_score + link_score) * _CAPACITY_SCALE).cast("int")

    return F.zip_with(
        blocks, F.array_repeat(outside_article_score, F.size(blocks)), compute_capacity
    )


def _smoothness_edges(blocks: Column, costs: GraphCutCosts) -> Column:
    """Build [block, earlier block, capacity] edges to the previous block and an earlier sibling."""

    def build_block_edges(block: Column, index: Column) -> Column:
        # Siblings have a tree distance of two; more distant neighbours get weaker edges.
        distance_factor = F.greatest(block["distance"] - 1, F.lit(1))
        adjacent_capacity = (_CAPACITY_SCALE * costs.adjacent / distance_factor).cast(
            "int"
        )
        sibling_capacity = F.lit(int(_CAPACITY_SCALE * costs.same_parent))
        return F.array(
            F.when(index > 0, F.array(index, index - 1, adjacent_capacity)),
            F.when(
                block["sibling"].between(0, index - 2),
                F.array(index, block["sibling"], sibling_capacity),
            ),
        )

    def is_within_zone(edge: Column) -> Column:
        return F.get(blocks, edge[0])["zone"] == F.get(blocks, edge[1])["zone"]

    # Drop edges between zones so that cutting at a markup boundary costs nothing.
    return F.filter(F.flatten(F.transform(blocks, build_block_edges)), is_within_zone)
