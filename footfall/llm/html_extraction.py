"""Separate a page's main content from boilerplate using a minimum graph cut.

Each text block is a node whose source or sink capacity is a logistic classifier's log-odds that it
is content. Edges between consecutive blocks and between siblings penalize differing labels. The
maximum flow then gives the lowest-cost labelling of the whole page, in which an ambiguous block
takes the label of its neighbours and a standalone heading that of the block it introduces.
"""

from array import array
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.corpus import unpack_row, pack_row
from footfall.llm.html_blocks import Page
from footfall.llm.html_features import FEATURES, extract_features
from footfall.llm.tasks import list_array, struct_array, text_udf
from footfall.llm.vectors import matrix_to_list_array, sum_over_batches
from footfall.sources.scratch import materialize, scratch_scope

# Each feature's contribution to the log-odds that a block is content. Fitted on labelled pages with
# a variety of layouts; the tests generate such pages and reproduce the fit.
WEIGHTS = {
    "bias": -5.4,
    "log_words": 0.3,
    "is_prose": 0.8,
    "is_title": 2.0,
    "ends_sentence": 0.3,
    "in_links": -0.9,
    "parent_links": -2.7,
    "density": 1.7,
    "in_core": 2.4,
    "in_story": -0.5,
    "after_story": 0.7,
    "in_frame": 6.1,
    "in_article": 6.1,
    "beside_article": -5.6,
    "in_record": -14.7,
    "in_link_box": -5.1,
    "in_landmark": -6.1,
    "in_furniture": -8.1,
    "in_ambiguous": -9.8,
    "is_loose_heading": 4.7,
}
# Penalties for cutting between blocks that are adjacent in the tree, between siblings, and between
# a standalone heading and the next block.
ADJACENCY_WEIGHT = 1.5
SIBLING_WEIGHT = 0.8
INTRODUCTION_WEIGHT = 6.0

_ADAPTATION_REGULARIZATION = 1e-2
_STEP_TOLERANCE = 1e-3
# Capacities are scaled by this factor and rounded to integers so that flows are exact.
_CAPACITY_SCALE = 100
_INTEGER_FIELDS = dict.fromkeys(("paragraph", "steps", "sibling"), pa.int32())
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string(), **_INTEGER_FIELDS, "features": pa.list_(pa.float64())}
    )
)


def fit_weights(
    pages: DataFrame, prior: Mapping[str, float] = WEIGHTS, pull: float = 1e-4
) -> dict[str, float]:
    """Fit all weights by block-level logistic regression on pages with a known ``main_text``.

    Pages are weighted equally. ``pull`` is the strength of L2 regularization towards ``prior``,
    relative to the mean loss. Unlabelled pages are skipped; if none remain, the prior is returned.
    """
    label_udf = F.arrow_udf(_is_in_main_text, "array<boolean>")
    labels = label_udf("parsed.text", "parsed.paragraph", "row.main_text")
    blocks = F.zip_with(
        "parsed", "labels", lambda block, label: block.withField("is_content", label)
    )
    parsed = _parse_pages(pages.select("html", "main_text").dropna()).withColumn(
        "labels", labels
    )
    return _fit_logistic_regression(parsed.select(blocks.alias("blocks")), prior, pull)


def adapt_weights(
    pages: DataFrame,
    prior: Mapping[str, float] = WEIGHTS,
    pull: float = _ADAPTATION_REGULARIZATION,
) -> dict[str, float]:
    """Fit weights as in ``fit_weights``, using the minimum cut to pseudo-label all blocks.

    Labels inferred through the edges of a site's clear pages then help classify its ambiguous ones.
    """
    return _fit_logistic_regression(
        _label_blocks(_parse_pages(pages.select("html")), prior), prior, pull
    )


def with_labelled_blocks(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Add ``blocks`` from the full ``html``, with ``features``, ``log_odds`` and ``is_content``.

    Ties go to the labelling with less content. A null or empty page has no blocks. Rows are
    processed independently, without a shuffle, so duplicate rows are preserved.
    """
    return _label_blocks(_parse_pages(pages), weights, smoothness)


def with_main_text(pages: DataFrame, **options) -> DataFrame:
    """Add ``text``: the content ``blocks`` in page order, with a blank line between paragraphs.

    The text is empty if the page has no content blocks.
    """
    return _with_text(with_labelled_blocks(pages, **options))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the main text with adapted weights and drop ``html``.

    Equivalent to ``adapt_weights`` followed by ``with_main_text``, but parses each page only once.
    """
    passthrough = F.struct(
        *(F.col("row")[name].alias(name) for name in pages.drop("html").columns)
    )
    parsed = materialize(
        _parse_pages(pages).withColumn("row", passthrough), compression="zstd"
    )
    weights = _fit_logistic_regression(
        _label_blocks(parsed, WEIGHTS), WEIGHTS, _ADAPTATION_REGULARIZATION
    )
    return _with_text(_label_blocks(parsed, weights))


def minimum_cut(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Ties go to the smallest source side. A positive terminal capacity is an edge from the source,
    and a negative one is an edge to the sink. Flow is pushed along shortest augmenting paths.
    Nodes with no path to the sink are never revisited.
    """
    supply = list(terminals)
    is_source_side = [False] * len(terminals)
    residual: list[dict[int, int]] = [{} for _ in terminals]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    def augment(end: int, predecessors: dict[int, int]) -> None:
        path = [end]
        while predecessors[path[-1]] != path[-1]:
            path.append(predecessors[path[-1]])
        flow = min(
            supply[path[-1]], -supply[end], *(residual[a][b] for b, a in pairwise(path))
        )
        supply[path[-1]] -= flow
        supply[end] += flow
        for dst, src in pairwise(path):
            residual[src][dst] -= flow
            residual[dst][src] += flow

    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            visited, predecessors = [start], {start: start}
            for node in visited:
                if supply[node] < 0:
                    augment(node, predecessors)
                    break
                for v, capacity in residual[node].items():
                    if capacity > 0 and v not in predecessors and not is_source_side[v]:
                        predecessors[v] = node
                        visited.append(v)
            else:
                for node in visited:
                    is_source_side[node] = True
    return is_source_side


def _label_blocks(
    parsed: DataFrame, weights: Mapping[str, float], smoothness: float = 1
) -> DataFrame:
    label_udf = F.arrow_udf(_label_batch, "array<boolean>")

    def build_node(block: Column) -> Column:
        log_odds = sum(
            weights[name] * block["features"][i] for i, name in enumerate(FEATURES)
        )
        adjacency_cost = (
            smoothness * ADJACENCY_WEIGHT / F.greatest(block["steps"] / 2, F.lit(1))
        )
        heading_cost = (
            smoothness
            * INTRODUCTION_WEIGHT
            * block["features"][FEATURES.index("is_loose_heading")]
        )
        capacities = (
            log_odds,
            adjacency_cost,
            F.lit(smoothness * SIBLING_WEIGHT),
            heading_cost,
        )
        return F.array(
            *(F.rint(c * _CAPACITY_SCALE).cast("int") for c in capacities),
            block["sibling"],
        )

    def attach_label(block: Column, i: Column) -> Column:
        log_odds = F.col("nodes")[i][0] / _CAPACITY_SCALE
        is_content = F.col("labels")[i]
        return block.withField("log_odds", log_odds).withField("is_content", is_content)

    graphs = parsed.withColumn("nodes", F.transform("parsed", build_node))
    labelled = graphs.withColumn("labels", label_udf("nodes"))
    return unpack_row(
        labelled.withColumn("blocks", F.transform("parsed", attach_label)), "blocks"
    )


def _with_text(pages: DataFrame) -> DataFrame:
    def prepend_separator(block: Column, i: Column) -> Column:
        is_new_paragraph = F.get("content", i - 1)["paragraph"] != block["paragraph"]
        return F.concat(F.when(is_new_paragraph, "\n\n").otherwise(""), block["text"])

    content = F.filter("row.blocks", lambda block: block["is_content"]).alias("content")
    content_df = pages.select(pack_row()).select("row", content)
    raw_text = F.array_join(F.transform("content", prepend_separator), "")
    text = F.trim(F.regexp_replace(raw_text, " ?(\n) ?|( ) +", "$1$2"))
    return unpack_row(content_df.withColumn("text", text), "text")


def _parse_pages(pages: DataFrame) -> DataFrame:
    parse_udf = text_udf(_parse_batch, from_arrow_type(_BLOCKS_TYPE).simpleString())
    return pages.select(pack_row(), parse_udf("html").alias("parsed"))


@scratch_scope()
def _fit_logistic_regression(
    pages: DataFrame, prior: Mapping[str, float], pull: float
) -> dict[str, float]:
    """Fit by Newton's method, summing each step's gradient and Hessian over blocks in tasks."""
    # With a plain explode, Spark adds a filter that would parse each page a second time.
    blocks = pages.select(
        F.size("blocks").alias("n"), F.explode_outer("blocks").alias("block")
    )
    label_and_weight = F.array(F.col("block.is_content").cast("double"), 1 / F.col("n"))
    examples = blocks.dropna().select(
        F.concat("block.features", label_and_weight).alias("embedding")
    )
    examples = materialize(examples)
    weights = prior_weights = np.array([prior[name] for name in FEATURES])

    def compute_derivatives(matrix: np.ndarray) -> np.ndarray:
        features, (labels, sample_weights) = matrix[:, :-2], matrix[:, -2:].T
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        gradient = sample_weights * (labels - probabilities) @ features
        return np.vstack(
            [hessian, gradient, np.full(len(FEATURES), sample_weights.sum())]
        )

    zeros = np.zeros((len(FEATURES) + 2, len(FEATURES)))
    while True:
        *hessian, gradient, n_pages = sum_over_batches(
            examples, compute_derivatives, zeros
        )
        regularization = pull * n_pages.clip(min=1)
        hessian = np.diag(regularization) + hessian
        step = np.linalg.solve(
            hessian, gradient + regularization * (prior_weights - weights)
        )
        # Damp the update, since a full step can overshoot far from the optimum.
        weights = weights + step / max(abs(step).max() / 2, 1)
        if abs(step).max() < _STEP_TOLERANCE:
            return dict(zip(FEATURES, weights.tolist(), strict=True))


def _parse_batch(pages: pa.Array) -> pa.Array:
    block_counts = []
    texts = []
    int_values = []
    features = array("d")
    for page in map(Page, pages.to_pylist()):
        block_counts.append(len(page.blocks))
        texts += [block.text for block in page.blocks]
        int_values += map(attrgetter(*_INTEGER_FIELDS), page.blocks)
        features.fromlist(list(chain.from_iterable(extract_features(page))))
    blocks = struct_array(
        text=pa.array(texts, pa.string()),
        **dict(
            zip(
                _INTEGER_FIELDS,
                np.array(int_values, np.int32)
                .reshape(-1, len(_INTEGER_FIELDS))
                .T.copy(),
            )
        ),
        features=matrix_to_list_array(
            np.frombuffer(features).reshape(-1, len(FEATURES))
        ),
    )
    return list_array(block_counts, blocks)


def _is_in_main_text(
    texts: pa.Array, paragraphs: pa.Array, main_texts: pa.Array
) -> pa.Array:
    """Match blocks to the main text: exactly for whole paragraphs, by substring for parts."""

    def label_page(
        texts: list[str], paragraphs: list[int], main_text: str
    ) -> list[bool]:
        main_paragraphs = set(main_text.split("\n\n"))
        n_parts = Counter(paragraphs)
        references = (
            main_paragraphs if n_parts[paragraph] == 1 else main_text
            for paragraph in paragraphs
        )
        return [text.strip() in reference for text, reference in zip(texts, references)]

    columns = (column.to_pylist() for column in (texts, paragraphs, main_texts))
    return pa.array(map(label_page, *columns), pa.list_(pa.bool_()))


def _label_batch(pages: pa.Array) -> pa.Array:
    def label_page(nodes: list[list[int]]) -> list[bool]:
        edges = [
            (j, i, capacity)
            for i, (
                _,
                adjacency_cost,
                sibling_cost,
                heading_cost,
                sibling,
            ) in enumerate(nodes)
            for j, capacity in (
                (i - 1, adjacency_cost),
                (sibling, sibling_cost),
                (i + 1, heading_cost),
            )
            if j >= 0 and capacity
        ]
        return minimum_cut([node[0] for node in nodes], edges)

    nodes = (page.values.flatten().to_numpy().reshape(-1, 5).tolist() for page in pages)
    return pa.array(list(map(label_page, nodes)), pa.list_(pa.bool_()))
