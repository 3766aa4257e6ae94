"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node contains main text. Classifying nodes independently could keep a
paragraph inside a dropped sidebar, so each page is decoded jointly: dynamic programming finds the most likely
selection in which every selected node also has a selected parent.
"""

from collections.abc import Iterable
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, xxhash64

from roadband.llm.boosting import BoostedTrees, fit_boosted_trees
from roadband.llm.dom import DomForest, parse_pages
from roadband.llm.dom_features import TreeIndex, compute_node_features
from roadband.llm.frames import add_arrow_columns, column
from roadband.llm.page_layouts import generate_labelled_pages


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, html_column: str = "html"
) -> DataFrame:
    """Add the main ``text`` of each full page and its length, ``n_chars``. The model defaults to :func:`layout_model`.

    The text is the article and its headline, without boilerplate such as menus, adverts and comments. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by ``\\n``;
    ``<br>`` ends a block.

    A null or empty page, or one without an article, produces an empty string. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit. A subtree equally likely to be boilerplate or content is dropped.
    Pages are processed independently, so duplicate rows get the same result and empty input produces empty output.
    Existing columns with the same names as the added ones are overwritten.
    """
    model = model or layout_model()

    def extract_batch(batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = extract_main_text_batch(batch.to_pylist(), model)
        return texts, [len(text) for text in texts]

    html = coalesce(column(html_column).cast("string"), lit(""))
    return add_arrow_columns(pages, html, extract_batch, "text string, n_chars bigint")


def train_extractor(
    pages: DataFrame,
    sample_rows: int = 1000,
    html_column: str = "html",
    text_column: str = "text",
) -> BoostedTrees:
    """Train on at most ``sample_rows`` pages labelled with their main text. Rows with a null in either column are skipped."""
    labelled_df = pages.select(
        column(html_column).alias("html"), column(text_column).alias("text")
    ).dropna()
    sample_hash = xxhash64("html", "text")
    sampled_hashes_df = (
        labelled_df.select(sample_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_rows)
    )
    sample = (
        labelled_df.withColumn("draw", sample_hash)
        .join(broadcast(sampled_hashes_df), "draw", "left_semi")
        .distinct()
        .collect()
    )
    if not sample:
        raise ValueError("no page has a known main text")
    return fit_extractor((row.html, row.text) for row in sorted(sample))


@cache
def layout_model(num_pages: int = 2000) -> BoostedTrees:
    """Return a site-agnostic extractor trained on ``num_pages`` synthetic layouts. Save it to avoid retraining."""
    return fit_extractor(generate_labelled_pages(num_pages))


def fit_extractor(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Fit on (HTML, main text) pairs. A node is positive if a text run in its subtree equals a line of the main text."""
    pages, texts = zip(*examples)
    forest = parse_pages(pages)
    main_lines = [set(text.split("\n")) for text in texts]
    tree = TreeIndex(forest)
    is_main = np.array(
        [
            bool(run) and _normalize_whitespace(run) in main_lines[page]
            for run, page in zip(forest.text, tree.page)
        ]
    )
    has_text = tree.subtree_sums(np.array([bool(run) for run in forest.text])) > 0
    return fit_boosted_trees(
        compute_node_features(forest, tree)[:, has_text],
        tree.subtree_sums(is_main)[has_text] > 0,
    )


def extract_main_text_batch(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = parse_pages(pages)
    tree = TreeIndex(forest)
    return _join_selected_text(
        forest, tree, decode(tree, model.log_odds(compute_node_features(forest, tree)))
    )


def decode(tree: TreeIndex, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, subject to every selected node's parent being selected."""
    gain = log_odds.copy()
    for nodes in reversed(tree.levels):
        np.add.at(gain, tree.parent[nodes], np.maximum(gain[nodes], 0))
    return tree.along_path(gain > 0, np.logical_and)


def _join_selected_text(
    forest: DomForest, tree: TreeIndex, selected: np.ndarray
) -> list[str]:
    lines_by_page = [[] for _ in range(tree.page[-1] + 1)]
    page_ids = tree.page.tolist()
    text_nodes = (
        node for node in np.flatnonzero(selected).tolist() if forest.text[node]
    )
    for (page_id, _), block_nodes in groupby(
        text_nodes, lambda node: (page_ids[node], forest.block[node])
    ):
        lines_by_page[page_id].append(
            _normalize_whitespace("".join(forest.text[node] for node in block_nodes))
        )
    return ["\n".join(lines) for lines in lines_by_page]


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
