"""Main text extraction from web pages using a graphical model over each page's DOM tree.

Each node is classified as content or boilerplate and tends to share its parent's label. This keeps a single word
inside an article and drops a long paragraph inside a sidebar, which per-block rules cannot do.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from itemflow.llm.dom import NodeKind, Page, parse_page
from itemflow.llm.learning import bounded_sample
from itemflow.llm.page_trees import PageTrees, match_main_text
from itemflow.llm.tasks import map_batches, map_texts, text_or_empty
from itemflow.llm.tree_field import TreeField

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_NODES = 3_000
_PAGES_PER_STEP = 100


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> TreeField:
    """Fit the content model on pages with ``html`` and ``main_text`` (one block per line).

    Training uses at most ``max_pages`` pages of up to ``max_nodes`` nodes each. A null ``main_text`` marks a page
    as unlabelled. With no labelled pages, the model favours neither class and keeps all visible text.
    """
    pages = labelled_pages.filter(col("main_text").isNotNull()).select(
        text_or_empty("html").alias("html"), "main_text"
    )
    sample = bounded_sample(pages, "html", max_pages, pages.count())
    schema = "nodes array<long>, is_content array<boolean>"
    parsed = map_batches(
        sample, partial(_build_labelled_trees, max_nodes), schema
    ).toArrow()
    batches = []
    for start in range(0, len(parsed), _PAGES_PER_STEP):
        nodes, is_content = (
            column.combine_chunks()
            for column in parsed[start : start + _PAGES_PER_STEP].columns
        )
        trees = PageTrees(
            nodes.flatten().to_numpy(), nodes.value_lengths().to_numpy() // 6
        )
        batches.append(
            (
                trees.forest(),
                trees.states(is_content.flatten().to_numpy(zero_copy_only=False)),
            )
        )
    return TreeField.fit(
        batches,
        PageTrees.of([parse_page("")]).forest().features.shape[1],
        len(NodeKind),
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` with a ``main_text`` training label derived from article markup, or null if there is none."""
    return pages.select(
        "html",
        nullif(map_texts(_extract_texts_by_markup, "html", "string"), lit("")).alias(
            "main_text"
        ),
    )


def extract_main_text(pages: DataFrame, model: TreeField) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks classified as content, in document order, one per line.

    Character entities are decoded, and whitespace within a block, including ``<br>``, collapses to one space. Pages
    are parsed in full regardless of size, depth or malformed markup. A null or empty page yields an empty string.
    All rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(partial(_predict_main_texts, model), "html", "string")
    ).drop("html")


def _predict_main_texts(model: TreeField, htmls: list[str]) -> pa.Array:
    pages = list(map(parse_page, htmls))
    trees = PageTrees.of(pages)
    return _join_content_blocks(pages, trees, model.marginals(trees.forest()) >= 0.5)


def _extract_texts_by_markup(htmls: list[str]) -> pa.Array:
    pages = list(map(parse_page, htmls))
    trees = PageTrees.of(pages)
    return _join_content_blocks(pages, trees, trees.marked_as_content())


def _join_content_blocks(
    pages: list[Page], trees: PageTrees, is_content: np.ndarray
) -> pa.Array:
    page_masks = np.split(
        is_content[trees.is_text], np.cumsum([len(page.texts) for page in pages])[:-1]
    )
    return pa.array(
        [
            "\n".join(compress(page.texts, mask))
            for page, mask in zip(pages, page_masks)
        ],
        pa.string(),
    )


def _build_labelled_trees(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        page = parse_page(row["html"])
        if page.texts and len(page.nodes) <= max_nodes:
            nodes = list(chain.from_iterable(page.nodes))
            is_content = match_main_text(page.texts, row["main_text"])
            yield pa.record_batch({"nodes": [nodes], "is_content": [is_content]})
