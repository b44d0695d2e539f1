"""Batches of DOM trees stored as flat arrays, with features and labels for the content model."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import chain

import numpy as np

from itemflow.llm.dom import Hint, NodeKind, Page
from itemflow.llm.tasks import sizes_to_offsets
from itemflow.llm.tree_field import Forest


class PageTrees:
    """DOM trees stored page by page in document order, so every subtree is a contiguous range of nodes."""

    def __init__(self, nodes: np.ndarray, sizes: Sequence[int]):
        self.page = np.repeat(np.arange(len(sizes)), sizes)
        self._starts = sizes_to_offsets(sizes)[:-1]
        parent, depth, self.kind, self.hint, self._chars, self._link_chars = (
            nodes.reshape(-1, 6).T
        )
        self._parent = parent + self._starts[self.page]
        self._levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self._subtree_sizes = np.ones(len(depth), int)
        for level in self._levels[:0:-1]:
            np.add.at(
                self._subtree_sizes, self._parent[level], self._subtree_sizes[level]
            )
        self.is_text = self.kind == NodeKind.TEXT

    @classmethod
    def of(cls, pages: Sequence[Page]) -> "PageTrees":
        values = chain.from_iterable(chain.from_iterable(page.nodes for page in pages))
        return cls(np.fromiter(values, np.int64), [len(page.nodes) for page in pages])

    def forest(self) -> Forest:
        """Build a ``Forest`` with per-node features for markup, position and subtree text statistics."""
        own_prose_chars = self._chars - self._link_chars
        node_idx = np.arange(len(self.kind))
        chars, prose_chars, block_counts = map(
            self._subtree_sums, (self._chars, own_prose_chars, self.is_text)
        )
        prose_fraction = prose_chars / np.maximum(self._of_page(prose_chars), 1)
        is_article, is_boilerplate, is_comments = self._roles()
        in_article, in_boilerplate, in_comments = map(
            self._within, (is_article, is_boilerplate, is_comments)
        )
        is_candidate = ~in_boilerplate & ~in_comments

        # The element with the most non-link text in its own paragraphs is usually the article, unless marked otherwise.
        container = np.where(
            self.kind[self._parent] == NodeKind.PARAGRAPH,
            self._parent[self._parent],
            self._parent,
        )
        direct_chars = np.bincount(
            container, own_prose_chars * is_candidate, len(node_idx)
        )
        is_densest = (direct_chars > 0) & (
            direct_chars == np.maximum.reduceat(direct_chars, self._starts)[self.page]
        )
        is_headline = (
            (self.kind == NodeKind.HEADLINE) & is_candidate & (prose_chars > 0)
        )
        headline_idx = np.maximum.reduceat(
            np.where(is_headline, node_idx, 0), self._starts
        )[self.page]
        has_headline = self._subtree_sums(is_headline & (node_idx == headline_idx)) > 0
        # The headline's lowest ancestor that contains additional text is also usually the article.
        has_body = has_headline & (block_counts > block_counts[headline_idx])
        is_story = has_body & (
            node_idx
            == np.maximum.reduceat(node_idx * has_body, self._starts)[self.page]
        )
        is_story &= self.kind != NodeKind.PAGE
        page_has_article = (
            self._of_page(
                self._subtree_sums(own_prose_chars * (in_article & is_candidate))
            )
            > 0
        )
        features = [
            *(self.kind == kind for kind in NodeKind),
            *(self.hint & hint != 0 for hint in Hint),
            in_article,
            page_has_article & ~in_article,
            in_boilerplate,
            in_comments,
            is_densest,
            self._within(is_densest),
            self._subtree_sums(is_densest) > 0,
            has_headline,
            is_story,
            self._within(is_story),
            (self._of_page(self._subtree_sums(is_story)) > 0) & ~self._within(is_story),
            self._within((self.hint == Hint.CONTENT) & is_candidate),
            self._subtree_sums(self.hint == Hint.STOCK_PHRASE)
            / np.maximum(block_counts, 1),
            node_idx + self._subtree_sizes <= headline_idx,
            chars == 0,
            np.log1p(chars) / 5,
            np.log1p(prose_chars / np.maximum(block_counts, 1)) / 5,
            (chars - prose_chars) / np.maximum(chars, 1),
            prose_fraction,
        ]
        return Forest(
            self._parent, self.kind, np.array(features, np.float32).T, self._levels
        )

    def marked_as_content(self) -> np.ndarray:
        """Return a mask of the nodes that the markup places inside the article and outside boilerplate and comments."""
        is_article, is_boilerplate, is_comments = self._roles()
        return self._within(is_article) & ~self._within(is_boilerplate | is_comments)

    def states(self, is_content_text: np.ndarray) -> np.ndarray:
        """Label all nodes: 1 on the paths from content text nodes up to their lowest common ancestor element, else 0."""
        is_content_leaf = np.zeros(len(self.kind), bool)
        is_content_leaf[self.is_text] = is_content_text
        content_counts = self._subtree_sums(is_content_leaf)
        has_all_content = (
            (content_counts == self._of_page(content_counts))
            & (self.kind != NodeKind.PAGE)
            & ~self.is_text
        )
        is_wrapper = np.bincount(self._parent, has_all_content, len(content_counts)) > 0
        return ((content_counts > 0) & ~is_wrapper).astype(int)

    def _roles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the elements marked as article, boilerplate and reader comments.

        Name hints and forms that wrap the article itself, as in ``<div class="page with-sidebar">``, are ignored.
        """
        is_article = self.kind == NodeKind.ARTICLE
        is_header = (self.kind == NodeKind.HEADER) | (self.hint & Hint.HEADER != 0)
        is_page_header = is_header & ~self._within(
            is_article | (self.hint == Hint.CONTENT)
        )
        chars = self._subtree_sums(self._chars - self._link_chars)
        has_headline = self._subtree_sums(self.kind == NodeKind.HEADLINE) > 0
        wraps_article = (3 * chars > self._of_page(chars)) & (
            has_headline | (self._subtree_sums(is_article) > 0)
        )
        has_boilerplate_hint = (self.kind == NodeKind.FORM) | (
            self.hint & Hint.FURNITURE != 0
        )
        is_boilerplate = (
            (self.kind == NodeKind.FURNITURE)
            | is_page_header
            | has_boilerplate_hint & ~wraps_article
        )
        return (
            is_article,
            is_boilerplate,
            (self.hint & Hint.COMMENTS != 0) & ~has_headline,
        )

    def _subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return (
            prefix_sums[np.arange(len(values)) + self._subtree_sizes] - prefix_sums[:-1]
        )

    def _within(self, is_marked: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is marked."""
        node_idx = np.arange(len(is_marked))
        return (
            np.maximum.accumulate(
                np.where(is_marked, node_idx + self._subtree_sizes, 0)
            )
            > node_idx
        )

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self._starts][self.page]


def match_main_text(texts: Sequence[str], main_text: str) -> list[bool]:
    """Return a mask of the text blocks that match ``main_text``. Duplicates are disambiguated by adjacent blocks."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    is_matched = [False] * len(texts)
    for start, _, size in SequenceMatcher(
        None, texts, lines, autojunk=False
    ).get_matching_blocks():
        is_matched[start : start + size] = [True] * size
    return is_matched
