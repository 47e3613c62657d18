"""Extracts the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged from the root down. An element's *style* is the sequence of its children,
and children are merged when their parents have the same style. Entropy across pages then separates
template from content: a node with the same style and text on every page is boilerplate.

The tree is never materialized in one task, because a skewed host may have a third of all pages. Each node
is identified by the hash of its path, its style and text counts are aggregated across shards, and each
page receives only the statistics of its own nodes.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from dosegrid.functions.sql import aggregate, project
from dosegrid.llm.arrays import get_shard_ids
from dosegrid.llm.blocks import (
    Block,
    Columns,
    partition_corpus,
    numbers,
    packet_schema,
    build_packets,
    apply_per_shard,
    get_sender_ids,
)
from dosegrid.llm.markup import flag_boilerplate_elements
from dosegrid.llm.outline import Outline

_HOST_RE = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"0" * 9)
_SHARDS_PER_BLOCK = 0.25
# Attenuation factor: each additional style multiplies the descendants' weight in a subtree's importance by this.
_ATTENUATION = 0.9
# A text's entropy across pages saturates at this page count. Normalizing by the host's total page count
# instead would misclassify ads that rotate from a pool as content.
_MIN_TEMPLATE_PAGES = 3
# Importance floor, so that text length selects the main node when all pages of a host are identical.
_MIN_IMPORTANCE = 0.05
# A list is classified as a feed once it has been seen with this many different lengths.
_FEED_STYLES = 3
_PARTIAL_STATS_SCHEMA = """node bigint, pages double, styles double, style_spread double, chars double, text_spread double,
    blocks array<int>"""


class NodeStatistics(NamedTuple):
    """Statistics of one node across a host's pages. Both importances range from 0 (constant) to 1 (always unique)."""

    styles: float
    presentation_importance: float
    content_importance: float
    chars_per_page: float


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.6,
    use_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main `text`: one text block per line, in page order, with single spaces.

    A subtree is pruned if its importance is below `min_importance` times that of the page's main node,
    the node with the most page-specific text on its host. Later lists of similar items whose length varies
    across the host, such as reader comments, are also pruned. With `use_markup`, elements marked up as a
    menu, ad or comment get zero importance, which handles hosts with too few pages to compare.

    Null or empty HTML yields an empty text, and malformed markup is parsed leniently. Pages whose URL is null
    or has no host are grouped as one host. Rows with the same id and HTML count as one page.
    """
    blocks = partition_corpus(pages, id_column, html_column, roles={"url": url_column})
    num_shards = blocks.shards(_SHARDS_PER_BLOCK)
    feature_schema = packet_schema(
        keys="bigint", nodes="bigint", counts="int", chars="int"
    )
    features = blocks.map(
        lambda block: _count_features(block, num_shards), feature_schema
    )
    partial_stats = apply_per_shard(
        features, num_shards, _aggregate_shard_stats, _PARTIAL_STATS_SCHEMA
    )
    node_recipients = project(
        partial_stats, "node", recipient="explode_outer(blocks)"
    ).distinct()
    statistics = node_recipients.join(
        _compute_node_statistics(partial_stats).hint("merge"), "node"
    ).filter("recipient IS NOT NULL")

    def extract_texts(block: Block, mail: pa.Table) -> tuple:
        columns = (mail[name].to_pylist() for name in NodeStatistics._fields)
        stats_by_node = dict(
            zip(
                mail["node"].to_numpy().view(np.uint64).tolist(),
                map(NodeStatistics, *columns),
            )
        )
        return (
            [
                page.main_text(stats_by_node, min_importance, use_markup)
                for page in _parse_pages(block)
            ],
        )

    return blocks.finish(statistics, extract_texts, {"text": "string"})


class _Page:
    """A parsed page outline, with each element's node hash in the host's tree and its style hash on this page."""

    def __init__(self, url: bytes | None, html: bytes) -> None:
        outline = Outline(html.decode(errors="replace"))
        self.elements = outline.elements
        self.blocks = outline.blocks
        host = _HOST_RE.match((url or b"").decode(errors="replace").lower())[1]
        self.nodes = [xxh3_64_intdigest(host.encode())] * len(self.elements)
        self.styles = []
        for index, element in enumerate(self.elements):
            style = " ".join(self.elements[child].label for child in element.children)
            self.styles.append(
                xxh3_64_intdigest(f"\n{style}".encode(), self.nodes[index])
            )
            for position, child in enumerate(element.children):
                self.nodes[child] = xxh3_64_intdigest(
                    position.to_bytes(4), self.styles[index]
                )

    def features(self) -> set[tuple[int, int, int]]:
        """Return (key, node, length) for each distinct style and text block. Styles have length 0."""
        features = {(style, node, 0) for style, node in zip(self.styles, self.nodes)}
        for element_index, text in self.blocks:
            node = self.nodes[element_index]
            features.add(
                (
                    xxh3_64_intdigest(
                        text.encode().translate(_DIGIT_NORMALIZATION_TABLE), node
                    ),
                    node,
                    len(text),
                )
            )
        return features

    def main_text(
        self,
        stats_by_node: dict[int, NodeStatistics],
        min_importance: float,
        use_markup: bool,
    ) -> str:
        """Return the text that remains after pruning low-importance subtrees."""
        elements = self.elements
        is_boilerplate = (
            flag_boilerplate_elements(elements)
            if use_markup
            else [False] * len(elements)
        )
        element_stats = [
            stats_by_node.get(node) or NodeStatistics(1, 0, 1, element.chars)
            for node, element in zip(self.nodes, elements)
        ]
        content_scores = [
            (
                0
                if excluded
                else stats.chars_per_page
                * max(stats.content_importance, _MIN_IMPORTANCE)
            )
            for stats, excluded in zip(element_stats, is_boilerplate)
        ]
        main_index = content_scores.index(max(content_scores))
        threshold = min_importance * element_stats[main_index].content_importance

        keep_mask = [
            importance >= threshold
            for importance in self._branch_importance(element_stats, is_boilerplate)
        ]
        for index in self._feeds_after(main_index, element_stats):
            keep_mask[index] = False
        keep_mask[0] = True
        while main_index:
            keep_mask[main_index], main_index = True, elements[main_index].parent
        for index, element in enumerate(elements):
            keep_mask[index] &= keep_mask[element.parent]
        return "\n".join(
            text
            for index, text in self.blocks
            if keep_mask[index]
            and not is_boilerplate[index]
            and element_stats[index].content_importance >= threshold
        )

    def _feeds_after(
        self, main_index: int, element_stats: list[NodeStatistics]
    ) -> Iterator[int]:
        """Yield the indices of feeds after the main subtree: lists of similar items whose length varies by page.

        Comments and teasers have unique text on every page, so they can only be detected by this style pattern.
        """
        elements = self.elements
        subtree_end = next(
            (
                index
                for index in range(main_index + 1, len(elements))
                if elements[index].parent < main_index
            ),
            None,
        )
        for index in range(subtree_end or len(elements), len(elements)):
            child_labels = {elements[child].label for child in elements[index].children}
            stats = element_stats[index]
            has_own_content = (
                stats.chars_per_page * stats.content_importance
                > element_stats[main_index].chars_per_page / 10
            )
            if (
                len(child_labels) == 1
                and stats.styles >= _FEED_STYLES
                and not has_own_content
            ):
                yield index

    def _branch_importance(
        self, element_stats: list[NodeStatistics], is_boilerplate: list[bool]
    ) -> list[float]:
        """Compute the composite importance of each element's subtree.

        This is the length-weighted mean importance of the subtree's text. A layout that varies across pages
        raises it towards the node's presentation importance, more strongly for nodes with more styles.
        """
        chars = [
            0 if excluded else element.chars
            for element, excluded in zip(self.elements, is_boilerplate)
        ]
        weighted_sums = [
            count * stats.content_importance
            for count, stats in zip(chars, element_stats)
        ]
        composite = [0.0] * len(chars)
        for index in range(len(chars) - 1, 0, -1):
            stats, parent = element_stats[index], self.elements[index].parent
            subtree_mean = weighted_sums[index] / max(chars[index], 1)
            composite[index] = subtree_mean + (1 - _ATTENUATION**stats.styles) * max(
                stats.presentation_importance - subtree_mean, 0
            )
            chars[parent] += chars[index]
            weighted_sums[parent] += chars[index] * composite[index]
        return composite


def _parse_pages(block: Block) -> Iterator[_Page]:
    return map(_Page, block.rows["url"].cast(pa.binary()).to_pylist(), block.texts())


def _count_features(block: Block, num_shards: int) -> Columns:
    """Count the pages in a block that contain each (node, style) and (node, text block) feature."""
    page_counts = Counter()
    for page, is_first in zip(_parse_pages(block), block.is_first_copy()):
        page_counts.update(page.features() if is_first else ())
    sorted_features = sorted(page_counts, key=lambda feature: feature[::-1])
    keys, nodes, chars = np.array(sorted_features, np.uint64).T
    counts = np.array([page_counts[feature] for feature in sorted_features])
    hashes = {"keys": keys.astype(np.int64), "nodes": nodes.astype(np.int64)}
    return build_packets(
        block.number,
        get_shard_ids(keys, num_shards),
        **hashes,
        counts=counts,
        chars=chars,
    )


def _aggregate_shard_stats(mail: pa.Table) -> Columns:
    """Compute each node's partial entropy sums for one shard, and list the blocks that sent its styles there."""
    _, first_indices, feature_indices = np.unique(
        numbers(mail, "keys"), return_index=True, return_inverse=True
    )
    nodes, node_indices = np.unique(numbers(mail, "nodes"), return_inverse=True)
    lengths = numbers(mail, "chars")
    page_counts = np.bincount(feature_indices, numbers(mail, "counts"))
    chars = lengths[first_indices]
    is_style = chars == 0
    entropy = np.log(page_counts)
    feature_stats = {
        "pages": is_style * page_counts,
        "styles": is_style,
        "style_spread": is_style * page_counts * entropy,
        "chars": chars * page_counts,
        "text_spread": chars
        * page_counts
        * np.minimum(entropy / np.log(_MIN_TEMPLATE_PAGES), 1),
    }
    blocks_by_node = [set() for _ in nodes]
    for node_index, block_id in zip(
        node_indices[lengths == 0].tolist(), get_sender_ids(mail)[lengths == 0].tolist()
    ):
        blocks_by_node[node_index].add(block_id)
    totals = {
        name: np.bincount(node_indices[first_indices], values)
        for name, values in feature_stats.items()
    }
    return {"node": nodes, **totals, "blocks": list(map(sorted, blocks_by_node))}


def _compute_node_statistics(partial_stats: DataFrame) -> DataFrame:
    """Compute the statistics of nodes that appear on more than one page.

    Presentation importance is the entropy of a node's styles, normalized by the maximum for its page count.
    Content importance is one minus the mean entropy of its text blocks' distribution across pages.
    """
    sum_exprs = {
        name: f"sum({name})"
        for name in ("pages", "styles", "style_spread", "chars", "text_spread")
    }
    return project(
        aggregate(partial_stats, ["node"], **sum_exprs).filter("pages > 1"),
        "node",
        "styles",
        presentation_importance="round(1 - style_spread / pages / ln(pages), 9)",
        content_importance="round(1 - coalesce(try_divide(text_spread, chars), 0), 9)",
        chars_per_page="chars / pages",
    )
