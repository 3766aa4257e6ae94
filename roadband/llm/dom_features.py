"""Per-node features for content extraction, derived from each node's subtree, markup, ancestors and siblings."""

import numpy as np

from roadband.llm.arrays import lengths_to_offsets
from roadband.llm.dom import HINTS, TEXT_NODE, DomForest

TAG_KINDS = {
    "text": TEXT_NODE,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol li dl dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer dialog address head",
    "control": "form button select option label fieldset legend svg video audio object canvas",
}
KIND_BITS = {
    tag: 1 << bit for bit, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
NODE_FLAGS = (*TAG_KINDS, *HINTS)

BOILERPLATE_FLAGS = (
    "margin",
    "control",
    "aside",
    "advert",
    "notice",
    "comment",
    "hidden",
)
SENTENCE_PUNCTUATION = ".,!?。"


def flags_to_bitmask(*flags: str) -> int:
    return sum(1 << NODE_FLAGS.index(flag) for flag in flags)


class TreeIndex:
    """An array-based index of a forest, with vectorized aggregations over subtrees and ancestor paths."""

    def __init__(self, forest: DomForest) -> None:
        self.depth = np.array(forest.depth)
        parent = np.array(forest.parent)
        self.is_root = parent < 0
        self.parent = np.where(self.is_root, np.arange(len(parent)), parent)
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(self.depth))[:-1])[1:]

        subtree_sizes = np.ones(len(parent), np.int64)
        for nodes in reversed(self.levels):
            np.add.at(subtree_sizes, parent[nodes], subtree_sizes[nodes])
        self._ends = np.arange(len(parent)) + subtree_sizes

        # Binary lifting table: the nodes that have an ancestor 1, 2, 4, ... levels up, paired with those ancestors.
        self._jumps = []
        while len(nodes := np.flatnonzero(parent >= 0)):
            self._jumps.append((nodes, parent[nodes]))
            parent[nodes] = parent[parent[nodes]]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each subtree. Subtrees are contiguous, so each sum is a difference of prefix sums."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def along_path(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with those of all its ancestors."""
        combined = values.copy()
        for nodes, ancestors in self._jumps:
            combined[nodes] = combine(combined[nodes], combined[ancestors])
        return combined

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, np.where(self.is_root, 0, values), len(values))

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, np.flatnonzero(self.is_root))[self.page]


def compute_node_features(forest: DomForest, tree: TreeIndex) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. All features are language-independent."""
    kind_bits = np.array([KIND_BITS.get(tag, 0) for tag in forest.tag])
    flags = kind_bits | np.array(forest.hints) << len(TAG_KINDS)
    flags[[tag == "body" for tag in forest.tag]] = 0
    own_chars = np.array([len(text.strip()) for text in forest.text])
    own_link_chars = np.minimum(forest.link_chars, own_chars)
    flags = _clear_misleading_flags(flags, own_chars - own_link_chars, tree)
    inherited_flags = tree.along_path(flags, np.bitwise_or)
    parent = tree.parent

    def has_any(bits: np.ndarray, *names: str) -> np.ndarray:
        return bits & flags_to_bitmask(*names) != 0

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    own_punct_count = np.array(
        [
            sum(map(text.count, SENTENCE_PUNCTUATION)) if text else 0
            for text in forest.text
        ]
    )
    in_boilerplate = has_any(inherited_flags, *BOILERPLATE_FLAGS) | (
        has_any(inherited_flags, "menu", "header")
        & ~has_any(inherited_flags, "article", "main")
    )
    own_prose_chars = np.where(in_boilerplate, 0, own_chars - own_link_chars)
    own_counts = (
        own_chars,
        own_link_chars,
        own_punct_count,
        own_prose_chars,
        own_chars > 0,
        np.ones(len(flags), bool),
    )
    chars, link_chars, punct_count, prose_chars, run_count, node_count = map(
        tree.subtree_sums, own_counts
    )
    title_count, article_count = (
        tree.subtree_sums(has_any(flags, kind) & ~in_boilerplate)
        for kind in ("title", "article")
    )
    content_chars = tree.subtree_sums(
        np.where(
            has_any(inherited_flags, "article", "main", "content"), own_prose_chars, 0
        )
    )

    # The core is the container with the most prose in its direct text and child blocks, usually the article body.
    is_block = has_any(flags, "paragraph", "title", "heading", "list") | (
        run_count == 1
    ) & ~has_any(flags, "article", "main")
    direct_prose_chars = np.where(
        is_block, 0, tree.child_sums(np.where(is_block, prose_chars, 0))
    )
    core_score = ratio(direct_prose_chars, tree.page_maximum(direct_prose_chars))
    is_core = core_score == 1
    contains_core = tree.subtree_sums(is_core) > 0
    core_path_distance = tree.along_path((~contains_core).astype(np.int64), np.add)
    core_idx = tree.page_maximum(np.where(is_core, np.arange(len(flags)), 0))
    branch_prose_ratio = tree.along_path(
        np.where(
            core_path_distance == 1, ratio(prose_chars, prose_chars[tree.root]), 0
        ),
        np.maximum,
    )
    branch_link_density = tree.along_path(
        np.where(core_path_distance == 1, ratio(link_chars, chars), 0), np.maximum
    )

    # Single-child wrappers do not count towards the depth, however deeply they are nested.
    sibling_count = tree.child_sums(chars > 0)[parent]
    depth = tree.along_path((sibling_count > 1) * 1, np.add)
    common_ancestor_depth = tree.along_path(
        np.where(contains_core, depth, 0), np.maximum
    )

    # Whether an ambiguous hint indicates boilerplate depends on the structure of the element that has the hint.
    _, sibling_group, group_sizes = np.unique(
        parent * (1 << len(TAG_KINDS)) + kind_bits,
        return_inverse=True,
        return_counts=True,
    )
    direct_prose_ratio = np.where(is_block, 1, ratio(direct_prose_chars, chars))
    structure_features = (
        ratio(link_chars, chars),
        direct_prose_ratio,
        ratio(prose_chars, chars),
        group_sizes[sibling_group],
        chars,
        has_any(flags, "section"),
    )
    heading_count = tree.child_sums(has_any(flags, "heading"))
    structure_features += (
        has_any(flags, "paragraph", "heading", "list", "table"),
        core_path_distance,
        heading_count,
    )
    nearest_ambiguous_idx = tree.along_path(
        np.where(has_any(flags, "doubtful"), np.arange(len(flags)), -1), np.maximum
    )
    ambiguity_features = [
        np.where(nearest_ambiguous_idx >= 0, values[nearest_ambiguous_idx], -1)
        for values in structure_features
    ]

    char_offset = np.cumsum(own_chars) - own_chars
    density_features = [
        chars,
        ratio(link_chars, chars),
        ratio(chars, node_count),
        ratio(chars, run_count),
        ratio(punct_count, chars),
        run_count,
    ]
    markup_features = [has_any(flags, flag) for flag in NODE_FLAGS] + [
        has_any(flags, *BOILERPLATE_FLAGS),
        has_any(flags[parent], "paragraph", "heading"),
    ]
    ancestor_features = [
        has_any(inherited_flags, flag)
        for flag in ("article", "main", "content", "header", "menu", "title", "byline")
    ]
    ancestor_features += [
        in_boilerplate,
        has_any(inherited_flags, *BOILERPLATE_FLAGS),
        depth,
        tree.along_path(has_any(flags, "article") * 1, np.add),
    ]
    sibling_features = [
        sibling_count,
        ratio(chars, chars[parent]),
        ratio(chars * sibling_count, chars[parent]),
    ]
    sibling_features += [
        ratio(link_chars, chars)[parent],
        tree.child_sums(has_any(flags, "paragraph"))[parent],
        core_score[parent],
    ]
    page_features = [
        ratio(prose_chars, prose_chars[tree.root]),
        ratio(prose_chars, chars),
        ratio(char_offset - char_offset[tree.root], chars[tree.root]),
    ]
    page_features += [title_count > 0, article_count > 0, article_count[tree.root]]
    page_features += [
        ratio(content_chars, content_chars[tree.root]),
        content_chars[tree.root] > 0,
    ]
    core_features = [
        contains_core,
        tree.along_path(is_core, np.logical_or),
        core_path_distance,
        branch_prose_ratio,
        branch_link_density,
    ]
    core_features += [
        depth[core_idx] - common_ancestor_depth,
        np.arange(len(flags)) > core_idx,
        title_count[parent] > 0,
    ]
    return np.array(
        density_features
        + markup_features
        + ancestor_features
        + sibling_features
        + page_features
        + core_features
        + ambiguity_features,
        np.float32,
    )


def _clear_misleading_flags(
    flags: np.ndarray, non_link_chars: np.ndarray, tree: TreeIndex
) -> np.ndarray:
    """Clear boilerplate flags on wrappers of the main content, such as a ``has-sidebar`` container or page-wide form.

    A wrapper contains the page's ``main`` element, or a title together with an article or paragraphs. A form or layout
    column also qualifies if it contains multiple paragraphs, most of the page's text, and all of the page's articles.
    """

    def count_in_subtree(*names: str) -> np.ndarray:
        return tree.subtree_sums(flags & flags_to_bitmask(*names) != 0)

    paragraph_count = count_in_subtree("paragraph")
    article_count = count_in_subtree("article", "main")
    has_body = (count_in_subtree("article", "content") > 0) | (paragraph_count >= 3)
    wraps_article = (count_in_subtree("main") > 0) | (
        (count_in_subtree("title") > 0) & has_body
    )
    text_chars = tree.subtree_sums(non_link_chars)
    wraps_page = (
        (paragraph_count >= 2)
        & (2 * text_chars > text_chars[tree.root])
        & (article_count == article_count[tree.root])
    )
    flags = np.where(
        wraps_page, flags & ~flags_to_bitmask("control", "aside", "menu"), flags
    )
    return np.where(
        wraps_article,
        flags & ~flags_to_bitmask("control", *set(HINTS) - {"content", "hidden"}),
        flags,
    )
