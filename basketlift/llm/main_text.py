"""Extract the main text of a page using node importance scores from its site's style tree."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from basketlift.llm.page_tree import HEADING_TAGS, PARAGRAPH_TAGS, Node, Page

# Each additional layout of a node scales its children's contribution to its importance by this factor.
ATTENUATION = 0.9
# Tags that templates use to inject text into an article. Headings, lists and tables repeat naturally, so are excluded.
INSERT_TAGS = frozenset({"div", "p", "section"})


class NodeImportance(NamedTuple):
    """A node's site-wide statistics: text and layout variability (each 0 to 1), layout count and mean text length."""

    content: float = 1.0
    presentation: float = 0.0
    n_layouts: int = 0
    mean_chars: float = 0.0


def main_text(
    page: Page, site_stats: Mapping[int, NodeImportance], threshold: float
) -> str:
    """Return the text of a page's important nodes, restricted to its article if it has one."""
    keep_mask = _restrict_to_article(
        page.nodes, site_stats, _flag_important_nodes(page.nodes, site_stats, threshold)
    )
    text = "\n".join(text for idx, text in page.blocks if keep_mask[idx])
    return text if text or not site_stats else main_text(page, {}, threshold)


def _flag_important_nodes(
    nodes: list[Node], site_stats: Mapping[int, NodeImportance], threshold: float
) -> list[bool]:
    """Flag the nodes whose direct text should be kept.

    A subtree is pruned if it is boilerplate or none of its nodes reaches the threshold. In the remaining subtrees, a
    node's direct text is kept if either that text or the node's layout varies enough. Inside an `<article>`, only
    `INSERT_TAGS` elements with a class, id or role are tested; other nodes are kept or pruned with their enclosing
    subtree.
    """
    is_article = [node.element.tag == "article" for node in nodes]
    chars = _subtree_sums(nodes, [node.chars for node in nodes])
    in_article = _propagate_to_descendants(nodes, is_article)
    is_boilerplate = _flag_boilerplate(nodes, site_stats, chars, in_article)
    own_scores, composite_scores, max_scores = ([0.0] * len(nodes) for _ in range(3))
    for idx, node in reversed(list(enumerate(nodes))):
        if is_boilerplate[idx] or not chars[idx]:
            continue
        content, presentation, n_layouts, _ = site_stats.get(node.key, NodeImportance())
        links_are_prose = in_article[idx] and node.element.tag in PARAGRAPH_TAGS
        content *= (node.chars - (0 if links_are_prose else node.link_chars)) / max(
            node.chars, 1
        )
        subtree_score = (
            content * node.chars
            + sum(composite_scores[child] * chars[child] for child in node.children)
        ) / chars[idx]
        subtree_weight = ATTENUATION**n_layouts if node.children else 1
        composite_scores[idx] = (
            subtree_weight * subtree_score + (1 - subtree_weight) * presentation
        )
        own_scores[idx] = max(content, presentation)
        max_scores[idx] = max(
            content,
            composite_scores[idx],
            *(max_scores[child] for child in node.children),
        )

    keep_mask = []
    exempts_children = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        is_insert = node.element.tag in INSERT_TAGS and bool(node.element.names)
        is_exempt = (
            is_article[idx]
            or idx > 0
            and exempts_children[node.parent]
            and not is_insert
        )
        exempts_children[idx] = (
            is_exempt or in_article[idx] and max_scores[idx] >= threshold
        )
        keep_mask.append(
            not is_boilerplate[idx]
            and (is_exempt or min(max_scores[idx], own_scores[idx]) >= threshold)
        )
    return keep_mask


def _flag_boilerplate(
    nodes: list[Node],
    site_stats: Mapping[int, NodeImportance],
    chars: list[int],
    in_article: list[bool],
) -> list[bool]:
    """Flag the nodes that belong to a boilerplate subtree.

    A name that only hints at boilerplate counts if the node repeats across the site and is outside any article.
    Wrappers around the page's content, such as a page-wide form, are never flagged, and a header inside an article
    is treated as part of that article.
    """
    title_counts = _subtree_sums(nodes, [node.has_title for node in nodes])
    is_content = [_is_main(node) or node.element.tag == "article" for node in nodes]
    in_content = _propagate_to_descendants(nodes, is_content)
    comment_nodes = _find_comment_nodes(nodes, chars, in_article)
    main_counts = _subtree_sums(
        nodes,
        [
            _is_main(node) or is_content[idx] and title_counts[idx] > 0
            for idx, node in enumerate(nodes)
        ],
    )
    article_node_counts = _subtree_sums(nodes, in_article)

    def is_boilerplate_root(idx: int) -> bool:
        node = nodes[idx]
        has_most_text = 2 * chars[idx] > chars[0]
        is_content_header = (
            in_content[idx]
            or node.parent > 0
            and 0 < title_counts[idx] == title_counts[0]
        )
        wraps_content = (
            main_counts[idx] if main_counts[0] else title_counts[idx] and has_most_text
        )
        contains_article = (
            article_node_counts[idx] == article_node_counts[0]
            if article_node_counts[0]
            else has_most_text
        )
        if (
            wraps_content
            or node.element.tag == "form"
            and contains_article
            and not in_content[idx]
        ):
            return False
        is_hint_confirmed = (
            node.key in site_stats
            and node.element.hints_at_furniture
            and not (in_article[idx] or contains_article)
        )
        return (
            node.element.is_furniture
            or is_hint_confirmed
            or idx in comment_nodes
            or _is_header(node)
            and not is_content_header
        )

    return _propagate_to_descendants(
        nodes, list(map(is_boilerplate_root, range(len(nodes))))
    )


def _find_comment_nodes(
    nodes: list[Node], chars: list[int], in_article: list[bool]
) -> set[int]:
    """Find articles nested in an article with its own text, plus wrappers containing only those and headings."""
    is_nested_article = [
        node.element.tag == "article" and in_article[node.parent] for node in nodes
    ]
    if not any(is_nested_article):
        return set()
    flagged_nodes = zip(
        nodes, in_article, _propagate_to_descendants(nodes, is_nested_article)
    )
    if not any(
        node.chars and is_inside and not is_nested
        for node, is_inside, is_nested in flagged_nodes
    ):
        return set()
    comment_nodes = set()
    for idx, node in reversed(list(enumerate(nodes))):
        text_children = [
            child
            for child in node.children
            if chars[child] and nodes[child].element.tag not in HEADING_TAGS
        ]
        block_tags = {label.partition(" ")[0] for label in node.layout} & PARAGRAPH_TAGS
        is_wrapper = in_article[node.parent] and (
            not node.chars or set() < block_tags <= HEADING_TAGS
        )
        if (
            is_nested_article[idx]
            or idx
            and is_wrapper
            and text_children
            and comment_nodes.issuperset(text_children)
        ):
            comment_nodes.add(idx)
    return comment_nodes


def _restrict_to_article(
    nodes: list[Node], site_stats: Mapping[int, NodeImportance], keep_mask: list[bool]
) -> list[bool]:
    """Restrict `keep_mask` to the article, located by the first matching heuristic, from strongest to weakest.

    Nodes are weighted by their mean text length across the site, so long comments do not outweigh a short article.
    """
    own_chars = [
        keep
        * (site_stats[node.key].mean_chars if node.key in site_stats else node.chars)
        for node, keep in zip(nodes, keep_mask)
    ]
    chars = _subtree_sums(nodes, own_chars)
    title_counts = _subtree_sums(
        nodes, [n.has_title and k for n, k in zip(nodes, keep_mask)]
    )

    def find_nodes(predicate: Callable[[int, Node], bool]) -> set[int]:
        return {idx for idx, node in enumerate(nodes) if predicate(idx, node)}

    articles = find_nodes(lambda _, node: node.element.tag == "article")
    mains = find_nodes(lambda _, node: _is_main(node))
    titled = find_nodes(lambda idx, _: title_counts[idx] > 0)
    large = find_nodes(lambda idx, _: 3 * chars[idx] >= chars[0] > 0)
    longest_idx = own_chars.index(max(own_chars))
    candidates = titled & (
        large if _is_header(nodes[longest_idx]) else large | {longest_idx}
    )
    candidate_counts = _subtree_sums(
        nodes, [idx in candidates for idx in range(len(nodes))]
    )
    sections = find_nodes(
        lambda _, node: _are_sibling_sections(node, nodes[longest_idx])
    )
    roots = (
        titled & articles
        or titled & mains
        or (articles if 3 * sum(chars[idx] for idx in articles) >= chars[0] else None)
        or large & mains
        or {idx for idx in candidates if candidate_counts[idx] == 1}
        or (
            sections
            if longest_idx in large and nodes[longest_idx].key in site_stats
            else None
        )
        or {0}
    )
    in_article = _propagate_to_descendants(
        nodes, [idx in roots for idx in range(len(nodes))]
    )
    return [keep and is_inside for keep, is_inside in zip(keep_mask, in_article)]


def _are_sibling_sections(node: Node, other: Node) -> bool:
    return (
        (node.parent, node.element) == (other.parent, other.element)
        and "p" in node.layout
        and "p" in other.layout
    )


def _is_header(node: Node) -> bool:
    return "header" in (node.element.tag, *node.element.names)


def _is_main(node: Node) -> bool:
    return node.element.tag == "main" or node.element.names == ("main",)


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for idx in range(1, len(nodes)):
        flags[idx] = flags[idx] or flags[nodes[idx].parent]
    return flags


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    """Sum `values` over each node and its descendants."""
    sums = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        sums[nodes[idx].parent] += sums[idx]
    return sums
