"""Markup heuristics for separating boilerplate containers from article content.

A site style tree cannot detect the menu of a single-page site, or comments and adverts that differ on
every page. Authors usually label these in the markup, so this module uses those labels instead.
"""

import re
from collections.abc import Sequence

from billweave.llm.page_outline import Container

# Tags and class, id or role keywords that conventionally indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup related replies reply respond search share sharing side sidebar signup social subscribe "
    "toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_TAGS = frozenset("article main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def labels_advert(names: str) -> bool:
    """Return whether a class, id or role indicates an advert.

    Other boilerplate labels, such as ``comment``, are unreliable on inline elements.
    """
    return not _split_words(names).isdisjoint(_ADVERT_WORDS)


def flag_boilerplate(containers: Sequence[Container]) -> list[bool]:
    """Flag containers that are labelled as boilerplate, nested in boilerplate, or outside the marked-up article."""
    text_lengths = [
        max(sum(map(len, container.blocks)) - container.link_characters, 0)
        for container in containers
    ]
    subtree_lengths = subtree_sums(containers, text_lengths)
    title_counts = subtree_sums(
        containers, [container.has_title for container in containers]
    )
    main_counts = subtree_sums(
        containers, [container.tag == "main" for container in containers]
    )
    article_counts = subtree_sums(
        containers, [container.tag == "article" for container in containers]
    )
    boilerplate_flags = [False]
    content_flags = [False]
    for index, container in enumerate(containers[1:], start=1):
        words = _split_words(container.names)
        in_article = content_flags[container.parent] or not words.isdisjoint(
            _ARTICLE_WORDS
        )
        tag_matches = container.tag in _BOILERPLATE_TAGS or (
            container.tag == "header" and not in_article
        )
        name_matches = not words.isdisjoint(_BOILERPLATE_WORDS) or not (
            in_article or words.isdisjoint(_HEADER_WORDS)
        )
        # Content wrappers, such as a page-wide form or a "with-sidebar" element, are not boilerplate.
        wraps_content = main_counts[index] or (
            title_counts[index]
            and (
                article_counts[index] or 2 * subtree_lengths[index] > subtree_lengths[0]
            )
        )
        is_candidate = (
            name_matches and container.tag not in _HEADING_TAGS
        ) or container.tag == "form"
        is_main = container.tag == "main"
        boilerplate_flags.append(
            not is_main
            and (
                boilerplate_flags[container.parent]
                or tag_matches
                or (is_candidate and not wraps_content)
            )
        )
        content_flags.append(
            content_flags[container.parent] or container.tag in _CONTENT_TAGS
        )
    remaining_indices = [
        index for index in range(len(containers)) if not boilerplate_flags[index]
    ]
    article_indices = [index for index in remaining_indices if content_flags[index]]
    has_most_text = 2 * sum(text_lengths[index] for index in article_indices) > sum(
        text_lengths[index] for index in remaining_indices
    )
    has_article = has_most_text or any(
        containers[index].has_title for index in article_indices
    )
    return [
        is_boilerplate or (has_article and not in_content)
        for is_boilerplate, in_content in zip(boilerplate_flags, content_flags)
    ]


def flag_article_subtree(
    containers: Sequence[Container], core_index: int, weights: Sequence[float]
) -> list[bool]:
    """Flag containers in the smallest subtree that holds ``core_index``, a title and over half the total weight.

    The selection extends to siblings with the same tag and names, and to all of an enclosing ``article`` element.
    """
    title_counts = subtree_sums(
        containers, [container.has_title for container in containers]
    )
    subtree_weights = subtree_sums(containers, weights)
    root = core_index
    ancestor = core_index
    while root and not (
        title_counts[root] and 2 * subtree_weights[root] > subtree_weights[0]
    ):
        root = containers[root].parent
    while ancestor:
        root = min(root, ancestor) if containers[ancestor].tag == "article" else root
        ancestor = containers[ancestor].parent
    root_node = containers[root]
    in_subtree = [root == 0]
    for index, container in enumerate(containers[1:], start=1):
        is_matching_sibling = (container.parent, container.tag, container.names) == (
            root_node.parent,
            root_node.tag,
            root_node.names,
        )
        in_subtree.append(
            in_subtree[container.parent]
            or index == root
            or (
                is_matching_sibling
                and (root_node.tag != "div" or root_node.names != "")
            )
        )
    return in_subtree


def subtree_sums(
    containers: Sequence[Container], values: Sequence[float]
) -> list[float]:
    """Sum ``values`` over each container and its descendants."""
    totals = list(values)
    for index in range(len(containers) - 1, 0, -1):
        totals[containers[index].parent] += totals[index]
    return totals


def _split_words(names: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(names)}
