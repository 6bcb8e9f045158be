"""Main-text extraction with site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).

The pages of a host are merged into one tree, where containers with the same DOM path share a node. A
node's presentation importance is the entropy of its child layouts. Its content importance is one minus
the normalised entropy of its text blocks across the site's pages: near 0 for a footer, 1 for an
article. Each page is then matched against the tree and its low-importance subtrees are pruned.

The tree is stored as a table of counts, so hosts of any size are distributed across the cluster. Null
HTML is treated as empty. Pages with a null or malformed URL are grouped into one site. Duplicate rows
are counted once and get the same text.
"""

import re
from collections import Counter
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns
from billweave.llm.batches import make_row_udf
from billweave.llm.markup_hints import (
    subtree_sums,
    flag_boilerplate,
    labels_advert,
    flag_article_subtree,
)
from billweave.llm.page_outline import Container, Outline, outline
from billweave.llm.tables import pack_rows, checkpoint_table, unpack_rows
from billweave.llm.urls import url_host
from billweave.operators.skew import adaptive_skew_join

_NODES_SCHEMA = "array<struct<node: long, style: long, blocks: array<struct<feature: long, length: int>>>>"

# Per-layout decay factor: how much a subtree's importance depends on its contents rather than its layout diversity.
_ATTENUATION = 0.9
_TEXT_STRUCTURE_TAGS = frozenset("dl figure ol table td th ul".split())
_NUMBER_PATTERN = re.compile("[0-9]+")


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, markup_hints: bool = True
) -> DataFrame:
    """Add or replace ``text`` with the main blocks of each ``html``, in page order and separated by blank lines.

    Pages are grouped into sites by the host of ``url``. A subtree is pruned if its importance is below
    ``threshold`` times that of the main container, the one with the most importance-weighted text. The
    cutoff is relative so that duplicate pages keep their article. With ``markup_hints``, elements marked
    up as boilerplate are dropped, as are those outside the subtree with the main container and its title.
    """
    host = url_host("url")
    nodes_udf = make_row_udf(
        partial(_extract_node_features, markup_hints), _NODES_SCHEMA
    )
    features_df = pages.select(
        _page_key(),
        F.xxhash64(host).alias("site"),
        nodes_udf(host, "html").alias("nodes"),
    )
    features_df = checkpoint_table(features_df.dropDuplicates(["key"]))
    page_nodes = features_df.selectExpr(
        "key", "posexplode(nodes.node) AS (place, node)"
    )
    scores = adaptive_skew_join(
        page_nodes, checkpoint_table(_build_style_tree(features_df)), ["node"]
    ).groupBy("key")
    scores = checkpoint_table(
        scores.agg(
            *aliased_columns(
                nodes="collect_list(struct(place, styles, presentation, content))"
            )
        )
    )
    extract_text_udf = make_row_udf(
        partial(_extract_page_text, threshold, markup_hints), "string"
    )
    joined = adaptive_skew_join(pack_rows(pages, _page_key()), scores, ["key"], "left")
    return unpack_rows(joined, text=extract_text_udf("row.html", "nodes"))


def _page_key() -> Column:
    return F.struct(
        F.xxhash64("url").alias("url_hash"), F.xxhash64("html").alias("html_hash")
    ).alias("key")


def _build_style_tree(features_df: DataFrame) -> DataFrame:
    """Compute the style count and the presentation and content importance of nodes shared by multiple pages."""
    nodes = features_df.selectExpr("site", "inline(nodes)")
    # Encode each style as a zero-length block, so that one aggregation computes both entropies.
    style = "named_struct('feature', style, 'length', 0)"
    features = nodes.selectExpr(
        "site", "node", f"inline(array_append(blocks, {style}))"
    )
    counts = features.groupBy("site", "node", "feature").agg(
        *aliased_columns(pages="count(*)", length="sum(length)")
    )
    node_stats = counts.groupBy("site", "node").agg(
        *aliased_columns(
            node_pages="sum(if(length = 0, pages, 0))",
            styles="count_if(length = 0)",
            style_sameness="sum(if(length = 0, pages * ln(pages), 0))",
            text_entropy="coalesce(try_divide(sum(length * ln(pages)), sum(length)), 0)",
        )
    )
    site_stats = features_df.groupBy("site").agg(
        *aliased_columns(most_entropy="ln(count(*) + 1)")
    )
    return adaptive_skew_join(
        node_stats.filter("node_pages > 1"), site_stats, ["site"]
    ).select(
        "node",
        "styles",
        *aliased_columns(
            presentation="float(round((ln(node_pages) - style_sameness / node_pages) / most_entropy, 4))",
            content="float(round(1 - text_entropy / most_entropy, 4))",
        ),
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_outline(html: str | None, markup_hints: bool) -> Outline:
    return outline(html, labels_advert if markup_hints else None)


def _extract_node_features(
    markup_hints: bool, host: str, html: str | None
) -> list[tuple]:
    """Return each container's style tree node id, child layout hash, and distinct text blocks.

    Numbers are normalised to 0, so that dates and counters do not make template content look unique.
    """
    containers = _parse_outline(html, markup_hints).containers
    nodes = [_hash(host)]
    layouts = [[] for _ in containers]
    sibling_counts = Counter()
    for container in containers[1:]:
        label = f"{container.tag} {_NUMBER_PATTERN.sub('0', container.names)}"
        sibling_counts[container.parent, label] += 1
        nodes.append(
            _hash(
                f"{nodes[container.parent]} {sibling_counts[container.parent, label]} {label}"
            )
        )
        layouts[container.parent].append(label)
    return [
        (
            node,
            _hash("\n".join(["", *layout])),
            list(
                {
                    _hash(_NUMBER_PATTERN.sub("0", block)): len(block)
                    for block in container.blocks
                }.items()
            ),
        )
        for node, layout, container in zip(nodes, layouts, containers)
    ]


def _extract_page_text(
    threshold: float, markup_hints: bool, html: str | None, nodes: list[dict] | None
) -> str:
    page = _parse_outline(html, markup_hints)
    containers = page.containers
    node_stats = {node["place"]: node for node in nodes or ()}
    lengths = [sum(map(len, container.blocks)) for container in containers]
    if markup_hints:
        lengths = [
            0 if flagged else length
            for length, flagged in zip(lengths, flag_boilerplate(containers))
        ]
    main_index = max(
        range(len(containers)),
        key=_weighted_text_lengths(containers, lengths, node_stats).__getitem__,
    )
    # Table cells and list items repeat across a site, especially numeric ones, but belong to the surrounding text.
    main_indices = {main_index}
    for index, container in enumerate(containers):
        if container.parent in main_indices and container.tag in _TEXT_STRUCTURE_TAGS:
            main_indices.add(index)
            node_stats.pop(index, None)
    weights = _weighted_text_lengths(containers, lengths, node_stats)
    keep_mask = _importance_mask(
        containers, lengths, weights, node_stats, main_index, threshold
    )
    in_article = (
        flag_article_subtree(containers, main_index, weights)
        if markup_hints
        else keep_mask
    )
    return "\n\n".join(
        block
        for container, block in page.blocks
        if keep_mask[container] and in_article[container]
    )


def _weighted_text_lengths(
    containers: list[Container], lengths: list[int], node_stats: dict[int, dict]
) -> list[float]:
    """Return each container's own non-link text length times its content importance (1 if unique to the page)."""
    return [
        max(length - container.link_characters, 0)
        * (node_stats[index]["content"] if index in node_stats else 1.0)
        for index, (container, length) in enumerate(zip(containers, lengths))
    ]


def _importance_mask(
    containers: list[Container],
    lengths: list[int],
    weights: list[float],
    node_stats: dict[int, dict],
    main_index: int,
    threshold: float,
) -> list[bool]:
    """Return a mask of the containers whose own text is kept.

    The text must meet the importance cutoff, as must every enclosing subtree without the main container.
    """
    count = len(containers)
    cutoff = threshold * weights[main_index] / max(lengths[main_index], 1)
    subtree_lengths = subtree_sums(containers, lengths)
    subtree_weights = list(weights)
    importance = [0.0] * count
    for index in range(count - 1, 0, -1):
        importance[index] = subtree_weights[index] / max(subtree_lengths[index], 1)
        if index in node_stats:
            presentation_gain = max(
                node_stats[index]["presentation"] - importance[index], 0
            )
            importance[index] += (
                1 - _ATTENUATION ** node_stats[index]["styles"]
            ) * presentation_gain
        subtree_weights[containers[index].parent] += (
            importance[index] * subtree_lengths[index]
        )

    retained = [False] * count
    while main_index >= 0:
        retained[main_index], main_index = True, containers[main_index].parent
    for index in range(1, count):
        retained[index] |= (
            retained[containers[index].parent] and importance[index] >= cutoff
        )
    return [
        is_retained and length > 0 and weight / length >= cutoff
        for is_retained, length, weight in zip(retained, lengths, weights)
    ]
