"""Exact Jaccard similarity self-join of documents on word shingles, using the ``pigeonhole`` partition filter.

1. Deduplicate documents with identical shingle sets.
2. Prefilter: a set with more unique segments than allowed differences cannot match any other. This
   prunes most of a corpus in one aggregation, before any deletion signatures are indexed.
3. Build an inverted index of the remaining sets' segments and one-deletion neighbourhoods, with the
   length of each posting list.
4. For each set, select the cheapest probes that satisfy the pigeonhole principle.
5. Verify the candidates on the actual words, in tiles of bounded size.

Hash collisions only add candidates, unless two shingles in the same pair of texts collide on all 64 bits.

The input columns are ``doc_id`` and ``text``. Every row is a document, even if its id is null or
duplicated. A text that is null or has no words has no shingles and matches nothing. Other columns are
ignored or passed through.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns
from billweave.llm.arrays import Ragged
from billweave.llm.batches import arrow_schema, flat_map_texts, make_text_udf
from billweave.llm.pigeonhole import PartitionFilter, Placements
from billweave.llm.shingles import hashed_shingle_sets, find_similar_texts
from billweave.llm.tables import (
    document_key,
    pack_unique_rows,
    checkpoint_table,
    checkpoint_lookup,
)
from billweave.operators.graphs import connected_components
from billweave.operators.reshape import union_by_name
from billweave.operators.skew import adaptive_skew_join

_PROFILE_SCHEMA = "n_shingles long, digest binary, placements array<struct<tag: long, tolerance: long>>"
_INDEX_ENTRY_SCHEMA = "node long, signature long, segment int, deleted boolean"
_PROBE_SCHEMA = (
    "node long, pivot long, anchor long, signature long, deleted boolean, cost long"
)
_EDGE_SCHEMA = "node long, other long, similarity double"

_GUEST = -1
_SHORT_POSTING_LIST_SIZE = 4
_LARGE_COMPONENT = 32


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    A verification task holds about ``block_bytes`` of text from each side at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        block_bytes: int = 1 << 20,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle needs at least one word"
            )
        self._docs = docs
        self._width = width
        self._block_bytes = block_bytes
        self._filter = PartitionFilter(Fraction(threshold).limit_denominator(10_000))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component, including its own. Null ids
        are ignored, so it is null only if every id in the component is null.
        """
        return self._classified.select(
            "key.doc_id", "n_shingles", "keeper.key.doc_id"
        ).toDF("doc_id", "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Return the full input row with the smallest id (nulls last) per component. Duplicate rows count once."""
        canonical_keys = checkpoint_lookup(
            self._classified.filter("key = keeper.key").select("key").distinct()
        )
        return (
            pack_unique_rows(self._docs, document_key())
            .join(canonical_keys, "key", "left_semi")
            .select("row.*")
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest id among documents with the same shingle set."""
        representatives = self._sets.select("digest", "first")
        return adaptive_skew_join(
            self._profiles, representatives, ["digest"], "left"
        ).selectExpr("key.doc_id", "coalesce(first.key, key).doc_id AS set_id")

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ``set_id``, ``other_set_id`` and ``similarity``.

        A cluster of near-duplicates has quadratically many pairs. ``components`` avoids enumerating them.
        """
        singletons = self._suspects.selectExpr(
            "node", "node AS component", "false AS is_large"
        )
        edges = self._verified(
            self._open_candidates(singletons), spanning=False
        ).filter("node <> other")
        ranks = self._suspects.select("node", "first")
        endpoints = adaptive_skew_join(
            adaptive_skew_join(edges, ranks, ["node"]),
            ranks.toDF("other", "second"),
            ["other"],
        )
        ordered = endpoints.selectExpr(
            "least(first, second) AS low",
            "greatest(first, second) AS high",
            "similarity",
        )
        return ordered.distinct().selectExpr(
            "low.key.doc_id AS set_id", "high.key.doc_id AS other_set_id", "similarity"
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each row's ``key``, its shingle set profile and the ``rank`` used to choose representatives."""
        profile = partial(
            _profile_texts,
            self._filter,
            self._width,
            pa.struct(arrow_schema(_PROFILE_SCHEMA)),
        )
        profiled = self._docs.select(
            document_key(),
            make_text_udf(profile, _PROFILE_SCHEMA)("text").alias("profile"),
        )
        rank_columns = aliased_columns(
            rank="named_struct('unnamed', key.doc_id IS NULL, 'key', key)"
        )
        return checkpoint_table(profiled.select("key", "profile.*")).select(
            "*", *rank_columns
        )

    @property
    def _sets(self) -> DataFrame:
        by_set = self._profiles.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "placements"
        )
        return by_set.agg(*aliased_columns(first="min(rank)"))

    @cached_property
    def _suspects(self) -> DataFrame:
        """The candidate sets that remain after prefiltering, with their text.

        ``node`` ids increase with the proportion of segments unique to a set. The smallest node in a
        posting list is therefore its most typical set, and the most likely to match the others.
        """
        segments = flat_map_texts(
            self._docs.select("text"),
            partial(_tagged_segments, self._filter, self._width),
            "signature long, tag long",
        )
        tag_ranges = segments.groupBy("signature").agg(
            *aliased_columns(tag="min(tag)", last_tag="max(tag)")
        )
        unique_counts = (
            tag_ranges.filter("tag = last_tag")
            .groupBy("tag")
            .agg(*aliased_columns(own="count(*)"))
        )
        placements = self._sets.selectExpr(
            "digest", "n_shingles", "first", "inline(placements)"
        )
        # Sets with colliding tags would have their counts combined, so they are never pruned.
        uniqueness = "if(count(*) OVER (PARTITION BY tag) > 1, 0, coalesce(own, 0) / (tolerance + 1))"
        scored = placements.join(unique_counts, "tag", "left").select(
            "*", *aliased_columns(oddness=uniqueness)
        )
        candidates = scored.filter("oddness < 1").groupBy(
            "digest", "n_shingles", "first"
        )
        nodes = candidates.agg(*aliased_columns(oddness="min(oddness)")).select(
            "digest",
            "n_shingles",
            "first",
            "first.key",
            *aliased_columns(
                node="shiftleft(bigint(16 * oddness), 59) + monotonically_increasing_id()"
            ),
        )
        texts = adaptive_skew_join(
            self._docs.select(document_key(), "text"), checkpoint_lookup(nodes), ["key"]
        )
        n_partitions = int(
            self._docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return checkpoint_table(
            texts.drop("key").dropDuplicates(["node"]).repartition(n_partitions, "node")
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index entries that a probe can match, with whole-segment and deletion counts per signature."""
        texts = self._suspects.select("node", "text")
        entries = flat_map_texts(
            texts,
            partial(_index_entries, self._filter, self._width),
            _INDEX_ENTRY_SCHEMA,
        )
        signature_stats = entries.groupBy("signature").agg(
            *aliased_columns(
                wholes="count_if(NOT deleted)",
                deletions="count_if(deleted)",
                head="min(if(deleted, NULL, node))",
            )
        )
        shared_signatures = checkpoint_lookup(
            signature_stats.filter("wholes > 0 AND wholes + deletions > 1")
        )
        return checkpoint_table(entries.join(shared_signatures, "signature"))

    @cached_property
    def _probes(self) -> DataFrame:
        """The posting lists each set must probe, and its ``pivot``: the most frequent head of those lists.

        A set's ``anchor`` is the most frequent head of all the long posting lists that contain it, probed
        or not, and so identifies its surrounding cluster.
        """
        by_set = (
            self._postings.filter(f"segment <> {_GUEST}")
            .repartition("node")
            .groupBy("node")
        )
        entries = by_set.agg(
            *aliased_columns(
                entries="collect_list(struct(signature, segment, deleted, wholes, deletions, head))"
            )
        )
        with_sizes = entries.join(self._suspects.select("node", "n_shingles"), "node")
        return checkpoint_table(
            with_sizes.mapInArrow(
                partial(_choose_probes, self._filter, arrow_schema(_PROBE_SCHEMA)),
                _PROBE_SCHEMA,
            )
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """The profiles with ``keeper``, the rank of their component's canonical document.

        Comparing each set with its pivot connects a cluster of near-duplicates in linear time. Only
        candidate pairs that are still in different components then need to be verified.
        """
        pivots = checkpoint_table(
            self._probes.filter("pivot <> node").select("pivot", "node").distinct()
        )
        pivot_groups = union_by_name(
            [
                pivots.selectExpr("pivot AS family", "node", "true AS probes"),
                pivots.selectExpr(
                    "pivot AS family", "pivot AS node", "false AS probes"
                ).distinct(),
            ]
        )
        initial_roots = connected_components(
            self._verified(pivot_groups, spanning=True)
        )
        members = self._suspects.join(initial_roots, "node", "left").selectExpr(
            "node", "coalesce(root, node) AS root"
        )
        known_components = adaptive_skew_join(
            members, initial_roots.groupBy("root").count(), ["root"], "left"
        ).selectExpr(
            "node",
            "root AS component",
            f"(count >= {_LARGE_COMPONENT}) IS TRUE AS is_large",
        )
        new_edges = self._verified(
            self._open_candidates(known_components), spanning=True
        )
        roots = connected_components(
            union_by_name(
                [initial_roots.toDF("node", "other"), new_edges.select("node", "other")]
            )
        )
        with_roots = self._suspects.join(roots, "node", "left")
        labels = with_roots.selectExpr(
            "digest", "first", "coalesce(root, node) AS root"
        )
        canonical = adaptive_skew_join(
            labels,
            labels.groupBy("root").agg(*aliased_columns(keeper="min(first)")),
            ["root"],
        )
        sets = self._sets.select("digest", "first").join(
            canonical.select("digest", "keeper"), "digest", "left"
        )
        return adaptive_skew_join(self._profiles, sets, ["digest"], "left").selectExpr(
            "key", "n_shingles", "coalesce(keeper, first, rank) AS keeper"
        )

    def _open_candidates(self, known_components: DataFrame) -> DataFrame:
        """Group probing sets with the candidates in their posting lists that are not known to share their component.

        Short posting lists are probed per set. Long ones are probed once per large component, or once per
        anchor for all other sets, so that a cluster is never expanded into all its pairs.
        """
        known_components = checkpoint_lookup(known_components)
        is_short = f"cost <= {_SHORT_POSTING_LIST_SIZE}"
        group_head = f"CASE WHEN {is_short} THEN node WHEN is_large THEN component ELSE anchor END"
        excluded_component = f"if({is_short} OR is_large, component, -1)"
        probes = self._probes.join(known_components, "node").select(
            "node",
            "signature",
            "deleted",
            *aliased_columns(
                family=f"named_struct('head', {group_head}, 'settled', {excluded_component})"
            ),
        )
        postings = self._postings.select("signature", "deleted", "node").join(
            known_components, "node"
        )
        matches = (
            probes.drop("node").distinct().join(postings, ["signature", "deleted"])
        )
        return union_by_name(
            [
                probes.selectExpr("family", "node", "true AS probes"),
                matches.filter("component <> family.settled").selectExpr(
                    "family", "node", "false AS probes"
                ),
            ]
        ).distinct()

    def _verified(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified edges between the probing sets and the candidates in each ``family`` group.

        If ``spanning`` is set, return only enough edges to preserve connectivity. Both sides are
        hash-partitioned into blocks, and each pair of blocks (a tile) becomes one row.
        """
        members = adaptive_skew_join(
            checkpoint_table(members), self._suspects.select("node", "text"), ["node"]
        )
        block_counts = {
            name: f"int(ceil(sum(if({condition}, octet_length(text), 0)) / {self._block_bytes}))"
            for name, condition in (("rows", "probes"), ("columns", "NOT probes"))
        }
        grids = checkpoint_lookup(
            members.groupBy("family")
            .agg(*aliased_columns(**block_counts))
            .filter("columns > 0")
        )
        replicated = adaptive_skew_join(members, grids, ["family"]).selectExpr(
            "*",
            "int(pmod(xxhash64(node), if(probes, rows, columns))) AS block",
            "explode(sequence(0, if(probes, columns, rows) - 1)) AS opposite",
        )
        tile_key = (
            "struct(family, if(probes, block, opposite), if(probes, opposite, block))"
        )
        tiled = replicated.select("*", *aliased_columns(tile=tile_key))
        tiles = (
            tiled.repartition("tile")
            .groupBy("tile")
            .agg(*aliased_columns(sets="collect_list(struct(node, text, probes))"))
        )
        verify = partial(
            _verify_tiles,
            self._filter.threshold,
            self._width,
            spanning,
            arrow_schema(_EDGE_SCHEMA),
        )
        return tiles.select("sets").mapInArrow(verify, _EDGE_SCHEMA)


def _digests(sets: Ragged) -> list[bytes]:
    return [xxhash.xxh3_128_digest(sets[index]) for index in range(len(sets))]


def _band_tags(digests: list[bytes], placement: Placements) -> np.ndarray:
    """Return a compact, deterministic tag per (set, band), so identical sets get the same tag without a shuffle."""
    return (
        np.frombuffer(b"".join(digests), np.int64)[2 * placement.sets] ^ placement.bands
    )


def _profile_texts(
    partition: PartitionFilter, width: int, layout: pa.DataType, texts: pa.Array
) -> pa.Array:
    sets = hashed_shingle_sets(texts, width)
    digests = _digests(sets)
    placements_by_set = [[] for _ in digests]
    for placement in partition.placements(sets.sizes):
        for index, tag, tolerance in zip(
            placement.sets, _band_tags(digests, placement), placement.tolerances
        ):
            placements_by_set[index].append((tag, tolerance))
    return pa.array(list(zip(sets.sizes, digests, placements_by_set)), layout)


def _tagged_segments(
    partition: PartitionFilter, width: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield segment signatures and their tags. Empty segments are skipped, as they are rarely unique to a set."""
    sets = hashed_shingle_sets(batch["text"], width)
    digests = _digests(sets)
    for placement in partition.placements(sets.sizes):
        segments = partition.segments(sets, placement)
        non_empty = np.flatnonzero(np.bincount(segments.segment_of_element))
        tags = np.repeat(_band_tags(digests, placement), segments.signatures.sizes)
        yield {
            "signature": segments.signatures.values[non_empty].view(np.int64),
            "tag": tags[non_empty],
        }


def _index_entries(
    partition: PartitionFilter, width: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    sets = hashed_shingle_sets(batch["text"], width)
    for placement in partition.placements(sets.sizes):
        segments = partition.segments(sets, placement)
        nodes = np.repeat(
            batch["node"].to_numpy()[placement.sets], segments.signatures.sizes
        )
        segment_ids = (
            np.full_like(segments.numbers, _GUEST)
            if placement.is_guest
            else segments.numbers
        )
        indices = np.concatenate((np.arange(len(nodes)), segments.segment_of_element))
        yield {
            "node": nodes[indices],
            "signature": np.concatenate(
                (segments.signatures.values, segments.deletions)
            ).view(np.int64),
            "segment": segment_ids[indices],
            "deleted": np.arange(len(indices)) >= len(nodes),
        }


def _choose_probes(
    partition: PartitionFilter, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes = batch["node"].to_numpy(), batch["n_shingles"].to_pylist()
        offsets = batch["entries"].offsets.to_numpy()
        signatures, segments, deleted, n_whole, n_deletions, heads = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["entries"].values.flatten()
        )
        # Step 1 probes for identical segments. Step 2 probes the segment against other sets' deletion
        # signatures, and its own deletion signatures against other sets' segments.
        first_costs = np.where(deleted, 0, n_whole - 1)
        second_costs = np.where(deleted, n_whole, n_deletions)
        is_long_list = np.maximum(first_costs, second_costs) > _SHORT_POSTING_LIST_SIZE
        steps, pivots, anchors = (
            np.zeros(len(signatures), np.int64),
            nodes.copy(),
            nodes.copy(),
        )
        for index, (node, size) in enumerate(zip(nodes, sizes)):
            span = slice(offsets[index], offsets[index + 1])
            segment_indices = np.unique(segments[span], return_inverse=True)[1]
            costs = np.bincount(segment_indices, first_costs[span]), np.bincount(
                segment_indices, second_costs[span]
            )
            steps[span] = partition.allocate(size, *costs)[segment_indices]
            pivots[index] = _mode(
                heads[span][(steps[span] > deleted[span]) & (heads[span] != node)], node
            )
            anchors[index] = _mode(heads[span][is_long_list[span]], node)
        set_indices = np.repeat(np.arange(len(nodes)), np.diff(offsets))
        for step, costs, target_deleted in (
            (1, first_costs, deleted),
            (2, second_costs, ~deleted),
        ):
            selected = np.flatnonzero((steps >= step) & (costs > 0))
            set_columns = [
                column[set_indices[selected]] for column in (nodes, pivots, anchors)
            ]
            yield pa.record_batch(
                [
                    *set_columns,
                    signatures[selected],
                    target_deleted[selected],
                    costs[selected],
                ],
                schema=layout,
            )


def _mode(values: np.ndarray, default: int) -> int:
    if not len(values):
        return default
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts.argmax()]


def _verify_tiles(
    threshold: Fraction,
    width: int,
    spanning: bool,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for tile in batch["sets"]:
            edges.extend(_tile_edges(threshold, width, spanning, tile.values))
        yield pa.RecordBatch.from_struct_array(pa.array(edges, pa.struct(layout)))


def _tile_edges(
    threshold: Fraction, width: int, spanning: bool, sets: pa.StructArray
) -> Iterator[tuple]:
    nodes = sets.field("node").to_numpy()
    texts = sets.field("text")
    is_probe = sets.field("probes").to_numpy(zero_copy_only=False)
    if is_probe.all() or not is_probe.any():
        return
    left, right = nodes[is_probe], nodes[~is_probe]
    component_ids = np.arange(len(right))
    for index, matches, similarities in find_similar_texts(
        texts.filter(is_probe), texts.filter(~is_probe), width, threshold
    ):
        if spanning:
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = (
                matched_components[0]
            )
            matches, similarities = matches[first_indices], similarities[first_indices]
        yield from (
            (left[index], other, similarity)
            for other, similarity in zip(right[matches], similarities)
        )
