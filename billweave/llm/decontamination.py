"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item if a word-aligned window of the two differs by at most a few
substitutions. Both sides are hashed through fixed masks that ignore some positions, chosen so that
wherever the substitutions occur, at least one mask skips all of them. The two sides are joined on these
hashes, and each hit is verified by comparing the surrounding words. Only built-in Spark expressions are used.

Words are lowercased runs of letters, marks and digits, compared by 64-bit hash. An item shorter than
the window must match exactly and in full. An item shorter than the shortest mask is too short to
indicate contamination and never matches, nor does a null or empty text. Rows with null or duplicate
ids are evaluated on their own text. Other columns are ignored or passed through.
"""

from dataclasses import dataclass
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import literal, aliased_columns
from billweave.llm.tables import (
    BROADCAST_ROWS,
    document_key,
    pack_rows,
    checkpoint_table,
    checkpoint_with_count,
    checkpoint_lookup,
)
from billweave.operators.reshape import union_by_name
from billweave.operators.skew import adaptive_skew_join

SEEDS_PER_PASS = 8_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and seed masks, validated to detect every overlap. ``0`` in a mask marks an ignored word."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        if not all(mask[:1] == mask[-1:] == "1" for mask in self.masks):
            raise ValueError("a mask must begin and end with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )


DEFAULT_SCHEME = SeedScheme()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> DataFrame:
    """Return one row per document ``key`` and overlapping ``item_id`` in ``benchmark``.

    ``first_word`` and ``last_word`` are the one-based start positions of the first and last verified hits.
    ``agreeing_words`` is the number of matching words in the best window.

    The corpus is never shuffled. Each pass scans it against at most about ``seeds_per_pass`` broadcast
    hashes and keeps only the hits. The number of passes depends on the size of the benchmark.
    """
    context = f"slice(words, position + 1, {2 * scheme.window})"
    min_matches = f"least(size(words) - {2 * scheme.window}, {scheme.window - scheme.substitutions})"
    item_seeds = _generate_seeds(benchmark, F.col("item_id"), scheme, padding=0)
    item_seeds, n_seeds = checkpoint_with_count(
        item_seeds.select(
            "seed",
            "item_id",
            *aliased_columns(item_context=context, needed=min_matches),
        ).distinct()
    )
    n_passes = max(ceil(n_seeds / seeds_per_pass), 1)
    corpus_seeds = _generate_seeds(docs, document_key(), scheme, padding=1)
    buckets = (
        item_seeds.select("seed").filter(f"pmod(seed, {n_passes}) = {index}")
        for index in range(n_passes)
    )
    hits = union_by_name(
        corpus_seeds.join(F.broadcast(bucket.distinct()), "seed", "left_semi")
        for bucket in buckets
    )
    # Checkpoint so that codegen does not fuse the per-word loop with verification, which would make it
    # too large for the JVM to compile.
    hits = checkpoint_table(
        hits.select("seed", "key", "position", *aliased_columns(context=context))
    )
    candidates = hits.join(
        F.broadcast(item_seeds) if n_seeds <= BROADCAST_ROWS else item_seeds, "seed"
    )
    match_bitmask = " | ".join(
        f"if(context[{index}] = item_context[{index}], {1 << index}L, 0L)"
        for index in range(2 * scheme.window)
    )
    match_counts = (
        f"bit_count(agreement & {(1 << scheme.window) - 1 << start}L)"
        for start in range(scheme.window + 1)
    )
    scored = candidates.select("*", *aliased_columns(agreement=match_bitmask)).select(
        "*", *aliased_columns(agreeing=f"greatest({', '.join(match_counts)})")
    )
    if_verified = "if(agreeing >= needed, {}, NULL)".format
    overlaps = scored.groupBy("key", "item_id").agg(
        *aliased_columns(
            first_word=f"min({if_verified('position + 1')})",
            last_word=f"max({if_verified('position + 1')})",
            agreeing_words=f"max({if_verified('agreeing')})",
        )
    )
    return overlaps.filter("agreeing_words IS NOT NULL")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` overlapped and details of its widest overlap."""
    details = "struct(item_id, first_word, last_word, agreeing_words)"
    by_doc = find_overlaps(docs, benchmark, scheme).groupBy("key")
    summary = by_doc.agg(
        *aliased_columns(
            n_items="count(*)",
            widest=f"min(struct(first_word - last_word, {details})).col2",
        )
    )
    return adaptive_skew_join(
        docs.select(document_key()), checkpoint_lookup(summary), ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "widest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Drop rows that overlap a benchmark item and return the rest unchanged."""
    contaminated_keys = checkpoint_lookup(
        find_overlaps(docs, benchmark, scheme).select("key").distinct()
    )
    return adaptive_skew_join(
        pack_rows(docs, document_key()), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")


def _generate_seeds(
    texts: DataFrame, id_column: Column, scheme: SeedScheme, padding: int
) -> DataFrame:
    """Generate a ``seed`` per ``position`` and mask, with the hashed ``words`` padded by one window at each end.

    The two sides of the join use different ``padding`` values, so positions outside a text never match.
    """
    pad = f"array_repeat({padding}L, {scheme.window})"
    min_mask_length = min(map(len, scheme.masks))
    words = f"regexp_extract_all(lower(text), {literal(_WORD_PATTERN)}, 0)"
    hashed = texts.select(
        id_column,
        *aliased_columns(
            words=f"concat({pad}, transform({words}, w -> xxhash64(w)), {pad})"
        ),
    )
    n_words = f"size(words) - {2 * scheme.window}"
    starts = f"if({n_words} >= {min_mask_length}, sequence(0, {n_words} - {min_mask_length}), NULL)"
    seed_exprs = (
        f"xxhash64({index}, {', '.join(f'words[position + {scheme.window + offset}]' for offset in _mask_offsets(mask))})"
        for index, mask in enumerate(scheme.masks)
    )
    return hashed.selectExpr("*", f"explode({starts}) AS position").selectExpr(
        "*", f"explode(array({', '.join(seed_exprs)})) AS seed"
    )
