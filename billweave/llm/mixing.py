"""Mix sources to target weights, allocating fixed-size token blocks by the Sainte-Laguë method.

Each source's documents are concatenated in seeded random order, repeated once per epoch, and the
resulting token stream is split into blocks. Blocks are allocated to sources by highest quotient, shard
by shard, so every shard has integer quotas and any prefix of the shards has the target proportions.
Each source supplies blocks from the start of its stream, and a seeded permutation assigns them to shards.

Input columns are ``doc_id``, ``text`` and ``source``. Null is treated as a separate source. Documents
with null text have size 0 and are never sampled. Rows are not deduplicated. Other columns are ignored
or passed through. The result is deterministic for a given input and seed, regardless of partitioning.
"""

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns
from billweave.llm.apportionment import capped_shares, sainte_lague
from billweave.llm.tables import pack_unique_rows, checkpoint_table
from billweave.operators.ordered import running_totals
from billweave.operators.reshape import repeat_rows, create_literal_table

MAX_SOURCES = 100_000

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

_MAX_BLOCK_TOKENS = 4096
_BLOCKS_FOR_SMALLEST_TARGET = 500
_TOTAL_BLOCKS_SOFT_LIMIT = 1 << 22
_STRIDES = range(1, 1 << 20)

_SOURCES_SCHEMA = "source_no int, source string, source_size long, target double, blocks long, stride long, phase long"


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


class Mixture:
    """A data mixture ``scale`` times the size of ``docs``, with at most ``max_epochs`` passes over each source.

    Args:
        weights: A mapping from source to weight (0 if missing), or a function that builds one from the source
            names, sorted by code point with null last. A source's shortfall is redistributed among the others.
        size: The token count of each document. Defaults to its word count.
        block_tokens: Tokens per block. Defaults to 4,096, or fewer if that is too coarse for the smallest target.

    Attributes:
        sources: One row per source, with its ``source_size``, ``target`` and number of allocated ``blocks``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        scale: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        block_tokens: int | None = None,
        blocks_per_shard: int = 4096,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._max_epochs = max_epochs
        self._blocks_per_shard = blocks_per_shard
        size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
            "long"
        )
        doc_sizes = checkpoint_table(
            docs.select(
                _row_key(),
                size.alias("size"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        source_names, source_sizes = _source_sizes(doc_sizes)
        weight_by_source = weights(source_names) if callable(weights) else weights
        token_caps = [
            Fraction(max_epochs * source_size) for source_size in source_sizes
        ]
        source_weights = [
            Fraction(weight_by_source.get(name, 0)) for name in source_names
        ]
        targets = capped_shares(
            Fraction(scale) * sum(source_sizes), source_weights, token_caps
        )

        self.block_tokens = block_tokens or _default_block_tokens(targets)
        self._votes = np.array(targets, np.float64)
        self._supplies = np.array(
            [ceil(cap / self.block_tokens) for cap in token_caps], np.int64
        )
        self._total_blocks = round(sum(targets) / self.block_tokens)
        block_counts = sainte_lague(
            self._votes, self._total_blocks, self._supplies
        ).tolist()
        rows = zip(
            range(len(source_names)),
            source_names,
            source_sizes,
            self._votes.tolist(),
            block_counts,
        )
        source_rows = [
            (*row, *_permutation(row[-1], f"{seed} {row[1]}")) for row in rows
        ]
        self.sources = F.broadcast(
            create_literal_table(docs.sparkSession, _SOURCES_SCHEMA, source_rows)
        )

        with_sort_key = doc_sizes.join(
            self.sources, F.expr("key.source <=> source")
        ).select(
            "key",
            "size",
            "row_no",
            "source_no",
            *aliased_columns(draw=f"xxhash64({seed}L, key.doc_id, key.text_hash)"),
        )
        with_offsets = running_totals(
            with_sort_key, ["source_no"], ["draw", "row_no"], line_end="size"
        )
        self._line = with_offsets.join(self.sources, "source_no")

    def quotas(self) -> DataFrame:
        """Return the block ``quota`` per ``shard`` and ``source_no``, and the total allocated to ``earlier`` shards."""
        shards = self._docs.sparkSession.range(
            ceil(self._total_blocks / self._blocks_per_shard)
        )
        compute_quotas = partial(
            _shard_quotas,
            self._votes,
            self._supplies,
            self._total_blocks,
            self._blocks_per_shard,
        )
        return shards.mapInArrow(
            compute_quotas, "shard long, source_no int, earlier long, quota long"
        )

    def spans(self) -> DataFrame:
        """Return the document spans that make up each ``shard``, by ``source`` and ``block``.

        A span covers ``tokens`` tokens of ``doc_id`` starting at ``first_token``, at ``block_offset`` in its block.
        """
        return self._spans().select(
            "shard",
            "source",
            "block",
            "block_offset",
            "key.doc_id",
            "first_token",
            "tokens",
        )

    def taken(self) -> DataFrame:
        """Return the number of tokens sampled from each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source``.
        """
        return self._taken().select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        A source's final, partial document is included if at least half of it is sampled.
        """
        copies = self._taken().filter("size > 0").groupBy("key")
        copies = copies.agg(
            *aliased_columns(copies="sum((2 * taken + size) div (2 * size))")
        ).filter("copies > 0")
        return repeat_rows(
            pack_unique_rows(self._docs, _row_key()).join(
                checkpoint_table(copies), "key"
            ),
            "copies",
        ).select("row.*")

    def _spans(self) -> DataFrame:
        quota_slots = self.quotas().selectExpr(
            "*", "explode(sequence(earlier, earlier + quota - 1)) AS turn"
        )
        shard_blocks = quota_slots.join(self.sources, "source_no").selectExpr(
            "shard", "source_no", "(turn * stride + phase) % blocks AS block"
        )
        block_size = self.block_tokens
        start_offsets = f"transform(sequence(0, {self._max_epochs - 1}), epoch -> epoch * source_size + line_end - size)"
        doc_epochs = self._line.filter("size > 0").selectExpr(
            "*", f"explode({start_offsets}) AS start"
        )
        doc_blocks = doc_epochs.filter(f"start < blocks * {block_size}").selectExpr(
            "*",
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size})) AS block",
        )
        span_start = f"greatest(start, block * {block_size})"
        span_end = f"least(start + size, (block + 1) * {block_size})"
        return doc_blocks.join(
            shard_blocks.hint("merge"), ["source_no", "block"]
        ).select(
            "*",
            *aliased_columns(
                block_offset=f"{span_start} % {block_size}",
                first_token=f"{span_start} - start",
                tokens=f"{span_end} - {span_start}",
            ),
        )

    def _taken(self) -> DataFrame:
        sampled_tokens = (
            self._spans().groupBy("row_no").agg(*aliased_columns(taken="sum(tokens)"))
        )
        return self._line.join(sampled_tokens, "row_no", "left").fillna(0, ["taken"])


def _row_key() -> Column:
    return F.expr(
        "named_struct('doc_id', doc_id, 'source', string(source), 'text_hash', xxhash64(text)) AS key"
    )


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = doc_sizes.groupBy("key.source").agg(*aliased_columns(size="sum(size)"))
    rows = totals.orderBy(F.col("source").asc_nulls_last()).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    return [row.source for row in rows], [row.size for row in rows]


def _default_block_tokens(targets: Sequence[Fraction]) -> int:
    preferred_size = (
        min(filter(None, targets), default=0) // _BLOCKS_FOR_SMALLEST_TARGET
    )
    return min(
        max(preferred_size, sum(targets) // _TOTAL_BLOCKS_SOFT_LIMIT, 1),
        _MAX_BLOCK_TOKENS,
    )


def _permutation(num_blocks: int, seed: str) -> tuple[int, int]:
    """Choose a stride and phase such that ``(turn * stride + phase) % num_blocks`` permutes the block indices."""
    rng = random.Random(seed)
    stride = rng.choice(_STRIDES)
    while gcd(stride, num_blocks or 1) > 1:
        stride += 1
    return stride, rng.randrange(num_blocks or 1)


def _shard_quotas(
    votes: np.ndarray,
    supplies: np.ndarray,
    total: int,
    per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            prior_blocks = sainte_lague(votes, shard * per_shard, supplies)
            quotas = (
                sainte_lague(votes, min((shard + 1) * per_shard, total), supplies)
                - prior_blocks
            )
            source_ids = np.flatnonzero(quotas).astype(np.int32)
            columns = [
                np.full(len(source_ids), shard),
                source_ids,
                prior_blocks[source_ids],
                quotas[source_ids],
            ]
            yield pa.record_batch(columns, ["shard", "source_no", "earlier", "quota"])
