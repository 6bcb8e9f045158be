"""Mergeable HyperLogLog sketches for approximate distinct counts."""

# A HyperLogLog sketch with 2 ** 14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: str, where: str = "true") -> str:
    """Aggregate non-null values into a sketch. Values are hashed first so that empty strings are counted."""
    return f"hll_sketch_agg(if({column} IS NOT NULL AND {where}, xxhash64({column}), NULL), {SKETCH_PRECISION})"


def distinct_estimate(sketch: str) -> str:
    """Estimate the distinct count from a sketch, returning 0 if the sketch is null."""
    return f"coalesce(hll_sketch_estimate({sketch}), 0)"
