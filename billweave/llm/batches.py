"""UDF helpers that process Arrow batches in slices, keeping task memory independent of partition size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 21


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``slice_bytes`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return find_runs((np.cumsum(sizes) - sizes) // slice_bytes)


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        if start < end
    ]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply, return_type)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row's values, passing structs as dictionaries.

    Only one slice of a batch, averaging ``SLICE_BYTES``, is materialised as Python objects at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slice(args: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in args.flatten()))),
            arrow_type,
        )

    def apply(args: pa.Array) -> pa.Array:
        step = max(len(args) * SLICE_BYTES // max(args.nbytes, 1), 1)
        return pa.concat_arrays(
            [
                apply_to_slice(args.slice(start, step))
                for start in range(0, len(args), step)
            ]
        )

    def call_udf(*columns: Column | str) -> Column:
        args = [
            F.col(column) if isinstance(column, str) else column for column in columns
        ]
        args_struct = F.struct(
            *(column.alias(f"_{index}") for index, column in enumerate(args))
        )
        return F.arrow_udf(apply, return_type)(args_struct)

    return call_udf


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, which must have a ``text`` column.

    ``func`` yields output batches as dictionaries of column name to values.
    """
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                for columns in func(batch[row_slice]):
                    yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(apply, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
