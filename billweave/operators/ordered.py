"""Running totals and row numbers over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows by
sort key, so a large group spans many partitions (slices). Windows are evaluated within each slice, and
an offset table with at most two rows per slice adds the contribution of the other slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import PRECEDING_ROWS_FRAME, aliased_columns, over
from billweave.sources.scratch import materialize


def add_row_numbers(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a 1-based ``position`` column in ascending ``order_by`` order. Ties get consecutive numbers."""
    partitioned = _slice(
        rows, (), order_by, {"_place": f"row_number() {over(['_slice'], order_by)}"}
    )
    slice_counts = partitioned.groupBy("_slice").count()
    offsets = slice_counts.select(
        "_slice",
        *aliased_columns(
            _before=f"sum(count) {over((), ['_slice'], PRECEDING_ROWS_FRAME)}"
        ),
    )
    return partitioned.join(F.broadcast(offsets), "_slice").selectExpr(
        "coalesce(_before, 0) + _place AS position", *rows.columns
    )


def running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    /,
    **totals: str,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each ``name="expression"``.

    The expressions must not be null. Rows are sorted ascending with nulls first, and tied rows
    share the same total, as in a RANGE frame.
    """
    slice_window = over(["_slice", *partition_by], order_by)
    partitioned = _slice(
        rows,
        partition_by,
        order_by,
        {name: f"sum({expr}) {slice_window}" for name, expr in totals.items()},
    )
    offsets = _compute_slice_offsets(partitioned, totals)
    return partitioned.join(
        F.broadcast(offsets), ["_slice", "_group"], "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"{name} + coalesce(_before_{name}, 0) + if(_order = _next_order, _tied_{name}, 0) AS {name}"
            for name in totals
        ),
    )


def _slice(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    window_exprs: dict[str, str],
) -> DataFrame:
    """Range-partition the rows and evaluate ``window_exprs`` within each slice.

    Range bounds are sampled, so the result is materialized to ensure every consumer sees the same slices.
    The source partition id is the final sort key, which lets even identical rows span several slices.
    """
    partitioned = (
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*map(F.expr, [*partition_by, *order_by, "_origin"]))
        .selectExpr(*rows.columns, "spark_partition_id() AS _slice")
    )
    keys = aliased_columns(
        _group=f"struct({', '.join(partition_by) or 0})",
        _order=f"struct({', '.join(order_by)})",
    )
    return materialize(
        partitioned.select("*", *aliased_columns(**window_exprs))
    ).select("*", *keys)


def _compute_slice_offsets(partitioned: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Compute offsets for groups that cross a slice boundary. Returns at most two rows per slice.

    ``_before_*`` is the group's total in earlier slices. ``_tied_*`` is the total of the rows in
    later slices that tie with the first row of the next slice, whose sort key is ``_next_order``.
    """
    boundary_groups = partitioned.groupBy("_slice").agg(
        *aliased_columns(_edges="array(min(_group), max(_group))")
    )
    boundary_groups = F.broadcast(
        boundary_groups.selectExpr("_slice", "explode(_edges) AS _group")
    )
    boundary_rows = partitioned.join(boundary_groups, ["_slice", "_group"], "left_semi")
    subtotals = boundary_rows.groupBy("_slice", "_group").agg(
        *aliased_columns(
            _head=f"min(struct(_order, {', '.join(totals)}))",
            **{f"_sum_{name}": f"sum({expr})" for name, expr in totals.items()},
        )
    )
    ties_window = over(["_group", "_head._order"], ["_slice DESC"])
    subtotals = subtotals.select(
        "*",
        *aliased_columns(
            **{f"_ties_{name}": f"sum(_head.{name}) {ties_window}" for name in totals}
        ),
    )
    group_window = over(["_group"], ["_slice"])
    preceding_window = over(["_group"], ["_slice"], PRECEDING_ROWS_FRAME)
    return subtotals.select(
        "_slice",
        "_group",
        *aliased_columns(
            _slices=f"count(*) {over(['_group'])}",
            _next_order=f"lead(_head._order) {group_window}",
            **{
                f"_before_{name}": f"sum(_sum_{name}) {preceding_window}"
                for name in totals
            },
            **{
                f"_tied_{name}": f"lead(_ties_{name}) {group_window}" for name in totals
            },
        ),
    ).filter("_slices > 1")
