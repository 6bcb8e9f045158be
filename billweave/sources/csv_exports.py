"""Load the billing system's CSV exports as tables of string columns.

Spark reads a multiline CSV file in a single task, and an unclosed quote silently consumes the rest
of the file. The files are therefore read as text lines, which keeps them splittable at any size.

Whether a line ends inside a quoted field depends on whether it starts in one. Evaluating both cases shows
whether the line preserves that quote state, toggles it, or sets it unconditionally. The state after a line
is thus the last value set, toggled once per toggling line since. The same logic applies to whole file splits.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from billweave.errors import ExportError
from billweave.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    literal,
    aliased_columns,
    over,
)
from billweave.functions.text import matches
from billweave.operators.reshape import union_by_name
from billweave.schemas import RAW_COLUMNS
from billweave.sources.scratch import materialize, materialize_with_count
from billweave.sources.store import Store

logger = logging.getLogger(__name__)

# An opening quote is only recognized at the start of a field. Inside a quoted field, quotes are escaped by doubling.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^",\n][^,\n]*+|)'
_ENDS_IN_OPEN_FIELD_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)

_SPLIT_KEYS = ["file", "split"]


def load_exports(export_dir: str, store: Store) -> dict[str, int]:
    """Overwrite the store's three raw tables with the CSV exports and return the row count per table.

    If any file is malformed, all three tables are left unchanged.
    """
    store.publish(read_exports(store.spark, export_dir))
    row_counts = {table: store.tables[table].rows for table in RAW_COLUMNS}
    logger.info("Loaded from %s: %s", export_dir, row_counts)
    return row_counts


def read_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the three raw tables from the ``<table>.csv`` and ``<table>.*.csv`` files in ``export_dir``.

    Empty lines are skipped, and empty or missing fields become null. All other text is preserved. An invalid
    header, an extra field, an unclosed quote or text after a closing quote raises an error that names the file.
    """
    text_df = spark.read.text(
        export_dir,
        lineSep="\n",
        pathGlobFilter=f"{{{','.join(RAW_COLUMNS)}}}{{.csv,.*.csv}}",
    )
    has_quote = """contains(value, '"')"""
    quote_prefixed_line = """('"' || value)"""
    # Materialize because every pass below must see the same file split boundaries.
    lines_df = materialize(
        text_df.select(
            *aliased_columns(
                source_table="substring_index(_metadata.file_name, '.', 1)",
                file="_metadata.file_path",
                split="_metadata.file_block_start",
                place="monotonically_increasing_id()",
                text="value",
                opens=f"{has_quote} AND {matches('value', _ENDS_IN_OPEN_FIELD_PATTERN)}",
                stays_open=f"NOT {has_quote} OR {matches(quote_prefixed_line, _ENDS_IN_OPEN_FIELD_PATTERN)}",
            )
        )
    ).select(
        "*",
        *aliased_columns(
            sets="if(opens = stays_open, opens, NULL)", flips="opens AND NOT stays_open"
        ),
    )
    splits_df, nonempty_file_count = materialize_with_count(
        _summarize_splits(lines_df), "split = 0"
    )
    if nonempty_file_count != len(text_df.inputFiles()):
        raise ExportError(f"an export in {export_dir} is empty and so lacks its header")
    records_df = _merge_multiline_records(lines_df.join(splits_df, _SPLIT_KEYS))
    return {
        table: _parse_records(
            records_df.filter(f"source_table = {literal(table)}"), columns
        )
        for table, columns in RAW_COLUMNS.items()
    }


def _with_quote_state(
    transitions_df: DataFrame, window: str, initial_state: str
) -> DataFrame:
    """Add the ``open_before`` and ``open_after`` quote states, derived from the ``sets`` and ``flips`` transitions."""
    last_set_expr = f"coalesce(last(sets <> flipped, true) {window}, {initial_state})"
    return (
        transitions_df.select(
            "*", *aliased_columns(flipped=f"count_if(flips) {window} % 2 = 1")
        )
        .select("*", *aliased_columns(open_after=f"{last_set_expr} <> flipped"))
        .select(
            "*",
            *aliased_columns(
                open_before=f"coalesce(lag(open_after) {window}, {initial_state})"
            ),
        )
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each file split's first line ID, whether it starts inside quotes, and whether it has multiline records."""
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        *aliased_columns(
            first_place="min(place)",
            opens="bool_or(opens)",
            last_set="coalesce(max(if(sets IS NULL, NULL, place)), -1)",
            last_set_open="max(if(sets, place, NULL))",
        )
    )
    toggles_df = lines_df.filter("flips").select(*_SPLIT_KEYS, "place")
    toggles_by_split = splits_df.join(toggles_df, _SPLIT_KEYS, "left").groupBy(
        *splits_df.columns
    )
    transitions_df = toggles_by_split.agg(
        *aliased_columns(odd="count_if(place > last_set) % 2 = 1")
    ).select(
        "*",
        *aliased_columns(
            sets="if(last_set < 0, NULL, (last_set_open <=> last_set) <> odd)",
            flips="last_set < 0 AND odd",
        ),
    )
    window = over(["file"], ["split"])
    has_unclosed_quote = f"open_after AND lead(split) {window} IS NULL"
    return _with_quote_state(transitions_df, window, "false").select(
        *_SPLIT_KEYS,
        "first_place",
        *aliased_columns(
            starts_open=f"if({has_unclosed_quote}, raise_error('Unclosed quote in ' || file), open_before)",
            tangled="open_before OR opens",
        ),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Splits with no multiline records skip the shuffle."""
    lines_df = lines_df.selectExpr(
        "*", "split = 0 AND place = first_place AS is_header"
    )
    window = over(["source_table", *_SPLIT_KEYS], ["place"])
    is_fragment = "open_before OR open_after"
    quote_state_df = _with_quote_state(
        lines_df.filter("tangled"), window, "starts_open"
    )
    fragments_df = materialize(
        quote_state_df.filter(is_fragment).select(
            "*", *aliased_columns(begun=f"count_if(NOT open_before) {window}")
        )
    )
    record_offset_expr = f"coalesce(sum(max(begun)) {over(['file'], ['split'], PRECEDING_ROWS_FRAME)}, 0)"
    merged_df = (
        fragments_df.join(
            fragments_df.groupBy(*_SPLIT_KEYS).agg(
                *aliased_columns(begun_earlier=record_offset_expr)
            ),
            _SPLIT_KEYS,
        )
        .groupBy(
            "source_table", "file", *aliased_columns(record_no="begun_earlier + begun")
        )
        .agg(
            *aliased_columns(
                is_header="bool_or(is_header)",
                text=r"array_join(array_sort(collect_list(struct(split, place, text))).text, '\n')",
            )
        )
    )
    record_dfs = [
        lines_df.filter("NOT tangled"),
        quote_state_df.filter(f"NOT ({is_fragment})"),
        merged_df,
    ]
    strip_cr_expr = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return union_by_name(
        df.selectExpr("source_table", "file", "is_header", f"{strip_cr_expr} AS text")
        for df in record_dfs
    )


def _parse_records(records_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    is_valid_header = matches(
        "text",
        r"\A{}\z".format(",".join(f'(?:{column}|"{column}")' for column in columns)),
    )
    is_valid_record = matches(
        "text", rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(columns) - 1}}}\z"
    )
    is_data = f"""
        CASE
            WHEN is_header THEN if({is_valid_header}, false, raise_error('Wrong header in ' || file || ': ' || text))
            WHEN {is_valid_record} THEN text <> ''
            ELSE raise_error('Surplus cells or a misplaced quote in ' || file || ': ' || text)
        END"""

    def parse_field(field: str) -> str:
        unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""

    fields_df = records_df.filter(is_data).select(
        *aliased_columns(
            cells=f"regexp_extract_all(text || ',', {literal(f'({_FIELD_PATTERN}),')})"
        )
    )
    return fields_df.select(
        *aliased_columns(
            **{
                column: parse_field(f"get(cells, {index})")
                for index, column in enumerate(columns)
            }
        )
    )
