"""Normalization, validation and parsing of exported strings: whitespace, case, emails, dates and numbers."""

from billweave.functions.expressions import literal
from billweave.schemas import DATE

# Patterns for valid emails, dates and numbers. Spark's casts are more lenient: they accept "2024" as a
# date and "1e3" as a number. \z is needed because $ also matches before a trailing newline.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d *\z"
NUMBER_PATTERN = r"\A *[+-]?\d++(?:\.\d++)? *\z"


def trimmed(column: str) -> str:
    """Trim leading and trailing spaces, preserving tabs and line breaks."""
    return f"trim({column})"


def lowered(column: str) -> str:
    """Trim and convert to lowercase."""
    return f"lower(trim({column}))"


def uppered(column: str) -> str:
    """Trim and convert to uppercase."""
    return f"upper(trim({column}))"


def trim_to_null(column: str) -> str:
    """Trim and convert empty strings to null."""
    return f"nullif(trim({column}), '')"


def matches(column: str, pattern: str) -> str:
    """Check whether the string contains a match for the regular expression."""
    return f"{column} RLIKE {literal(pattern)}"


def is_email(column: str) -> str:
    """Check whether the string is an email address, without trimming it first."""
    return matches(column, EMAIL_PATTERN)


def parse_or_null(column: str, data_type: str) -> str:
    """Parse a string as a date or decimal, returning null if it is blank or malformed."""
    pattern = DATE_PATTERN if data_type == DATE else NUMBER_PATTERN
    return f"if({matches(column, pattern)}, try_cast({column} AS {data_type}), NULL)"


def is_malformed(column: str, data_type: str) -> str:
    """Check whether the string is non-blank and cannot be parsed as ``data_type``."""
    return f"({parse_or_null(column, data_type)} IS NULL AND trim({column}) <> '')"


def parse_or_fail(column: str, data_type: str) -> str:
    """Parse a string as a date or decimal, returning null if blank and raising an error if malformed.

    The partition ID in the error message also makes the expression nondeterministic, so Spark neither
    pushes filters below the projection nor inlines it into them. Each value is therefore parsed once,
    and a malformed value fails the job even if a later filter drops its row.
    """
    message = f"format_string('Malformed {column} \"%s\" in partition %d', {column}, spark_partition_id())"
    return f"coalesce({parse_or_null(column, data_type)}, if(trim({column}) <> '', raise_error({message}), NULL))"
