"""Plain SQL statements of what the queries return, for DuckDB, which the tests compare them with.

Each package keeps one file per result in its ``sql`` folder. A line ``-- uses: a, b`` names the
files that a statement reads as relations.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """The SQL files by the name of what they compute."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {
        path.stem: path for folder in folders for path in sorted(folder.glob("*.sql"))
    }


def build_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """A self-contained statement over the source tables, with all that it uses as named subqueries."""
    files = find_sql_files(extra_folders)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        if part not in parts:
            text = files[part].read_text(encoding="utf-8")
            for used in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(text))):
                include(used)
            parts[part] = text

    include(name)
    subqueries = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {subqueries}\nSELECT * FROM {name}"
