"""Normalise JSON chat records with different layouts into canonical turns, using schema fingerprints.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``; null fields
are treated as absent. Each fingerprint resolves to the first declarative mapping whose required paths
are all present. Supporting another layout only requires a new entry in ``LAYOUTS``.

A null or malformed JSON record has no fingerprint. A record that matches no mapping has a fingerprint
but a null layout and null turns; use ``count_layouts`` to find unsupported layouts. A missing role or
text becomes an empty string.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import xxhash
from pyspark.sql import DataFrame

from billweave.llm.batches import make_row_udf

_CONVERTED_SCHEMA = "fingerprint string, paths array<string>, layout string, turns array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class SingleTurnSpec:
    """Maps the non-empty fields at ``paths``, separated by blank lines, to one turn with a fixed role."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` contains the field paths this spec requires."""
        return self.optional or self.paths[0] in paths

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the turn as ``(role, text)``, unless it is optional and empty."""
        text = "\n\n".join(filter(None, _extract_texts(record, self.paths)))
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class TurnListSpec:
    """Maps each item at ``items`` to a turn, renaming its ``role`` via ``roles`` and concatenating its ``texts``."""

    items: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` contains the field paths this spec requires."""
        return f"{self.items}.{self.role}" in paths and any(
            f"{self.items}.{text}" in paths for text in self.texts
        )

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each item."""
        for item in _extract_values(record, self.items):
            role = "".join(_extract_texts(item, (self.role,)))
            yield self.roles.get(role, role), "".join(_extract_texts(item, self.texts))


Layouts = Mapping[str, Sequence[SingleTurnSpec | TurnListSpec]]

_SYSTEM_TURN = SingleTurnSpec("system", ("system",), optional=True)

# Field mappings for common public instruction and chat datasets, most expressive layout first.
LAYOUTS: Layouts = {
    "messages": (
        _SYSTEM_TURN,
        TurnListSpec("messages[]", "role", ("content", "content[].text")),
    ),
    "speakers": (
        _SYSTEM_TURN,
        TurnListSpec(
            "conversations[]", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (
        _SYSTEM_TURN,
        TurnListSpec("contents[]", "role", ("parts[].text",), {"model": "assistant"}),
    ),
    "instruction": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", ("instruction", "input")),
        SingleTurnSpec("assistant", ("output",)),
    ),
    "context": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", ("instruction", "context")),
        SingleTurnSpec("assistant", ("response",)),
    ),
    "completion": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", ("prompt",)),
        SingleTurnSpec("assistant", ("completion",)),
    ),
    "question": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", ("question",)),
        SingleTurnSpec("assistant", ("answer",)),
    ),
}


def normalize_chats(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add or replace ``fingerprint``, ``layout`` and ``turns`` (role and text)."""
    converted = make_row_udf(_Converter(layouts), _CONVERTED_SCHEMA)("record")
    return records.withColumns(
        {name: converted[name] for name in ("fingerprint", "layout", "turns")}
    )


def count_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return the record ``count`` per ``fingerprint``, with its ``paths`` and ``layout`` (null if unmatched)."""
    converted = records.select(
        make_row_udf(_Converter(layouts), _CONVERTED_SCHEMA)("record").alias(
            "converted"
        )
    )
    return converted.groupBy(
        "converted.fingerprint", "converted.paths", "converted.layout"
    ).count()


@dataclass
class _Converter:
    """Converts records within a task, caching the matched layout for each fingerprint."""

    layouts: Layouts
    selected: dict[str, str] = field(default_factory=dict)

    def __call__(self, text: str | None) -> tuple | None:
        try:
            record = json.loads(text or "", strict=False)
            paths = sorted(set(map(_replace_lone_surrogates, _field_paths(record, ""))))
        except (ValueError, RecursionError):
            return None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(paths).encode())
        layout = self.selected.get(fingerprint) or self._select(fingerprint, set(paths))
        turns = (
            [turn for spec in self.layouts[layout] for turn in spec.turns(record)]
            if layout
            else None
        )
        return fingerprint, paths, layout, turns

    def _select(self, fingerprint: str, paths: set[str]) -> str | None:
        for name, specs in self.layouts.items():
            if all(spec.fits(paths) for spec in specs):
                return self.selected.setdefault(fingerprint, name)
        return None


def _field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, f"{path}[]")
    elif value is not None:
        yield path


def _extract_values(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_texts(record: Any, paths: Sequence[str]) -> Iterator[str]:
    for path in paths:
        for value in _extract_values(record, path):
            if isinstance(value, str):
                yield _replace_lone_surrogates(value)
            elif isinstance(value, int | float):
                yield json.dumps(value)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()
