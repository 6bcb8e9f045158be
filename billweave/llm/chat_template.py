r"""Render chat turns as a single training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, backslashes are
doubled and ``<|`` is escaped as ``<\|``, so message content cannot inject a turn delimiter and
round-trips losslessly. A null role or text is treated as an empty string. A null ``turns`` array
renders as null, and an empty array as an empty string.
"""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from billweave.llm.batches import make_row_udf

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPE_PATTERN = re.compile(r"\\(.)")


def render_chats(
    chats: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    train_end: bool = False,
) -> DataFrame:
    """Render ``turns`` (role and text), adding or replacing the ``formatted`` text and its ``loss_spans``.

    Each span has zero-based ``start`` and ``end`` offsets in code points. It covers the text of a turn
    whose role is in ``trained_roles``, plus the end marker if ``train_end`` is set.
    """
    render = partial(_render, frozenset(trained_roles), train_end)
    rendered = make_row_udf(
        render, "formatted string, loss_spans array<struct<start: long, end: long>>"
    )("turns")
    return chats.withColumns(
        {name: rendered[name] for name in ("formatted", "loss_spans")}
    )


def parse_chats(rendered: DataFrame) -> DataFrame:
    """Add or replace ``turns`` and the unescaped ``loss_text``, using only ``formatted`` and ``loss_spans``."""
    parse_udf = make_row_udf(
        _parse, "turns array<struct<role: string, text: string>>, loss_text string"
    )
    parsed = parse_udf("formatted", "loss_spans")
    return rendered.withColumns({name: parsed[name] for name in ("turns", "loss_text")})


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _render(
    trained_roles: frozenset[str], train_end: bool, turns: list[dict | None] | None
) -> tuple | None:
    if turns is None:
        return None
    rendered_turns, spans, offset = [], [], 0
    for turn in filter(None, turns):
        role = _escape(turn["role"] or "").replace("\n", "\\n")
        header = f"{TURN_START}{role}\n"
        text = _escape(turn["text"] or "")
        if turn["role"] in trained_roles:
            spans.append(
                (
                    offset + len(header),
                    offset + len(header) + len(text) + train_end * len(TURN_END),
                )
            )
        rendered_turns.append(f"{header}{text}{TURN_END}\n")
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def _parse(formatted: str | None, spans: list[dict] | None) -> tuple | None:
    if formatted is None:
        return None
    turns = []
    for rendered_turn in formatted.split(TURN_START)[1:]:
        role, _, text = rendered_turn.removesuffix(f"{TURN_END}\n").partition("\n")
        turns.append((_unescape(role), _unescape(text)))
    return turns, "".join(
        _unescape(formatted[span["start"] : span["end"]]) for span in spans or ()
    )
