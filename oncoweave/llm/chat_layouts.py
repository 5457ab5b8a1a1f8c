"""Declarative mappings from common chat and instruction data layouts to turns.

Paths address nested fields: ``a.b`` selects an object field, ``a[]`` every list element and
``[0]`` a single element. To support another layout, pass an extended list of layouts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Turn:
    """Extracts one turn by joining the values at ``paths`` with blank lines.

    The role is ``role`` if set, otherwise the value at ``role_path``. An ``optional`` turn is
    skipped when its text is empty.
    """

    paths: tuple[str, ...]
    role: str | None = None
    role_path: str = "role"
    optional: bool = False

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(
            text for path in self.paths for text in _texts_at(node, path)
        )
        if text or not self.optional:
            yield self.role or "".join(_texts_at(node, self.role_path)), text


@dataclass(frozen=True)
class Each:
    """Extracts ``turns`` from every element at ``path``, in order."""

    path: str
    turns: tuple[Turn, ...]

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        for element in _values_at(node, self.path):
            for turn in self.turns:
                yield from turn.read(element)


@dataclass(frozen=True)
class Layout:
    """Extraction ``steps`` and role aliases for records that contain all ``required`` paths."""

    name: str
    required: tuple[str, ...]
    steps: tuple[Turn | Each, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Any) -> list[tuple[str, str]]:
        turns = (turn for step in self.steps for turn in step.read(record))
        return [(self.roles.get(role, role), text) for role, text in turns]


SYSTEM = Turn(("system", "system_prompt"), "system", optional=True)
HISTORY = Each("history[]", (Turn(("[0]",), "user"), Turn(("[1]",), "assistant")))


def single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    """Build a layout with one prompt and one response. Prompt paths after the first are optional."""
    steps = (
        SYSTEM,
        HISTORY,
        Turn(prompt_paths, "user"),
        Turn((response_path,), "assistant"),
    )
    return Layout(name, (prompt_paths[0], response_path), steps)


# Order matters: the first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (SYSTEM, Each("messages[]", (Turn(("content", "content[].text")),))),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (SYSTEM, Each("conversations[]", (Turn(("value",), role_path="from"),))),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts"),
        (SYSTEM, Each("contents[]", (Turn(("parts[].text",)),))),
        {"model": "assistant"},
    ),
    Layout(
        "turns",
        ("turns[].role", "turns[].text"),
        (Each("turns[]", (Turn(("text",)),)),),
    ),
    single_turn_layout("instruction", ("instruction", "input"), "output"),
    single_turn_layout(
        "instruction_with_context", ("instruction", "context"), "response"
    ),
    single_turn_layout("completion", ("prompt",), "completion"),
    single_turn_layout("response", ("prompt",), "response"),
    single_turn_layout("question", ("question", "context"), "answer"),
)


def field_paths(node: Any, path: str = "") -> set[str]:
    """Recursively collect all field paths in a parsed JSON value."""
    if isinstance(node, list):
        return set().union(*(field_paths(element, f"{path}[]") for element in node))
    if not isinstance(node, dict):
        return set()
    fields = {f"{path}.{name}" if path else name: value for name, value in node.items()}
    return set(fields).union(
        *(field_paths(value, name) for name, value in fields.items())
    )


def _values_at(node: Any, path: str) -> list[Any]:
    values = [node]
    for index, name in re.findall(r"\[(\d*)\]|([^.\[]+)", path):
        if name:
            values = [
                value[name]
                for value in values
                if isinstance(value, dict) and name in value
            ]
        else:
            selector = slice(int(index), int(index) + 1) if index else slice(None)
            values = [
                item
                for value in values
                if isinstance(value, list)
                for item in value[selector]
            ]
    return values


def _texts_at(node: Any, path: str) -> Iterator[str]:
    """Yield the non-empty strings, numbers and booleans at ``path`` as text.

    Unpaired surrogates are replaced with ``?``.
    """
    for value in _values_at(node, path):
        if isinstance(value, (int, float)):
            yield json.dumps(value)
        elif isinstance(value, str) and value:
            yield value.encode(errors="replace").decode()
