"""Chat data of different layouts in one training format.

Chat records arrive as JSON in many shapes: lists of messages, prompts with their
completions, instructions with their outputs. The nested field paths of a record are
hashed, and the hash selects a declarative :class:`Layout` that says where turns, roles and
texts are. The canonical turns are written with a template that marks roles and texts,
and can be read back exactly: where a text itself holds a control string of any
template, a backslash is put after its first character.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.worker import ship_module

#: What separates turns in this format, and control strings of other common templates.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
CONTROL_STRINGS = (ROLE, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                   "<|endoftext|>")
_REST = "(?=" + "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS) + ")"
PLAIN, ESCAPED = re.compile(r"([<\[])(\\*)" + _REST), re.compile(r"([<\[])\\(\\*)" + _REST)
TURN = re.compile(f"{re.escape(ROLE)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
LEARNED_ROLE = "assistant"

TURNS = "array<struct<role:string,text:string>>"
FORMATTED = "layout string, formatted string, loss array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Layout:
    """Either ``turns`` names a list whose items hold ``role`` and ``text``, or ``fixed`` pairs roles with fields."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        if self.turns:
            return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {path for _, path in self.fixed}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(self.roles.get(turn.get(self.role), turn.get(self.role)) or "", turn.get(self.text) or "")
                    for turn in record[self.turns]]
        return [(role, record[path] or "") for role, path in self.fixed]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("dialogue", turns="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant", "system": "system"}),
    Layout("completion", fixed=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", fixed=(("user", "instruction"), ("assistant", "output"))),
    Layout("guided instruction", fixed=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all leaves of a JSON value; items of a list share the path ``name[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


class LayoutTable:
    """Layouts by the fingerprint of their paths. Fields that no layout mentions, such as
    ids and dates, are left out of a record's fingerprint."""

    def __init__(self, layouts: Iterable[Layout] = LAYOUTS):
        self.layouts = {fingerprint(layout.paths()): layout for layout in layouts}
        self.known = set().union(*(layout.paths() for layout in self.layouts.values()))

    def find(self, record: object) -> Layout | None:
        return self.layouts.get(fingerprint(self.known.intersection(field_paths(record))))


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the bounds, in characters, of the texts to learn from."""
    parts, loss, length = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            loss.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _parsed(record: str | None) -> object:
    try:
        return json.loads(record or "null")
    except ValueError:
        return None


def format_chats(chats: DataFrame, record: str = "record", layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """Replace the JSON column ``record`` by ``layout``, ``formatted`` and ``loss``.

    ``layout`` names the layout found and ``loss`` lists the character ranges of assistant
    texts. All three are null for records that are null, no JSON or of an unknown layout.
    Null texts and roles count as empty. All rows stay; columns of the three names are replaced.
    """
    ship_module(__name__)
    table = LayoutTable(layouts)

    @F.pandas_udf(FORMATTED)
    def formatted(records: pd.Series) -> pd.DataFrame:
        rows = []
        for record in map(_parsed, records):
            layout = table.find(record)
            text, loss = format_turns(layout.read(record) if layout else ())
            rows.append((layout.name, text, [{"start": start, "end": end} for start, end in loss]) if layout else (None,) * 3)
        return pd.DataFrame(rows, columns=["layout", "formatted", "loss"], dtype=object)

    others = [c for c in chats.columns if c.lower() not in ("layout", "formatted", "loss", record.lower())]
    return (chats.select(*others, formatted(F.col(record)).alias("_chat"))
            .select(*others, "_chat.layout", "_chat.formatted", "_chat.loss"))


def turns_of(formatted: Column) -> Column:
    """The canonical turns of a formatted conversation, read back from it."""
    ship_module(__name__)

    @F.pandas_udf(TURNS)
    def turns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"role": role, "text": body} for role, body in read_turns(text)], na_action="ignore")

    return turns(formatted)


def learned_text(formatted: Column, loss: Column) -> Column:
    """The unescaped text of all ranges in ``loss``, joined without anything between."""
    ship_module(__name__)

    @F.pandas_udf("string")
    def learned(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else "".join(unescape(text[r["start"]:r["end"]]) for r in spans)
                          for text, spans in zip(texts, ranges)], dtype=object)

    return learned(formatted, loss)


def turns_digest(turns: Column) -> Column:
    """SHA-256 of every turn's role and text, each followed by a line break."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
