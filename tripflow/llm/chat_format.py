"""Turn conversations of several layouts into one training format, with a mask for the loss.

A table's layout is recognised by a fingerprint, a hash of its nested field paths, which selects a
declared mapping to canonical turns (role and text).  The template marks every turn; control strings
inside texts are escaped, so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tripflow.llm.batches import map_columns

START, END = "<|turn|>", "<|end|>"
# Strings that chat templates give a meaning to; texts hold them only in escaped form.
CONTROLS = (START, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_ESCAPE = re.compile(r"\\(\\?)")

TURNS = "array<struct<role: string, text: string>>"

# Field paths of each layout, and the SQL expression of its turns.  The first layout has a row for each turn.
TURN_ROWS = ("conv_id", "turn", "role", "text")
LAYOUTS: dict[tuple[str, ...], str] = {
    ("conv_id", "messages[].content", "messages[].role"):
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conv_id", "conversations[].from", "conversations[].value"):
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' "
        "else m.from end as role, m.value as text))",
    ("conv_id", "instruction", "input", "output"):
        "array(struct('user' as role, concat_ws('\n\n', instruction, nullif(input, '')) as text), "
        "struct('assistant' as role, output as text))",
    ("conv_id", "prompt", "response"):
        "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
}


def field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    """Paths of all fields without fields of their own, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterator[str] | tuple[str, ...]) -> str:
    """The hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turns`` of a table in any declared layout; fields beyond the layout's are ignored.

    Rows by turn are ordered by turn, then role and text, nulls first; repeated rows stay.  Null roles and
    texts become empty.  Raises ValueError for a layout that is not declared.
    """
    paths = set(field_paths(table.schema))
    if fingerprint(paths.intersection(TURN_ROWS)) == fingerprint(TURN_ROWS):
        turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
        rows = table.groupBy("conv_id").agg(turns.alias("turns"))
    else:
        known = (_MAPPINGS.get(fingerprint(paths.intersection(layout))) for layout in LAYOUTS)
        turns = next((turns for turns in known if turns), None)
        if turns is None:
            raise ValueError(f"unknown conversation layout: {sorted(paths)}")
        rows = table.select("conv_id", F.coalesce(F.expr(turns), F.array().cast(TURNS)).alias("turns"))
    return rows.select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))).alias("turns"))


def escape(text: str) -> str:
    """Double backslashes and put one after the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m.group()[0]}\\{m.group()[1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE.sub(r"\1", text)


def render(turns: list[dict]) -> tuple[str, list[dict]]:
    """The formatted conversation, and the spans of its assistant texts (end exclusive, in code points)."""
    parts, size, spans = [], 0, []
    for turn in turns:
        # A line break ends the role, so those inside a role are written as an escaped letter n.
        head = f"{START}{escape(turn['role']).replace('\n', '\\n')}\n"
        text = escape(turn["text"])
        if turn["role"] == "assistant":
            spans.append({"start": size + len(head), "end": size + len(head) + len(text)})
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[dict]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: {"\\": "\\", "n": "\n"}.get(m.group(1), m.group(1)), role)
        turns.append({"role": role, "text": unescape(text)})
    return turns


def format_conversations(tables: list[DataFrame]) -> DataFrame:
    """Format the conversations of tables in any declared layouts: ``conv_id, formatted, loss_spans``.

    The spans mark the assistant's texts, on which a model is trained.  A conversation without turns is an
    empty text.  Rows by turn with a null id form one conversation without id.
    """
    def prepare() -> Callable:
        def work(ids: list, turns: list) -> tuple:
            rendered = list(map(render, turns))
            return ids, [text for text, _ in rendered], [spans for _, spans in rendered]
        return work

    return map_columns(reduce(DataFrame.unionByName, map(canonical_turns, tables)),
                       "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>", prepare)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id, formatted, turns, loss_text``, the last being all text under the mask."""
    def prepare() -> Callable:
        def work(ids: list, texts: list, spans: list) -> tuple:
            masked = ["".join(unescape(text[s["start"]:s["end"]]) for s in own) for text, own in zip(texts, spans)]
            return ids, texts, list(map(parse, texts)), masked
        return work

    return map_columns(formatted.select("conv_id", "formatted", "loss_spans"),
                       f"conv_id long, formatted string, turns {TURNS}, loss_text string", prepare)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back: turns, text under the loss mask, and their digests."""
    read = read_conversations(format_conversations([conversations]))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
