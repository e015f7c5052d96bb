"""Chat records of several layouts as training text with a loss mask.

A table's nested field paths are hashed, and the hash selects a declarative
mapping that turns its records into canonical turns (turn, role, text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# The fields of each known layout, with the SQL expression for its array of turns.
_TURN = "named_struct('turn', CAST({} AS BIGINT), 'role', {}, 'text', {})"
_SPEAKER = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
_LAYOUTS = [
    (["turn", "role", "text"], f"array({_TURN.format('turn', 'role', 'text')})"),
    (["messages[].role", "messages[].content"],
     f"transform(messages, (m, i) -> {_TURN.format('i', 'm.role', 'm.content')})"),
    (["conversations[].from", "conversations[].value"],
     f"transform(conversations, (m, i) -> {_TURN.format('i', _SPEAKER, 'm.value')})"),
    (["instruction", "input", "output"],
     "array({}, {})".format(_TURN.format(0, "'user'", r"concat_ws('\n', instruction, nullif(input, ''))"),
                            _TURN.format(1, "'assistant'", "output"))),
    (["prompt", "response"],
     f"array({_TURN.format(0, chr(39) + 'user' + chr(39), 'prompt')}, "
     f"{_TURN.format(1, chr(39) + 'assistant' + chr(39), 'response')})"),
]


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return {p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8")).hexdigest()


# Fingerprint of a layout's fields -> the fields and the mapping.
MAPPINGS = {fingerprint(fields): (frozenset(fields), turns) for fields, turns in _LAYOUTS}


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` of any known layout as rows (conv_id, turns), turns being an array of
    (turn, role, text). A record without turns has an empty one.

    Other columns are ignored. Where a table has the fields of several layouts,
    the first in the list above counts; a table of none is an error.
    """
    paths = field_paths(records.schema)
    for key, (fields, turns) in MAPPINGS.items():
        if fingerprint(paths & fields) == key:
            return records.select("conv_id", F.coalesce(F.expr(turns), F.array()).alias("turns"))
    raise ValueError(f"no mapping for a table with the fields {sorted(paths)}")


def _escaped(text: Column) -> Column:
    """``text`` without the two characters that open a control string: each ``<|``,
    with any backslashes between, gets one more backslash between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """A role also stays on its line."""
    return _escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(_unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(records: DataFrame) -> DataFrame:
    """One row per conversation of ``canonical_turns``: conv_id and its training text in
    ``segments``. The turns of a conversation may stand in several rows.

    A segment is a piece of text and whether the loss counts on it; the text of a
    conversation is all pieces one after another. Each turn is a start mark with
    the role, the escaped text and an end mark; the loss counts on the texts of
    the assistant alone. A conversation without turns has an empty text. Turns stand in the order of ``turn`` (null first), ties by
    role and text; repeated rows are repeated turns. Null roles and texts count as
    empty; turns without a conv_id form one conversation.
    """
    def pieces(t: Column) -> Column:
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        no = F.lit(False)
        return F.array(piece(F.concat(F.lit(TURN_START), _escaped_role(t["role"]), F.lit("\n")), no),
                       piece(_escaped(t["text"]), t["role"] == TRAINED_ROLE),
                       piece(F.lit(TURN_END), no))

    filled = F.transform("turns", lambda t: F.struct(
        t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    return (records.select("conv_id", filled.alias("turns"))
            .groupBy("conv_id").agg(F.array_sort(F.flatten(F.collect_list("turns"))).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")))


def training_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a training text was made from."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(_unescaped_role(F.substring(head, F.lit(len(TURN_START) + 1), F.length(head))).alias("role"),
                        _unescaped(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    parts = F.split(text, TURN_END.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_summary(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its training text: the number of turns, a
    digest of roles and texts, and length and digest of what the loss counts on."""
    text = training_text(F.col("segments"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: _unescaped(s["text"])), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", text.alias("text"), learned.alias("learned"))
            .withColumn("turns", read_turns(F.col("text")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
