"""Conversations in any known layout, formatted as training text with a loss mask.

A layout is known by its nested field paths. Each row's non-null paths are hashed to a
fingerprint, which selects the declarative mapping from that layout to canonical turns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"
USER, ASSISTANT, SYSTEM = "user", "assistant", "system"


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m: _turn(m[role], m[text]))


def _single(*turns: tuple[str, str]) -> Callable[[], Column]:
    return lambda: F.array(*(_turn(role, F.col(column)) for role, column in turns))


def _named_by_speaker() -> Column:
    """Turns of the layout that says human and gpt."""
    roles = F.create_map(*map(F.lit, ("human", USER, "gpt", ASSISTANT)))
    return F.transform(
        "conversations", lambda m: _turn(F.coalesce(roles[m["from"]], m["from"]), m["value"])
    )


#: Field paths of each layout, and its turns.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("messages[].content", "messages[].role"): _listed("messages", "role", "content"),
    ("messages[].role", "messages[].text"): _listed("messages", "role", "text"),
    ("conversations[].from", "conversations[].value"): _named_by_speaker,
    ("prompt", "response"): _single((USER, "prompt"), (ASSISTANT, "response")),
    ("completion", "prompt"): _single((USER, "prompt"), (ASSISTANT, "completion")),
    ("prompt", "response", "system"): _single((SYSTEM, "system"), (USER, "prompt"), (ASSISTANT, "response")),
    ("instruction", "output"): _single((USER, "instruction"), (ASSISTANT, "output")),
    ("input", "instruction", "output"): lambda: F.array(
        _turn(USER, F.concat_ws("\n\n", "instruction", "input")), _turn(ASSISTANT, F.col("output"))
    ),
}
_KNOWN = {path for paths in LAYOUTS for path in paths}


def _paths(schema: StructType) -> dict[str, str]:
    """Each known field path of a table, with its top column."""
    found = {}
    for field in schema:
        kind = field.dataType
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            found |= {f"{field.name}[].{inner.name}": field.name for inner in kind.elementType}
        else:
            found[field.name] = field.name
    return {path: column for path, column in found.items() if path in _KNOWN}


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` plus ``turns``, an array of (role, text).

    A row's layout is the set of known paths that aren't null in it; other columns don't
    matter. Null roles and texts inside a list are empty, as are null messages. Rows
    without a known layout get null turns.
    """
    paths = _paths(records.schema)
    present = F.array_compact(
        F.array(*(F.when(F.col(paths[p]).isNotNull(), F.lit(p)) for p in sorted(paths)), F.lit(None).cast("string"))
    )
    fingerprint, turns = F.xxhash64(present), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout, mapping in LAYOUTS.items():
        if set(layout) <= set(paths):
            known = F.xxhash64(F.array(*map(F.lit, layout)))
            turns = F.when(fingerprint == known, mapping()).otherwise(turns)
    return records.withColumn("turns", turns)


def _escaped(text: Column) -> Column:
    r"""Control strings start with ``<|``; in a text it becomes ``<\|``, and ``<\|`` ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns`` replaced by ``formatted`` and ``mask``.

    ``mask`` is a run-length loss mask with an entry for each turn: code points that
    come ``before`` its trained text, that are ``trained``, and that come ``after``.
    Only assistant texts are trained on.
    """
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(_escaped(t["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n")).alias("head"),
            _escaped(t["text"]).alias("body"),
            (t["role"] == ASSISTANT).alias("own"),
        ),
    )
    formatted = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    mask = F.transform(
        "_turns",
        lambda t: F.struct(
            F.length(t["head"]).alias("before"),
            F.when(t["own"], F.length(t["body"])).otherwise(0).alias("trained"),
            (F.when(t["own"], 0).otherwise(F.length(t["body"])) + len(END)).alias("after"),
        ),
    )
    kept = [c for c in records.columns if c not in ("turns", "formatted", "mask")]
    rows = records.select(*kept, written.alias("_turns"))
    return rows.select(*kept, formatted.alias("formatted"), mask.alias("mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``trained``, the text under the mask, taken from formatted text alone."""
    parts = F.split("formatted", r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    head = lambda p: F.substring_index(p, "\n", 1)
    turns = F.transform(
        parts,
        lambda p: F.struct(
            _unescaped(F.replace(F.substr(head(p), F.lit(len(START) + 1)), F.lit(NEW_LINE), F.lit("\n"))).alias("role"),
            _unescaped(F.substr(p, F.length(head(p)) + 2)).alias("text"),
        ),
    )
    trained = F.array_join(
        F.zip_with(parts, "mask", lambda p, m: _unescaped(F.substr(p, m["before"] + 1, m["trained"]))), ""
    )
    return formatted.select("*", turns.alias("turns"), trained.alias("trained"))


def conversation_records(
    rows: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One record (``conv_id``, ``messages``) for each conversation of a table with a row per turn."""
    message = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(message)).alias("messages"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back: sizes and digests of each.

    Rows go by turn, then role and text; a repeated row is a turn of its own. Null roles
    and texts are empty. Rows with a null id are one conversation.
    """
    chats = read_back(format_turns(canonical_turns(conversation_records(rows))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
