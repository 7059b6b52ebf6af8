"""Chat records of any known layout as one text with marked turns and a loss mask.

The sorted paths of a record's fields are hashed, and the hash selects a
declarative mapping from the record to turns of (role, text).  A new layout
needs one more mapping, no code.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Layouts by their fields.  ``turns`` names the list of turns with its role and
#: text fields; ``fields`` lists (role, field) in order, absent fields skipped.
LAYOUTS = [
    {"turns": "messages", "role": "role", "text": "content"},
    {"turns": "conversations", "role": "from", "text": "value"},
    {"fields": [("system", "system"), ("user", "prompt"), ("assistant", "response")]},
    {"fields": [("user", "prompt"), ("assistant", "completion")]},
    {"fields": [("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")]},
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_CONTROL = re.compile(r"\\|</turn>|### ")
_ROLE_CONTROL = re.compile(r"[\\:]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def paths(record: Any, at: str = "") -> set[str]:
    """Paths of all fields of a record; list elements share the path ``[]``."""
    if isinstance(record, dict):
        return set().union(*(paths(x, f"{at}.{k}") for k, x in record.items())) if record else {at}
    if isinstance(record, list):
        return {f"{at}[]"}.union(*(paths(x, f"{at}[]") for x in record))
    return {at}


def fingerprint(fields: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(fields)).encode()).hexdigest()


def _known_fields() -> dict[str, dict]:
    """The mapping for the fingerprint of every shape that a layout allows."""
    found = {}
    for layout in LAYOUTS:
        if "turns" in layout:
            top = f".{layout['turns']}[]"
            shapes = [{top}, {top, f"{top}.{layout['role']}", f"{top}.{layout['text']}"}]
        else:
            names = [name for _, name in layout["fields"]]
            shapes = [{f".{x}" for k, x in enumerate(names) if pick >> k & 1}
                      for pick in range(1, 1 << len(names))]
        for shape in shapes:
            found.setdefault(fingerprint(shape), layout)
    return found


MAPPINGS = _known_fields()


def turns(record: dict) -> list[tuple[str, str]]:
    """A record's (role, text) turns; nulls read as empty.

    An unknown layout, or a role or text that isn't a string, raises ValueError.
    """
    layout = MAPPINGS.get(fingerprint(paths(record)))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(paths(record))}")
    if "turns" in layout:
        found = [(x.get(layout["role"]), x.get(layout["text"])) if isinstance(x, dict) else (x, x)
                 for x in record[layout["turns"]]]
    else:
        found = [(role, record[name]) for role, name in layout["fields"] if name in record]
    if not all(x is None or isinstance(x, str) for turn in found for x in turn):
        raise ValueError("a role or text is not a string")
    return [(ROLES.get(role, role or ""), text or "") for role, text in found]


def _formatted(record: str | None) -> tuple[str | None, list[int] | None, list[int] | None, str | None]:
    """What :func:`write_turns` gives for a JSON record, or why it can't be formatted."""
    try:
        return *write_turns(turns(json.loads(record)) if record else []), None
    except ValueError as problem:
        return None, None, None, str(problem)


def write_turns(found: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted text, and where the loss counts: starts and ends in code points.

    Control strings inside texts and roles get a backslash in front.
    """
    parts, at, starts, ends = [], 0, [], []
    for role, text in found:
        head = f"### {_ROLE_CONTROL.sub(r'\\\g<0>', role)}: "
        body = _CONTROL.sub(r"\\\g<0>", text)
        if role == "assistant":
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), starts, ends


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`write_turns` wrote."""
    found, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        found.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return found


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of (conv_id, turn, role, text).

    Turns go by their number, null first; equal numbers by role and text.
    Repeated rows stay repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda x: F.struct(
        x["role"].alias("role"), x["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_starts, loss_ends, problem) of (conv_id, JSON record).

    A null record gives an empty text.  One that isn't JSON or has an unknown
    layout keeps its row, with the reason as ``problem`` and nulls for the rest.
    Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_formatted(x) for x in batch.column(1).to_pylist()]
            text, starts, ends, problem = zip(*out, strict=True) if out else ((),) * 4
            whole = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.string()), pa.array(starts, whole), pa.array(ends, whole),
                 pa.array(problem, pa.string())],
                ["conv_id", "formatted", "loss_starts", "loss_ends", "problem"])

    return records.select("conv_id", "record").mapInArrow(
        run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>, problem string")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted texts gets.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the digest of role, line end, text, line end per turn, and length and digest
    of the unescaped text under the loss mask.  All are null where ``formatted`` is.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = row["formatted"]
                if text is None:
                    out.append({"conv_id": row["conv_id"]})
                    continue
                found = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in
                               zip(row["loss_starts"], row["loss_ends"], strict=True))
                out.append({"conv_id": row["conv_id"], "n_turns": len(found),
                            "turns_sha256": digest("".join(f"{r}\n{t}\n" for r, t in found)),
                            "loss_chars": len(loss), "loss_sha256": digest(loss),
                            "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
