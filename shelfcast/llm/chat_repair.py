"""Repair the structure of damaged chats with as few edits as possible.

A sound chat is an optional system message, then user and assistant in turn; it may be empty.
Rows are kept, deleted or given another role, and empty messages are inserted where one is
missing. Rows that look alike to these rules, with the same role and fault, form runs. The
cost of a row is a small min-plus matrix over the four places in a chat where an edit can
stand, so a run is passed in a few steps by squared matrices, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Where each role may follow: at the start (0), after system (1), user (2), assistant (3).
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_NEVER = 1 << 60
_SPACE = " \t\n\v\f\r"
_FIELDS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "messages array<struct<role: string, text: string>>"
)


def _due(place: int) -> tuple[str, int]:
    """The role that an inserted or changed message takes here, and the place after it."""
    return ("assistant", 3) if place == 2 else ("user", 2)


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least costs of going by ``a`` and then by ``b``."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), _NEVER)


def _inserts() -> np.ndarray:
    costs = np.full((4, 4), _NEVER)
    for place in range(4):
        costs[place, _due(place)[1]] = INSERT
        costs[place, place] = 0
    return _then(costs, costs)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> np.ndarray:
    """The least costs over 2**k rows of a symbol: a role's initial and a fault's."""
    if k:
        return _then(_power(symbol, k - 1), _power(symbol, k - 1))
    role, fault = symbol
    costs = np.full((4, 4), _NEVER)
    extra = TRUNCATED if fault == "t" else 0
    for place in range(4):
        if fault not in "bd":
            costs[place, _due(place)[1]] = REROLE + extra
            if role in FOLLOWS[place]:
                costs[place, FOLLOWS[place][role]] = extra
        costs[place, place] = DELETE
    return _then(_inserts(), costs)


def _ahead(symbol: str, count: int, left: tuple[int, ...]) -> tuple[int, ...]:
    """The cost to the end from before ``count`` rows, where ``left`` is that from after them."""
    costs = np.array(left)
    for k in range(count.bit_length()):
        if count >> k & 1:
            costs = (_power(symbol, k) + costs).min(axis=1)
    return tuple(costs.tolist())


@lru_cache(maxsize=1 << 14)
def _edits(symbol: str, count: int, place: int, left: tuple[int, ...]) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of a run, and the place they lead to."""
    if count > 1:
        half = count // 2
        first, place = _edits(symbol, half, place, _from_zero(_ahead(symbol, count - half, left)))
        second, place = _edits(symbol, count - half, place, left)
        return first + second, place
    costs, audit = _ahead(symbol, 1, left), ""
    while DELETE + left[place] != costs[place]:
        due = _due(place)[1]
        if INSERT + costs[due] == costs[place]:
            audit, place = audit + "I", due
            continue
        kept = FOLLOWS[place].get(symbol[0])
        extra = TRUNCATED if symbol[1] == "t" else 0
        return (audit + "K", kept) if kept and extra + left[kept] == costs[place] else (audit + "R", due)
    return audit + "D", place


def _from_zero(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of mending a chat given as runs of symbols, and one letter per edit."""
    end = _inserts()[:, [0, 3]].min(axis=1)
    end[[0, 3]] = 0
    left = [tuple(end.tolist())]
    for symbol, count in reversed(runs):
        left.append(_ahead(symbol, count, left[-1]))
    place, parts = 0, []
    for (symbol, count), after in zip(runs, left[-2::-1], strict=True):
        part, place = _edits(symbol, count, place, _from_zero(after))
        parts.append(part)
    return left[-1][0], "".join(parts) + "I" * (int(end[place]) // INSERT)


def _repaired(audit: str, rows: list[tuple[str, str]]) -> list[dict]:
    place, rest, made = 0, iter(rows), []
    for edit in audit:
        (role, after), text = _due(place), ""
        if edit != "I":
            own, text = next(rest)
            if edit == "D":
                continue
            if edit == "K":
                role, after = own, FOLLOWS[place][own[0]]
        made.append({"role": role, "text": text})
        place = after
    return made


def _repair(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    symbols, seen = [], set()
    for role, text in rows:
        bare = text.rstrip(_SPACE)
        fault = "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        symbols.append((role[:1] if role[:1] in ("s", "u", "a") else "?") + fault)
        seen.add((role, text))
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    faults = [sum(n for s, n in runs if s[1] == fault) for fault in "bdt"]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    cost, audit = cheapest_edits(runs)
    return gaps, *faults, illegal, cost, audit, _repaired(audit, rows)


def repair_chats(messages: DataFrame) -> DataFrame:
    """Mend every conversation (``conv_id``, ``turn``, ``role``, ``text``); one row for each.

    Rows are taken by turn, null turns first, equal turns by role and text. A row's fault is the
    first of: blank (no text), duplicate (role and text seen earlier), truncated (no ``.``, ``!``
    or ``?`` at its end). Blank and duplicate rows have to go. Keeping a row costs nothing, a new
    role 3, a deletion 4, an inserted empty message 3, and a truncated row that stays 3 more.

    Returns the number of turns missing in between (``gaps``), of each fault and of neighbours
    whose roles may not follow each other (``illegal``), the least cost, ``audit`` with one
    letter per edit (Keep, Rerole, Delete, Insert; of equally cheap ones the first in ASCII
    order), and the repaired ``messages``. Null roles and texts count as empty. Other columns
    are not read. A conversation is one result row, so its messages meet in one task.
    """
    schema = StructType([messages.schema["conv_id"], *StructType.fromDDL(_FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for conversation, group in groupby(rows, key=itemgetter(0)):
            _, turns, roles, texts = zip(*group, strict=True)
            made.append((conversation, *_repair(turns, list(zip(roles, texts, strict=True)))))
            if len(made) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), arrow.types)], schema=arrow)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), arrow.types)], schema=arrow)

    whole = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)
