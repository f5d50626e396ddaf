"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts
from shelfcast.session import checkpointed

#: How a text is split before byte pairs are merged: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs at a time.
GROUP_SIZE = 50_000
#: Up to how many parts of the capacity the lower bound rounds lengths to.
MOST_PARTS = 64

_PIECES = T.ArrayType(
    T.StructType(
        [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
)


def load_encoder(path: str):
    """A byte-pair encoder from a file of ``base64(token) rank`` lines.

    The JSON file of the same name beside it lists the added tokens, such as the end-of-text mark.
    """
    import tiktoken

    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = {t["content"]: t["id"] for t in json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]}
    return tiktoken.Encoding(Path(path).stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder, text: str | None, end_id: int) -> np.ndarray:
    """All token ids of a text and the end id; a null text counts as empty."""
    return np.array([*encoder.encode(text or "", allowed_special="all"), end_id], "<u4")


def token_pieces(
    docs: DataFrame, encoder_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, with a checksum of its token ids.

    Only longer documents are cut: all pieces are full but the first one.
    """

    def start():
        encoder = load_encoder(encoder_path)

        def pieces(text):
            ids = token_ids(encoder, text, end_id)
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            return [
                {"piece": i, "start": max(0, e - capacity), "length": e - max(0, e - capacity), "ids_crc32": zlib.crc32(ids[max(0, e - capacity) : e])}
                for i, e in enumerate(ends)
            ]

        return lambda shard: ([pieces(t.as_py()) for t in shard[text_col]],)

    cut = map_texts(docs, start, [T.StructField("_pieces", _PIECES)], [id_col], text_col)
    return cut.select(id_col, F.explode("_pieces").alias("_piece")).select(id_col, "_piece.*")


def least_shares(count: np.ndarray, capacity: int) -> np.ndarray:
    """The share of a sequence that each length takes at least, by a dual-feasible function.

    ``count`` tells how often each length from 0 to ``capacity`` occurs. For each t up to half
    the capacity, lengths above ``capacity - t`` count as a whole sequence and lengths below t
    as nothing. The lengths between count as they are, or rounded to k-ths of the capacity: of
    lengths above a (k+1)-th, no more than k fit. The shares in one sequence never exceed 1 for
    any of these functions; the one with the largest sum over ``count`` is returned.
    """
    above = np.concatenate([np.cumsum(count[::-1])[::-1], [0]])
    size = np.arange(capacity + 1)
    t = np.arange(capacity // 2 + 1)
    most, shares = -1.0, np.zeros(capacity + 1)
    for k in range(MOST_PARTS + 1):
        whole = capacity * max(k, 1)
        rounded = np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity) if k else size
        tokens = np.concatenate([[0], np.cumsum(count * rounded)])
        totals = above[capacity - t + 1] * whole + tokens[capacity - t + 1] - tokens[t]
        if totals.max() / whole > most:
            most, least = totals.max() / whole, totals.argmax()
            shares = np.where(size > capacity - least, whole, np.where(size < least, 0, rounded)) / whole
    return shares


def _whole(shares: float) -> int:
    """Shares rounded up to whole sequences; sums of fractions may be off by a little."""
    return int(np.ceil(shares - 1e-6))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences these lengths need: no packing can beat it."""
    count = np.bincount(lengths, minlength=capacity + 1)
    return _whole(count @ least_shares(count, capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths, longest first, where they leave the least room: sequence and offset of each."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return sequence, offset


def _loose(lengths: np.ndarray, sequence: np.ndarray, capacity: int, most: int) -> np.ndarray:
    """Which pieces a group hands on: those of its emptiest sequences, ``most`` pieces or one sequence, none of them full."""
    filled = np.bincount(sequence, weights=lengths)
    emptiest = np.argsort(filled, kind="stable")
    loose = np.zeros(len(filled), bool)
    loose[emptiest[np.cumsum(np.bincount(sequence)[emptiest]) <= most]] = True
    loose[emptiest[0]] = True
    return (loose & (filled < capacity))[sequence]


def _group_packer(step: int, capacity: int, shares: np.ndarray, exchange: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack one group, from the second round on only if that saves a sequence, and check it against its part of the bound."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        lengths, group = frame["length"].to_numpy(np.int64), int(frame["_group"].iloc[0])
        held, saved = frame["sequence_id"].factorize()[0], 0
        sequence, offset = best_fit_decreasing(lengths, capacity)
        if step == 0 or sequence.max() < held.max():
            saved = 0 if step == 0 else int(held.max() - sequence.max())
            frame = frame.assign(sequence_id=(step << 50) + (group << 20) + sequence, offset=offset)
            held = sequence
        gap = held.max() + 1 > _whole(shares[lengths].sum())
        most = len(frame) // (1 if exchange else 2) if gap else 0
        first = np.arange(len(frame)) == 0
        return frame.assign(_open=_loose(lengths, held, capacity, most), _saved=first * saved)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_size: int = GROUP_SIZE) -> DataFrame:
    """Assign every piece a ``sequence_id`` and an ``offset`` in it.

    Pieces are dealt into groups of about ``group_size`` that are packed apart by best-fit
    decreasing. The lower bound on the whole table's sequences is a sum over its pieces, so each
    group has its part of it. A group that takes no more sequences is certified: its packing
    stays, but for the emptiest sequence, since the parts of many groups round up many times. A group with a gap hands on every sequence that has room left. What is handed
    on is dealt into new groups of the same size and packed again, where that takes fewer
    sequences. Gaps are exchanged as long as a round saves a sequence for every ten groups;
    after that each hands on at most half of its pieces, until one group is left.
    """
    # Written first: the deal goes by position, so that repeated rows spread like all others.
    state = checkpointed(pieces.drop("sequence_id", "offset"))
    columns = [*state.columns, "sequence_id", "offset"]
    count = np.zeros(capacity + 1, np.int64)
    for length, n in state.groupBy("length").count().collect():
        count[length] = n
    shares, groups = least_shares(count, capacity), max(1, -(-int(count.sum()) // group_size))
    state = state.select(
        "*",
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(None).cast("long").alias("offset"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("_group"),
        F.lit(True).alias("_open"),
        F.lit(0).cast("long").alias("_saved"),
    )
    settled, step, exchange = [], 0, True
    while True:
        packed = checkpointed(state.groupBy("_group").applyInPandas(_group_packer(step, capacity, shares, exchange), state.schema))
        left, saved = packed.agg(F.count_if("_open"), F.coalesce(F.sum("_saved"), F.lit(0))).first()
        exchange = exchange and (step == 0 or 10 * saved >= groups)
        if not left or groups == 1:
            settled.append(packed)
            break
        settled.append(packed.where("not _open"))
        groups = -(-left // group_size) if exchange else min(-(-left // group_size), -(-groups // 2))
        state, step = packed.where("_open").withColumn("_group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups))), step + 1
    return reduce(DataFrame.union, settled).select(*columns)


def pack_documents(
    docs: DataFrame, encoder_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document id, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty
    texts are a single end token. Repeated rows are packed each time they occur; other
    columns are not read.
    """
    return pack_pieces(token_pieces(docs, encoder_path, capacity, end_id, id_col, text_col), capacity)


def packed_sequences(
    docs: DataFrame, packed: DataFrame, encoder_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every packed sequence, in order: ``sequence_id`` and ``ids``."""
    plan = packed.groupBy(id_col).agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("_plan"))
    piece = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def start():
        encoder = load_encoder(encoder_path)

        def step(shard):
            made = []
            for text, plan in zip(shard[text_col].to_pylist(), shard["_plan"].to_pylist(), strict=True):
                ids = token_ids(encoder, text, end_id)
                made.append([{"sequence_id": p["sequence_id"], "offset": p["offset"], "ids": ids[p["start"] : p["start"] + p["length"]].tolist()} for p in plan])
            return (made,)

        return step

    texts = docs.select(id_col, text_col).join(plan, id_col)
    pieces = map_texts(texts, start, [T.StructField("_made", T.ArrayType(piece))], [], text_col, reads=["_plan"])
    return (
        pieces.select(F.inline("_made"))
        .groupBy("sequence_id")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids"))
    )
