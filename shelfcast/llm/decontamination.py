"""Find and cut benchmark passages out of training documents with an FM-index per shard."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts
from shelfcast.llm.fm_index import FMIndex

#: A word is a run of ASCII digits, letters and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IS_WORD = [chr(b).isalnum() or b > 127 for b in range(256)]
_TO_WORDS = bytes(ord(chr(b).lower()) if b < 128 and ok else b if ok else 32 for b, ok in enumerate(_IS_WORD))
#: Benchmark text that one pass holds in memory; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20

_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("removal_spans", T.ArrayType(_SPAN)),
]


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; None has none."""
    return text.encode().translate(_TO_WORDS).split() if text else []


@dataclass
class Phrases:
    """The phrases of some benchmark items, as word ids grouped by length."""

    window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    items: dict[tuple[int, ...], set[str]] = field(default_factory=lambda: defaultdict(set))

    def add(self, item_id: str, text: str | None) -> None:
        ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text))
        for i in range(max(1, len(ids) - self.window + 1) if ids else 0):
            self.items[ids[i : i + self.window]].add(item_id)

    def by_length(self) -> list[tuple[np.ndarray, list[set[str]]]]:
        lengths = defaultdict(list)
        for phrase in self.items:
            lengths[len(phrase)].append(phrase)
        return [(np.array(p, np.int64), [self.items[x] for x in p]) for _, p in sorted(lengths.items())]


def _long_runs(ids: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of all runs of known words that can hold a phrase, each with the break after it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    marks = np.zeros(len(ids) + 1, np.int8)
    marks[starts[long]] += 1
    marks[ends[long] + 1] -= 1
    return np.flatnonzero(np.cumsum(marks[:-1]))


def _removal_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans from the first to the last word of each covered run."""
    at = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _scan(phrases: Phrases, text_col: str, earlier: bool):
    """A step that indexes a shard of texts and looks up every phrase in it."""
    vocabulary, groups = phrases.vocabulary, phrases.by_length()

    def step(shard):
        texts = shard[text_col].to_pylist()
        ids = [np.fromiter(map(vocabulary.get, w, repeat(0)), np.int32, len(w)) for w in map(words, texts)]
        n_words = np.array([len(x) for x in ids], np.int64)
        starts = np.concatenate([[0], np.cumsum(n_words + 1)])
        joined = np.zeros(starts[-1], np.int32)
        for start, x in zip(starts, ids, strict=False):
            joined[start : start + len(x)] = x
        cover, items = np.zeros(len(joined) + 1, np.int32), [set() for _ in texts]
        at = _long_runs(joined, min((p.shape[1] for p, _ in groups), default=1)) if groups else []
        if len(at):
            index = FMIndex(joined[at])
            for block, names in groups:
                low, high = index.search(block)
                count = high - low
                which = np.repeat(np.arange(len(block)), count)
                rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
                place = at[index.locate(rows)]
                np.add.at(cover, place, 1)
                np.add.at(cover, place + block.shape[1], -1)
                owner = np.searchsorted(starts, place, side="right") - 1
                for code in np.unique(owner * len(block) + which).tolist():
                    items[code // len(block)] |= names[code % len(block)]
        covered = np.cumsum(cover[:-1]) > 0
        if earlier:
            for i, (spans, known) in enumerate(zip(shard["removal_spans"].to_pylist(), shard["item_ids"].to_pylist(), strict=True)):
                items[i].update(known)
                if spans:
                    ends = [m.end() for m in WORD.finditer(texts[i])]
                    for s in spans:
                        covered[starts[i] + np.searchsorted(ends, s["start"], "right") : starts[i] + np.searchsorted(ends, s["end"]) + 1] = True
        hit = [covered[s : s + n] for s, n in zip(starts, n_words, strict=False)]
        spans = [_removal_spans(t, h) if h.any() else [] for t, h in zip(texts, hit, strict=True)]
        return n_words, [int(h.sum()) for h in hit], [sorted(x) for x in items], spans

    return step


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    window: int = 10,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a benchmark passage.

    Every ``window`` consecutive words of a benchmark item are a phrase; an item with fewer
    words is one phrase. Each shard of documents is turned into an FM-index of word ids; runs
    of words that no benchmark item uses cannot hold a phrase and are left out of it. Phrases
    are found by backward search and located through sampled suffix positions, and
    overlapping finds merge into removal spans.

    Returns the ``keep`` columns (all by default) and ``n_words``, ``n_hit`` (words inside any
    find), ``item_ids`` (sorted strings) and ``removal_spans`` (character spans). A null or
    empty text has no words; items without id or words take no part; repeated rows are
    judged alike; an input column named like a result column is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    keep = docs.columns if keep is None else keep
    found = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = Phrases(window)
        for row in part.toLocalIterator():
            phrases.add(row["item_id"], row["text"])
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        carried = [*keep, text_col] if block < blocks - 1 else keep
        earlier = ("removal_spans", "item_ids") if block else ()
        found = map_texts(found, lambda b=shared, e=earlier: _scan(b.value, text_col, bool(e)), _FOUND, carried, text_col, reads=earlier)
    return found


def cut_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop the removal spans from the texts; what stands between two spans stays."""
    kept = F.expr(f"""
        transform(
          sequence(0, size(removal_spans)),
          i -> substring({text_col},
            if(i = 0, 1, removal_spans[greatest(i - 1, 0)].end + 1),
            if(i = size(removal_spans), char_length({text_col}), removal_spans[i].start)
              - if(i = 0, 0, removal_spans[greatest(i - 1, 0)].end)))""")
    return found.withColumn(text_col, F.when(F.size("removal_spans") > 0, F.array_join(kept, "")).otherwise(F.col(text_col)))
