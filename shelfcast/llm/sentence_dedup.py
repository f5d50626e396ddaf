"""Substring deduplication over runs of sentences and over passages of many words."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts

#: A word that ends in one of these ends its sentence; so does a line end.
END_MARKS = frozenset(".!?。！？")
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_and_sentences(text: str | None) -> tuple[list[str], np.ndarray]:
    """The words of a text, and where its sentences start and end among them."""
    words: list[str] = []
    ends = [0]
    for line in (text or "").split("\n"):
        words += line.split()
        ends.append(len(words))
    marked = np.flatnonzero(np.fromiter((w[-1] in END_MARKS for w in words), bool, len(words))) + 1
    return words, np.union1d(np.array(ends), marked)


class RunHashes:
    """Two hashes for any run of words of a text, from running sums."""

    def __init__(self, words: list[str]) -> None:
        import xxhash

        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums, self.shifts = [], []
        for base in _BASES:
            powers, inverse = (np.full(len(words) + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
            powers[0] = inverse[0] = 1
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1])]))
            self.shifts.append(np.cumprod(inverse))

    def of(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        sums = self.sums[which]
        return ((sums[ends] - sums[starts]) * self.shifts[which][starts]).view(np.int64)


def sentence_runs(words: list[str], bounds: np.ndarray, run_length: int, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each run of sentences with at least ``min_chars`` characters."""
    starts, ends = bounds[:-run_length], bounds[run_length:]
    size = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    long = size[ends] - size[starts] - run_length >= min_chars
    return starts[long], ends[long]


def anchors(hashes: RunHashes, n_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Half-length runs, chosen by content so that equal passages hold an equal one at the same place.

    Of all half-length runs inside a passage, the one with the smallest hash is an anchor.
    """
    half = (passage_words + 1) // 2
    if n_words < passage_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(n_words - half + 1)
    inside = np.lib.stride_tricks.sliding_window_view(hashes.of(starts, starts + half), passage_words - half + 1)
    starts = np.unique(np.arange(len(inside)) + inside.argmin(axis=1))
    return starts, starts + half


def without_runs(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """The text without some runs of words, and how many of its sentences lost words."""
    words, bounds = words_and_sentences(text)
    places = [m.span() for m in re.finditer(r"\S+", text)]
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    kept, at = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1] + 1
    touched = np.searchsorted(bounds, np.flatnonzero(gone), side="right")
    return "".join([*kept, text[at:]]), len(np.unique(touched))


def dedup_sentences(
    docs: DataFrame, run_length: int = 3, min_chars: int = 40, passage_words: int = 51, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove all text that stood in the corpus before, in long enough stretches.

    These are runs of ``run_length`` whole sentences with at least ``min_chars`` characters,
    and passages of at least ``passage_words`` words, wherever in a sentence they start or
    end. The first occurrence stays, by document id and then by place in the text. White
    space counts only as a border between words.

    Returns all columns, the text without the removed words, and ``n_removed``, the number of
    sentences that lost words. A null text stays null. Rows that repeat both id and text count
    as one document. An input column named ``n_removed`` is replaced.

    Hashing every passage of a corpus would take several times its size. Each text therefore
    first gives a few anchors, of which equal passages share at least one; only the passages
    around anchors that occur twice are hashed and compared, with 96 bits. Of equal texts only
    the first is compared: in the others every stretch that is long enough goes.
    """
    longs, ints = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    key = [F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_version")]

    def find():
        def step(shard):
            hashed, places = [], []
            for text in shard[text_col].to_pylist():
                words, bounds = words_and_sentences(text)
                hashes = RunHashes(words)
                runs, some = sentence_runs(words, bounds, run_length, min_chars), anchors(hashes, len(words), passage_words)
                hashed.append(np.concatenate([hashes.of(*runs), hashes.of(*some)]))
                places.append(np.concatenate([~runs[0], some[0]]))
            return hashed, places

        return step

    def compare():
        def step(shard):
            made = [], [], [], []
            for text, found in zip(shard[text_col].to_pylist(), shard["_found"].to_pylist(), strict=True):
                words, bounds = words_and_sentences(text)
                hashes, found = RunHashes(words), np.array(found, np.int64)
                first = ~found[found < 0]
                last = bounds[np.searchsorted(bounds, first) + run_length]
                back = np.arange(passage_words - (passage_words + 1) // 2 + 1)
                around = np.unique(found[found >= 0][:, None] - back)
                around = around[(around >= 0) & (around + passage_words <= len(words))]
                starts, ends = np.concatenate([first, around]), np.concatenate([last, around + passage_words])
                for column, values in zip(made, (ends - starts, starts, hashes.of(starts, ends), hashes.of(starts, ends, 1) >> 32), strict=True):
                    column.append(values)
            return made

        return step

    def cut():
        def left(text, starts, ends, copied):
            if copied:
                words, bounds = words_and_sentences(text)
                starts, ends = ([0], [len(words)]) if len(words) >= passage_words else sentence_runs(words, bounds, run_length, min_chars)
            return without_runs(text, np.array(starts), np.array(ends)) if starts is not None and len(starts) else (text, 0)

        def step(shard):
            rows = zip(*(shard[c].to_pylist() for c in (text_col, "_starts", "_ends", "_copied")), strict=True)
            return tuple(zip(*(left(*row) for row in rows), strict=True))

        return step

    # Whole rows on both occasions, so that Spark moves the texts once and uses them twice.
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("_row"))

    def with_text(found: DataFrame) -> DataFrame:
        same = F.col(f"_row.{id_col}").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.col(f"_row.{text_col}")) == F.col("_version"))
        return rows.join(found, same, "left")

    # A sentence run is told from an anchor by its inverted, negative place.
    marks = map_texts(docs.select(*key, text_col), find, [T.StructField("_hash", longs), T.StructField("_at", ints)], ["_doc", "_version"], text_col)
    marks = marks.select("_doc", "_version", F.explode(F.arrays_zip("_hash", "_at")).alias("_mark")).select("_doc", "_version", "_mark.*")
    # Equal texts have the same marks at the same places; that alone is no reason to compare them.
    alike = Window.partitionBy("_hash")
    differs = [F.min(c).over(alike) != F.max(c).over(alike) for c in ("_version", "_at")]
    twice = marks.withColumn("_twice", differs[0] | differs[1]).where("_twice").select("_doc", "_version", "_at")

    texts = docs.where(F.col(text_col).isNotNull()).select(*key, F.xxhash64(F.lit(1), text_col).alias("_check"))
    firsts = texts.groupBy("_version", "_check").agg(F.min(F.struct("_doc")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    copies = texts.join(firsts, ["_version", "_check"]).where(~F.struct("_doc").eqNullSafe(F.col("_first"))).select("_doc", "_version").distinct()

    # A copy's row without a place marks the document as copied.
    found = twice.unionByName(copies.withColumn("_at", F.lit(None).cast("int"))).groupBy("_doc", "_version")
    found = found.agg(F.collect_set("_at").alias("_found"), F.bool_or(F.col("_at").isNull()).alias("_copied")).where("not _copied").drop("_copied")

    # What neighbouring rows have in common stands together, so that it takes no room in a shuffle.
    fields = [T.StructField("length", ints), T.StructField("start", ints), T.StructField("h1", longs), T.StructField("h2", ints)]
    texts = with_text(found).where("_found is not null").select("_row.*", "_doc", "_version", "_found")
    runs = map_texts(texts, compare, fields, ["_doc", "_version"], text_col, reads=["_found", *docs.columns])
    runs = runs.select("_doc", "_version", F.explode(F.arrays_zip("length", "start", "h1", "h2")).alias("_run")).select("_doc", "_version", "_run.*")
    place = F.struct("_doc", "_version", "start")
    first = F.first(place).over(Window.partitionBy("h1", "h2").orderBy("_doc", "_version", "start"))
    later = runs.withColumn("_first", first).where(~place.eqNullSafe(F.col("_first")))
    spans = later.groupBy("_doc", "_version").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("_spans"))
    spans = spans.select("_doc", "_version", F.col("_spans.start").alias("_starts"), F.col("_spans.end").alias("_ends"), F.lit(False).alias("_copied"))
    spans = spans.unionByName(copies.withColumn("_copied", F.lit(True)), allowMissingColumns=True)

    fields = [T.StructField(text_col, T.StringType()), T.StructField("n_removed", T.LongType())]
    return map_texts(with_text(spans).select("_row.*", "_starts", "_ends", "_copied"), cut, fields, docs.columns, text_col, reads=["_starts", "_ends", "_copied"])
