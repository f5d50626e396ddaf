"""Remove runs of consecutive pieces (lines, sentences) that stood in the corpus before."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _runs(parts: Column, length: int) -> Column:
    """One struct per run of ``length`` neighbouring parts: its hash, its size and its place."""

    def run(i: Column) -> Column:
        members = [parts[i + k] for k in range(length)]
        texts = [m["text"] for m in members]
        return F.struct(
            F.xxhash64(*texts).alias("h1"),
            F.xxhash64(F.lit(length), *texts).alias("h2"),
            sum((F.length(t) for t in texts), F.lit(0)).alias("chars"),
            reduce(or_, (t.rlike(r"[\p{L}\p{N}]") for t in texts)).alias("wordy"),
            members[0]["at"].alias("start"),
            members[-1]["at"].alias("end"),
        )

    return F.when(F.size(parts) >= length, F.transform(F.sequence(F.lit(0), F.size(parts) - length), run))


def remove_repeated_runs(
    docs: DataFrame, pieces: Column, run_length: int, min_chars: int, joiner: str, id_col: str, text_col: str
) -> DataFrame:
    """Keep the first occurrence of every run of ``run_length`` pieces, remove the later ones.

    ``pieces`` cuts the text into an array whose parts, put together with ``joiner``, are the
    text again. Blank pieces are passed over when runs are formed. A run of fewer than
    ``min_chars`` characters, or without any letter or digit, may repeat. "First" is by document id, then by place in the text.

    Runs meet through a 128-bit hash. The first place of each run is a map-side combined
    minimum, so a run that a third of all documents share does not gather in one task; the
    texts themselves move once, to meet the positions to remove.
    """
    key = [F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_version")]
    numbered = F.transform(pieces, lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("text")))
    runs = (
        docs.select(*key, F.filter(numbered, lambda x: x["text"] != "").alias("_parts"))
        .select("_doc", "_version", F.explode(_runs(F.col("_parts"), run_length)).alias("_run"))
        .select("_doc", "_version", "_run.*")
        .where((F.col("chars") >= min_chars) & F.col("wordy"))
    )
    place = F.struct("_doc", "_version", "start")
    first = runs.groupBy("h1", "h2").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = runs.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("_first")))
    positions = F.transform("_spans", lambda r: F.sequence(r["start"], r["end"]))
    covered = (
        later.groupBy("_doc", "_version")
        .agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
        .select("_doc", "_version", F.array_distinct(F.flatten(positions)).alias("_covered"))
    )

    same = F.xxhash64(F.col(f"_row.{text_col}")) == F.col("_version")
    marked = (
        docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("_row"))
        .join(covered, F.col(f"_row.{id_col}").eqNullSafe(F.col("_doc")) & same, "left")
        .select("_row.*", "_covered")
        .withColumn("_pieces", F.when(F.col("_covered").isNotNull(), pieces))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "_covered")
    text = F.array_join(F.transform(left, lambda i: F.col("_pieces")[i]), joiner)
    return marked.select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_removed")),
        F.when(F.col("_covered").isNull(), F.col(text_col)).otherwise(text).alias(text_col),
        F.coalesce(F.size("_covered"), F.lit(0)).cast("long").alias("n_removed"),
    )
