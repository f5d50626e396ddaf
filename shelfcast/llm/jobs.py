"""Jobs over a folder of tables: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.chat import read_loss_text, read_turns, render_chats
from shelfcast.llm.decontamination import find_passages
from shelfcast.llm.language import identify_languages, train_language_model
from shelfcast.llm.licenses import find_licenses, train_license_model
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.neighbours import nearest_neighbours
from shelfcast.llm.ngram_join import similar_documents
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import score_quality, train_quality_model
from shelfcast.llm.sentence_dedup import dedup_sentences


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def encoder_path() -> str:
    """The byte-pair vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    found = find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "removal_spans",
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without lines that repeat a window of three lines seen before."""
    return dedup_lines(_table(spark, source_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without runs of three sentences or passages of over 50 words seen before."""
    return dedup_sentences(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of each document over links of 85% equal four-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"), n=4, percent=85)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of at most 1,024 tokens, packed into training sequences."""
    return pack_documents(_table(spark, source_dir, "documents"), encoder_path())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


#: Fields of a page that tell of its quality beside its text.
PAGE_FIELDS = ["source", "lang", "n_chars"]


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to train on."""
    docs = _table(spark, source_dir, "documents")
    views = train_quality_model(docs, _table(spark, source_dir, "labels"), PAGE_FIELDS)
    return score_quality(docs, views, PAGE_FIELDS, keep=["doc_id"]).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document, by family."""
    docs = _table(spark, source_dir, "documents")
    found = find_licenses(docs, *train_license_model(docs))
    known = F.array_distinct(F.filter(F.transform("notices", lambda n: n["family"]), lambda f: f != "unknown"))
    return found.select("doc_id", F.array_sort(known).alias("families"), F.size("notices").alias("n_notices"), "notices")


def chat_digest(messages: DataFrame) -> DataFrame:
    """Render folded messages and read them back: turn counts, digests and sizes."""
    chats = render_chats(messages).withColumn("turns", read_turns(F.col("formatted")))
    chats = chats.withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
