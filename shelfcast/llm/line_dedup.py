"""Line deduplication over overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.repeated_runs import remove_repeated_runs


def dedup_lines(
    docs: DataFrame, window: int = 3, min_chars: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line inside a window of ``window`` lines that occurred before.

    Returns all columns, the text without the removed lines, and ``n_removed``. Leading and
    trailing spaces do not count when lines are compared, and blank lines are passed over.
    Windows without any letter or digit, such as closing brackets, may repeat. A null text stays null; a text with fewer than ``window`` filled lines stays as it is. Rows
    that repeat both id and text count as one document and keep the same lines. An input
    column named ``n_removed`` is replaced.
    """
    return remove_repeated_runs(docs, F.split(text_col, "\n"), window, min_chars, "\n", id_col, text_col)
