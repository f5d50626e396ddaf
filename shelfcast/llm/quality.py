"""A quality classifier from two views of a page that teach each other."""

from __future__ import annotations

import zlib
from dataclasses import astuple, dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts
from shelfcast.llm.sampling import bounded_sample

CONTENT_SIZE = 2048
METADATA_SIZE = 256
#: A text of this many characters counts half; shorter ones lean towards being kept.
HALF_SURE = 60
#: Kinds of bytes: 0 small letters, 1 capitals, 2 digits, 3 white space, 4 other marks, 5 beyond ASCII.
_KIND = np.array([5 if b > 127 else 1 if chr(b).isupper() else 0 if chr(b).islower() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else 4 for b in range(256)])


def content_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte pieces: what the text is made of."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(CONTENT_SIZE, np.float32)
    pieces = (raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)) * np.uint32(2654435761)
    count = np.bincount((pieces >> np.uint32(21)).astype(np.int64), minlength=CONTENT_SIZE)
    return np.sqrt(count / count.sum()).astype(np.float32)


def metadata_view(text: str, values: dict[str, object]) -> np.ndarray:
    """The page's fields as hashed categories, and its layout as a few shares of the text.

    Numbers fall into categories by their power of two.
    """
    view = np.zeros(METADATA_SIZE, np.float32)
    for name, value in values.items():
        kind = f"2^{int(abs(value)).bit_length()}" if isinstance(value, (int, float)) and value == value and abs(value) != np.inf else value
        view[8 + zlib.crc32(f"{name}={kind}".encode()) % (METADATA_SIZE - 8)] = 0.5
    raw, words = np.frombuffer(text.encode(), np.uint8), text.split()
    view[:6] = np.bincount(_KIND[raw], minlength=6) / max(1, len(raw))
    view[6] = min(1.0, (text.count("\n") + 1) * 40 / max(1, len(text)))
    view[7] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return view


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class View:
    """Logistic regression on standardised features, with a calibrated output."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (features @ self.weights + self.bias) + self.shift


def fit_view(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> View:
    """Fit by accelerated gradient descent on all rows labelled 1 or 0; both classes weigh alike.

    Features are standardised through the weights, so the matrix is never copied.
    """
    good, bad = labels == 1, labels == 0
    share = np.where(good, 0.5 / max(1, good.sum()), np.where(bad, 0.5 / max(1, bad.sum()), 0)).astype(np.float32)
    mean = share @ features / share.sum()
    spread = np.sqrt(np.maximum(np.einsum("i,ij,ij->j", share, features, features) / share.sum() - mean**2, 0)) + 1e-3
    scale = spread * np.sqrt(features.shape[1])
    w, b, last = np.zeros(len(mean), np.float32), 0.0, np.zeros(len(mean) + 1, np.float32)
    for step in range(steps):
        inner = (w / scale).astype(np.float32)
        error = share * (_sigmoid(features @ inner + (b - mean @ inner)) - good)
        move = -4.0 * np.append((error @ features - mean * error.sum()) / scale + penalty * w, error.sum())
        last = move + step / (step + 3) * last
        w, b = w + last[:-1], b + last[-1]
    return View(w / scale, float(b - mean @ (w / scale)))


def calibrate(view: View, features: np.ndarray, labels: np.ndarray) -> View:
    """Scale and shift the logits so that they match how often held-out pages are good."""
    raw, fitted = view.logits(features), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(fitted[0] * raw + fitted[1])
        x, curve = np.stack([raw, np.ones_like(raw)]), p * (1 - p) + 1e-6
        fitted = fitted - np.linalg.solve((x * curve) @ x.T + 1e-2 * np.eye(2), x @ (p - labels) + 1e-2 * (fitted - [1, 0]))
    return View(view.weights, view.bias, float(max(fitted[0], 1e-3)), float(fitted[1]))


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 4, exchanged: int = 100) -> list[View]:
    """Train one classifier per view; each labels pages it is sure of for the other.

    ``labels`` is 1, 0, or -1 for a page without a label. A quarter of the labelled pages is
    held out for calibration. In every round a view names its ``exchanged`` surest good and
    bad pages among those without a label, in the proportion of the labels, and the other
    view learns from them.
    """
    labelled = np.flatnonzero(labels >= 0)
    held = labelled[3::4] if len(labelled) >= 40 else labelled[:0]
    bad = int(exchanged * (1 - labels[labelled].mean()))
    known = [labels.copy() for _ in views]
    for k in known:
        k[held] = -1
    for turn in range(rounds + 1):
        fitted = [fit_view(v, k) for v, k in zip(views, known, strict=True)]
        if turn == rounds:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            logits = fitted[teacher].logits(views[teacher])
            left = np.flatnonzero((known[pupil] < 0) & (labels < 0))
            order = left[np.argsort(logits[left], kind="stable")]
            low, high = order[:bad], order[len(order) - min(len(order), exchanged - bad) :]
            known[pupil][low[logits[low] < -1]] = 0
            known[pupil][high[logits[high] > 1]] = 1
    check = held if len(set(labels[held])) == 2 else labelled
    return [calibrate(f, v[check], labels[check]) for f, v in zip(fitted, views, strict=True)]


def _views(docs: DataFrame, metadata: list[str], keep: list[str], text_col: str) -> DataFrame:
    def start():
        def step(shard):
            texts = [t or "" for t in shard[text_col].to_pylist()]
            fields = [dict(zip(metadata, row, strict=True)) for row in zip(*(shard[c].to_pylist() for c in metadata), strict=True)] or [{}] * len(texts)
            return [content_view(t).astype(np.float16).tobytes() for t in texts], [metadata_view(t, f).astype(np.float16).tobytes() for t, f in zip(texts, fields, strict=True)]

        return step

    fields = [T.StructField("_content", T.BinaryType()), T.StructField("_metadata", T.BinaryType())]
    return map_texts(docs, start, fields, keep, text_col, reads=metadata)


_VIEW_FIELDS = T.StructType(
    [
        T.StructField("view", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        *(T.StructField(name, T.DoubleType()) for name in ("bias", "slope", "shift")),
    ]
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: list[str],
    per_label: int = 2000,
    unlabelled: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[View]:
    """Fit both views on at most ``per_label`` pages of each label (``quality`` 1 or 0).

    At most ``unlabelled`` further pages take part without a label. With pages of one label
    only, or none, every page counts as good.
    """
    named = labels.where("quality in (0, 1)").groupBy(id_col).agg(F.min("quality").alias("quality"))
    chosen = bounded_sample(named, "quality", per_label, id_col)
    pool = bounded_sample(docs.select(id_col, F.lit(-1).alias("quality")).join(named, id_col, "left_anti"), "quality", unlabelled, id_col)
    picked = F.broadcast(chosen.select(id_col, "quality").union(pool.select(id_col, "quality")).withColumnRenamed("quality", "_quality"))
    sizes = {"_content": CONTENT_SIZE, "_metadata": METADATA_SIZE}

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(id_col)
        quality = frame["_quality"].to_numpy()
        if not {0, 1} <= set(quality):
            return pd.DataFrame(columns=_VIEW_FIELDS.names)
        views = [np.frombuffer(b"".join(frame.pop(c)), np.float16).reshape(-1, n).astype(np.float32) for c, n in sizes.items()]
        return pd.DataFrame([(i, *astuple(v)) for i, v in enumerate(co_train(views, quality))], columns=_VIEW_FIELDS.names)

    # The sample is bounded, so one task fits it; only the weights come back to the driver.
    sample = _views(docs.join(picked, id_col), metadata, [id_col, "_quality"], text_col)
    fitted = sorted(sample.groupBy().applyInPandas(fit, _VIEW_FIELDS).collect())
    if not fitted:
        return [View(np.zeros(n), 5.0) for n in sizes.values()]
    return [View(np.array(weights), *rest) for _, weights, *rest in fitted]


def score_quality(docs: DataFrame, views: list[View], metadata: list[str], keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, both views together) to every document.

    Null and empty texts, which hold nothing to learn from, score 0. An input column named
    ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(views)

    def start():
        content, page = shared.value

        def step(shard):
            rows = zip(shard[text_col].to_pylist(), *(shard[c].to_pylist() for c in metadata), strict=True)
            scores = []
            for text, *values in rows:
                if not (text or "").strip():
                    scores.append(0.0)
                    continue
                both = content.logits(content_view(text)) + page.logits(metadata_view(text, dict(zip(metadata, values, strict=True))))
                sure = len(text) / (len(text) + HALF_SURE)
                scores.append(float(_sigmoid(sure * both / 2 + (1 - sure) * 3)))
            return (scores,)

        return step

    return map_texts(docs, start, [T.StructField("quality_score", T.DoubleType())], docs.columns if keep is None else keep, text_col, reads=metadata)
