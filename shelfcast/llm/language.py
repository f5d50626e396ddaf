"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts
from shelfcast.llm.sampling import bounded_sample

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
UNKNOWN = "und"


def subwords(text: str, buckets: int) -> np.ndarray:
    """Hash buckets of all three- and four-byte pieces of a text, words marked by spaces."""
    raw = np.frombuffer(b" " + b" ".join(text.encode().translate(_LOWER).split()) + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.zeros(0, np.int64)
    three = raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)
    four = three[:-1] | raw[3:] << np.uint32(24)
    hashed = np.concatenate([three * np.uint32(2654435761), (four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)])
    return ((hashed ^ hashed >> np.uint32(15)) % np.uint32(buckets)).astype(np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """One row of language scores per subword bucket: embeddings times softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        found = subwords(text, len(self.scores))
        return self.bias + (self.scores[found].mean(axis=0) if len(found) else 0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def fit_language_model(
    texts: list[str], labels: list[str], buckets: int = 1 << 15, width: int = 16, epochs: int = 5, rate: float = 0.5, precision: float = 0.99, seed: int = 7
) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent; calibrate on a fifth.

    Each text is an example twice: whole, and as one of its lines, so that short texts are
    known too. The temperature makes probabilities match held-out accuracy; predictions
    below ``reject_below`` fall short of the wanted ``precision`` there.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = {name: i for i, name in enumerate(languages)}
    examples = []
    for text, label in zip(texts, labels, strict=True):
        lines = text.splitlines() or [""]
        for part in (text, lines[rng.integers(len(lines))]):
            buckets_hit, counts = np.unique(subwords(part, buckets), return_counts=True)
            if len(buckets_hit):
                examples.append((buckets_hit, (counts / counts.sum())[:, None], target[label]))
    held, train = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    embedding = rng.normal(0, 0.1, (buckets, width))
    weights, bias = rng.normal(0, 0.1, (width, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            hit, share, label = train[i]
            x = (share * embedding[hit]).sum(axis=0)
            error = _softmax(x @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= step * np.outer(x, error)
            bias -= step * 0.1 * error
            embedding[hit] -= step * len(hit) ** 0.5 * share * back
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32), bias.astype(np.float32))
    if held:
        logits = np.array([(share * model.scores[hit]).sum(axis=0) + bias for hit, share, _ in held])
        truth = np.array([label for _, _, label in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.2, 5, 33), key=loss))
        p = _softmax(logits / model.temperature)
        order = np.argsort(-p.max(axis=1))
        right = np.cumsum((p.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= precision)
        model.reject_below = float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def train_language_model(docs: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on at most ``per_language`` labelled documents of each language.

    Without any labelled document, the model calls every text ``und``.
    """
    rows = bounded_sample(docs.where(F.col(text_col) != "").select(id_col, text_col, lang_col), lang_col, per_language, id_col)
    frame = rows.orderBy(id_col).toPandas()
    return fit_language_model(frame[text_col].tolist(), frame[lang_col].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident`` to every document.

    The prediction reads the text alone, and all of it. A text that is null or has no letter
    is ``und`` with score 0. ``confident`` is false where the calibrated score falls below
    the model's rejection threshold. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(shard):
            found = [model.predict(t.as_py()) for t in shard[text_col]]
            return [x for x, _ in found], [p for _, p in found], [p > 0 and p >= model.reject_below for _, p in found]

        return step

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("confident", T.BooleanType())]
    return map_texts(docs, start, fields, docs.columns if keep is None else keep, text_col)
