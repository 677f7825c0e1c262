"""Language identification from averaged embeddings of hashed subwords.

A text's letters, in lower case, are taken as runs of two to four characters that may
begin or end at a word's edge. Each run is hashed to one of ``BUCKETS`` embeddings; their
mean goes through a linear softmax. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled rows. A fifth of the sample is held back to
calibrate the probabilities (temperature) and the one below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.words import mix, slices

BUCKETS = 1 << 14
SIZES = (2, 3, 4)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each bucket for each language: its embedding times the softmax layer
    bias: np.ndarray
    temperature: float
    least: float  # probability below which a prediction is rejected


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its value if it is a letter, else 0."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool), codes, 0).astype(np.uint32)


def subwords(text: str) -> np.ndarray | None:
    """How often each bucket occurs, as a share of all subwords; None without letters."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    inside = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]  # one gap between words
    counts = np.zeros(BUCKETS)
    for n in SIZES:
        if len(inside) < n:
            continue
        runs = np.zeros(len(inside) - n + 1, np.uint64)
        gap = np.zeros(len(runs), bool)
        for i in range(n):
            part = inside[i:i + len(runs)]
            runs = runs * np.uint64(0x110000) + part
            if 0 < i < n - 1:
                gap |= part == 0
        counts += np.bincount((mix(runs[~gap]) >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    return counts / max(counts.sum(), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sample(labelled: DataFrame, per_language: int, seed: int = 0) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the id."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    share = rows.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    return rows.join(F.broadcast(share), "lang").where(
        F.abs(F.xxhash64("id", F.lit(seed)) % 1_000_000) < F.col("share") * 1_000_000).select("id", "lang", "text")


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, lang, x) for i, lang, text in zip(*(batch.column(c).to_pylist() for c in ("id", "lang", "text")))
                if (x := subwords(text)) is not None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
             pa.array([np.flatnonzero(r[2]).astype(np.int32) for r in rows], pa.list_(pa.int32())),
             pa.array([r[2][r[2] > 0].astype(np.float32) for r in rows], pa.list_(pa.float32()))],
            ["id", "lang", "at", "share"])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 400, size: int = 16, epochs: int = 12, lost: float = 0.002) -> LanguageModel:
    """Fit the model on about ``per_language`` rows of each language that has any.

    A row reaches the driver as the shares of its subwords, ``BUCKETS`` numbers at most however
    long its text is. ``lost`` is the share of right predictions that calibration may reject.
    If no row has both a language and a letter, the model knows no language: it tells none and
    rejects only texts without letters.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = sample(rows, per_language).mapInArrow(
        _sparse, "id string, lang string, at array<int>, share array<float>").toArrow().to_pandas().sort_values(["lang", "id"])
    if found.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    languages = sorted(found["lang"].unique())
    target = np.searchsorted(languages, found["lang"])
    made = np.random.default_rng(0)
    order = made.permutation(len(found))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    at, share = found["at"].to_numpy(), found["share"].to_numpy()
    embeddings = made.normal(0, 0.1, (BUCKETS, size))
    layer, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for i in made.permutation(used):
            mean = share[i] @ embeddings[at[i]]
            wrong = _softmax(mean @ layer + bias)
            wrong[target[i]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= 0.1 * rate * wrong
            # The shares of a text are small: its own embeddings take a step of a fixed length.
            embeddings[at[i]] -= rate * np.outer(share[i] / (share[i] @ share[i]) ** 0.5, back)
    weights = embeddings @ layer
    if not len(held):
        return LanguageModel(languages, weights, bias, 1.0, 0.0)
    scores = np.array([share[i] @ weights[at[i]] + bias for i in held])
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
            for t in np.geomspace(0.25, 16, 25)}
    temperature = float(min(loss, key=loss.get))
    sure = _softmax(scores / temperature)
    right = sure.argmax(1) == target[held]
    # A text that one language has for the greater part is never rejected.
    least = min(0.5, float(np.quantile(sure.max(1)[right], lost))) if right.any() else 0.0
    return LanguageModel(languages, weights, bias, temperature, least)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (its probability) and accepted (score high enough).

    A text that is null or has no letter is ``und`` with score 0 and not accepted. A model that
    knows no language gives ``und`` and score 0 to all, and accepts those with letters. Columns
    of ``docs`` with these names are replaced.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            for text in part.column(0):
                x = subwords(text.as_py() or "")
                sure = None if x is None or not model.languages else _softmax((x @ model.weights + model.bias) / model.temperature)
                names.append("und" if sure is None else model.languages[int(sure.argmax())])
                scores.append(0.0 if sure is None else float(sure.max()))
                accepted.append(x is not None and scores[-1] >= model.least)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                          ["lang_pred", "score", "accepted"])

    return docs.withColumn("_language", language(text_col)).withColumns(
        {name: F.col(f"_language.{name}") for name in ("lang_pred", "score", "accepted")}).drop("_language")
