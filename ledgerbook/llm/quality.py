"""Quality scores from a sparse ensemble of rules over text statistics.

The statistics are Spark expressions over the whole text. Trees are grown on a bounded sample
of labelled rows; the path to each of their nodes is a rule, a conjunction of conditions on
statistics. A logistic regression with an L1 penalty weighs the rules and drops most of them.
What remains is compiled into one Spark column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.sampling import bounded_sample
from ledgerbook.llm.trees import forest, paths

#: Characters of each kind, as patterns of everything else.
_KINDS = {"upper": r"[^\p{Lu}]+", "letters": r"[^\p{L}]+", "digits": r"[^\p{N}]+", "symbols": r"[^#*$%&|<>{}=_~^+\\]+",
          "marks": r"[^!?]+", "stops": r"[^.,;:]+"}
STATISTICS = ["n_words", "word_length", "distinct_share", "line_words", *(f"{k}_share" for k in _KINDS)]


class Rules(NamedTuple):
    conditions: list[str]  # SQL over the statistics
    weights: list[float]
    bias: float


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column for each of STATISTICS; null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_words", F.filter(F.split(text, r"\s+"), lambda w: w != "")) \
        .withColumns({f"_{k}": F.length(F.regexp_replace(text, p, "")) for k, p in _KINDS.items()}) \
        .withColumns({"_chars": F.greatest(F.length(text), F.lit(1)), "n_words": F.size("_words").cast("double"),
                      "_lines": F.length(F.regexp_replace(text, r"[^\n]+", "")) + 1})
    return rows.withColumns(
        {"word_length": F.expr("_chars / greatest(n_words, 1)"),
         "distinct_share": F.expr("size(array_distinct(_words)) / greatest(n_words, 1)"),
         "line_words": F.expr("n_words / _lines"), **{f"{k}_share": F.expr(f"_{k} / _chars") for k in _KINDS}}
    ).drop("_words", "_chars", "_lines", *(f"_{k}" for k in _KINDS))


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with an L1 penalty, by accelerated proximal steps."""
    x = np.column_stack([x, np.ones(len(x))])
    size = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    cut = np.append(np.full(x.shape[1] - 1, penalty * size), 0)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        moved = ahead - size * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - cut, 0)
        w, ahead = moved, moved + step / (step + 3) * (moved - w)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, id_col: str = "doc_id", label_col: str = "quality", most_rows: int = 20_000,
        trees: int = 30, depth: int = 3, penalty: float = 0.001) -> Rules:
    """Fit the rules on about ``most_rows`` rows that have STATISTICS and a label of 0 or 1.

    Without rows of both labels nothing tells them apart: there are no rules, and every score is
    the smoothed share of label 1 (0.5 without labelled rows).
    """
    rows = bounded_sample(labelled.where(F.col(label_col).isin(0, 1)), id_col, most_rows) \
        .select(label_col, *STATISTICS).toArrow().to_pandas()
    y = rows.pop(label_col).to_numpy(dtype=float)
    if len(set(y)) < 2:
        return Rules([], [], float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    x = rows.to_numpy(dtype=float)
    order = np.lexsort((y, *x.T))  # rows arrive in any order
    x, y = x[order], y[order]
    found = dict.fromkeys(p for tree in forest(x, y, trees, depth, features=4) for p in paths(tree))
    held = {rule: np.logical_and.reduce([(x[:, f] > t) == above for f, above, t in rule]) for rule in found}
    rules = list({values.tobytes(): rule for rule, values in held.items()}.values())
    weights, bias = _lasso(np.column_stack([held[r] for r in rules]).astype(float), y, penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return Rules([" AND ".join(f"{STATISTICS[f]} {'>' if above else '<='} {t!r}D" for f, above, t in rules[i]) for i in kept],
                 [float(weights[i]) for i in kept], bias)


def score(rows: DataFrame, rules: Rules) -> DataFrame:
    """``rows``, which have STATISTICS, with score (0 to 1) and predicted (1 if it is 0.5 or more)."""
    total = " + ".join([f"{rules.bias!r}D", *(f"IF({c}, {w!r}D, 0D)" for c, w in zip(rules.conditions, rules.weights))])
    return rows.withColumn("score", F.expr(f"1 / (1 + exp(-({total})))")) \
        .withColumn("predicted", F.expr("IF(score >= 0.5, 1, 0)"))
