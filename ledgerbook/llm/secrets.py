"""Find credentials in texts, with a random forest that removes false positives.

Candidates are the whole values assigned to a credential's name, whatever their length and
characters, and elsewhere runs of twelve or more characters that keys are written in, with a digit.
Formats label some of them: provider keys and long mixed values assigned to a credential's name
are secrets; addresses, links, dates, plain numbers and calls in program code are not. The forest learns from
these findings what tells them apart, by length, character transitions, the part that known
words cover, the path it stands in and the words beside it, and judges every candidate; only the
formats of providers are secrets whatever it says. Assigned values have a forest of their own. So that it can judge short ones too, it also learns the
beginnings of assigned credentials, with and without digits, and ordinary words in their place.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.sampling import bounded_sample
from ledgerbook.llm.staging import stage
from ledgerbook.llm.trees import Node, forest, predict

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.@:-]{12,}={0,2}")
_NAME = re.compile(r"(?i)(?:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|credentials?|bearer)[\"']?\s*[=:]?\s*[\"']?$")
_ASSIGNED = re.compile(r"(?i)(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?$")
_CREDENTIAL = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)[\"']?\s*"
_BEFORE_SIGN = re.compile(_CREDENTIAL + "$")
_SIGN = re.compile("[=:]")
_AFTER_SIGN = re.compile(r"""\s*(?:"([^"\r\n]+)"|'([^'\r\n]+)'|["']?([^\s"']+))""")
_IS_VALUE = re.compile(_CREDENTIAL + "[=:]\\s*[\"']?$")
_PROVIDER = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|"
                       r"AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{20,}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+")
_HARMLESS = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+\.?|(?:https?:)?//.*|www\..*|[\d.:/+-]+|\d{4}-\d\d-\d\dT[\d:.+Z-]+")
#: A call or subscript in program code, such as get_token_v2(), and a name of several words.
_CODE = re.compile(r"[A-Za-z_$][\w$]*(?:(?:\.|->|::)[A-Za-z_$][\w$]*)*[(\[].*", re.S)
_NAME_OF_WORDS = re.compile(r"_*[A-Za-z]+\d{0,3}(?:[_.-]+[A-Za-z]+\d{0,3})+")
_DIGIT = re.compile(r"\d")
_CONTEXT = 40
_WORD = re.compile(r"[^\W\d_]{2,}")
FEATURES = ["length", "transition", "kind_changes", "known_words", "path", "named", "neighbours", "digits", "upper"]


class SecretModel(NamedTuple):
    trees: list[Node]
    value_trees: list[Node]  # for values assigned to a credential's name
    transitions: dict[str, float]  # log probability of a pair of letters in ordinary words
    words: frozenset[str]


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value assigned to a credential's name."""
    at = 0
    while sign := _SIGN.search(text, at):  # signs are rare, so names are looked for only before them
        at = sign.end()
        if _BEFORE_SIGN.search(text[max(0, at - 1 - _CONTEXT):at - 1]) and (value := _AFTER_SIGN.match(text, at)):
            yield value.span(value.lastindex)
            at = value.end()


def candidates(text: str) -> Iterator[tuple[int, str, str, str]]:
    """Start, characters, text before and text after of each candidate in a whole text."""
    def place(start: int, end: int) -> tuple[int, str, str, str]:
        return start, text[start:end], text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]

    at = 0
    for start, end in chain(_values(text), [(len(text), len(text))]):
        for m in _CANDIDATE.finditer(text, at, start):
            if _DIGIT.search(m.group()):
                yield place(*m.span())
        if start < end:
            yield place(start, end)
        at = end


def known_label(found: str, before: str) -> int | None:
    """1 for formats that credentials have, 0 for formats that none has, else None."""
    if not _PROVIDER.search(found):
        if _CODE.fullmatch(found):
            return 0
        if _NAME_OF_WORDS.fullmatch(found):
            return None
    run = _CANDIDATE.match(found)
    key = run.group() if run and _ASSIGNED.search(before) else ""
    if _PROVIDER.fullmatch(found) or len(key) >= 16 and _DIGIT.search(key) and re.search("[A-Za-z]", key):
        return 1
    if _IS_VALUE.search(before):
        return 1 if _PROVIDER.search(found) else None
    return 0 if _HARMLESS.fullmatch(found) else None


def _short_values(rows: list[tuple]) -> list[tuple]:
    """Beginnings of the assigned credentials among ``rows``, with and without digits, and as many ordinary words."""
    words = sorted({w for r in rows for side in r[1:3] for w in _WORD.findall(side)})
    made = []
    for i, (found, before, after, label) in enumerate(rows):
        if label and words and _ASSIGNED.search(before):
            size = 6 + i % 10
            made += [(part[:size], before, after, 1) for part in (found, _DIGIT.sub("", found)) if part]
            made += [(words[(2 * i + k) * 7919 % len(words)], before, after, 0) for k in range(2)]
            name = "_".join(words[(3 * i + k) * 104729 % len(words)] for k in range(2 + i % 3))
            made += [(name + ("", "2", "_v2", "()")[i % 4], before, after, 0)]
    return made


def _features(found: str, before: str, after: str, transitions: dict[str, float], words: frozenset[str]) -> list[float]:
    low = found.lower()
    pairs = [low[i:i + 2] for i in range(len(low) - 1)]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found]
    near = _WORD.findall(before.lower())[-3:] + _WORD.findall(after.lower())[:3]
    return [len(found), sum(transitions.get(p, -9.0) for p in pairs) / max(len(pairs), 1),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(pairs), 1),
            sum(len(w) for w in _WORD.findall(low) if w in words) / len(found),
            sum(found.count(c) for c in "/.@:"), float(bool(_NAME.search(before))),
            sum(w in words for w in near) / max(len(near), 1), kinds.count("d") / len(found), kinds.count("u") / len(found)]


def findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Candidates whose format is certain: found, before, after and is_secret (0 or 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(found, before, after, label) for text in batch.column(0) for _, found, before, after in candidates(text.as_py() or "")
                    if (label := known_label(found, before)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.string(), pa.string(), pa.string(), pa.int32()))], ["found", "before", "after", "is_secret"])

    return docs.select(text_col).mapInArrow(run, "found string, before string, after string, is_secret int")


def train(labelled: DataFrame, most_each: int = 4000, trees: int = 40, depth: int = 8) -> SecretModel:
    """Fit on about ``most_each`` different findings of each label (columns as those of ``findings``).

    Without findings of both labels the model takes no candidate for a secret by its looks;
    those in a provider's format are still found.
    """
    labelled = stage(labelled.select("found", "before", "after", "is_secret").distinct(), "findings")
    sides = [bounded_sample(labelled.where(F.col("is_secret") == label), ["found", "before", "after"], most_each) for label in (0, 1)]
    rows = sorted(map(tuple, sides[0].union(sides[1]).select("found", "before", "after", "is_secret").collect()))
    near = Counter(w for r in rows for side in r[1:3] for w in _WORD.findall(side.lower()))
    pairs = Counter(w[i:i + 2] for w, n in near.items() for i in range(len(w) - 1))
    first = Counter()
    for pair, n in pairs.items():
        first[pair[0]] += n
    transitions = {p: math.log(n / first[p[0]]) for p, n in pairs.items()}
    words = frozenset(w for w, n in near.items() if n > 1)
    y = np.array([r[3] for r in rows])
    if len(set(y.tolist())) < 2:
        return SecretModel([Node(0.0)], [Node(0.0)], transitions, words)
    forests = []
    for learned in (rows, rows + _short_values(rows)):
        x = np.array([_features(*r[:3], transitions, words) for r in learned])
        forests.append(forest(x, np.array([r[3] for r in learned]), trees, depth, features=3))
    return SecretModel(*forests, transitions, words)


def find_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with n_candidates and ``secrets``, an array of (start, length, score).

    Places count code points from 0. A candidate is a secret if at least ``least`` of the
    forest's votes say so, or if it has the format of a provider's keys. Null and empty texts have none.
    """
    @F.arrow_udf("struct<n_candidates: int, secrets: array<struct<start: int, length: int, score: double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows, which, certain, places, assigned = [], [], [], [], []
        for i, text in enumerate(texts):
            for start, found, before, after in candidates(text.as_py() or ""):
                rows.append(_features(found, before, after, model.transitions, model.words))
                which.append(i)
                certain.append(bool(_PROVIDER.search(found)))
                places.append((start, len(found)))
                assigned.append(bool(_IS_VALUE.search(before)))
        scores = np.zeros(len(rows))
        for trees, chosen in ((model.trees, ~np.array(assigned, bool)), (model.value_trees, np.array(assigned, bool))):
            if chosen.any():
                scores[chosen] = predict(trees, np.array(rows)[chosen])
        out = [{"n_candidates": 0, "secrets": []} for _ in texts]
        for i, sure, (start, length), score in zip(which, certain, places, scores):
            out[i]["n_candidates"] += 1
            if sure or score >= least:
                out[i]["secrets"].append({"start": start, "length": length, "score": float(score)})
        return pa.array(out, pa.struct([("n_candidates", pa.int32()), ("secrets", pa.list_(pa.struct(
            [("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])))]))

    return docs.withColumn("_scan", scan(text_col)).withColumns(
        {"n_candidates": F.col("_scan.n_candidates"), "secrets": F.col("_scan.secrets")}).drop("_scan")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of each of ``secrets``; texts without any stay as they are."""
    starts = F.concat(F.array(F.lit(0)), F.transform("secrets", lambda s: s["start"] + s["length"]))
    kept = F.transform(starts, lambda a, i: F.when(i < F.size("secrets"), F.substring(
        text_col, a + 1, F.get("secrets", i)["start"] - a)).otherwise(F.substring(text_col, a + 1, F.length(text_col))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, F.array_join(kept, mark)).otherwise(F.col(text_col)))
