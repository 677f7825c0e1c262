"""Quality rules on what a text repeats, from the suffix array of its words.

Suffixes are sorted by prefix doubling, all texts of a slice at once. The longest common
prefix of neighbours in that order gives, for every word, the longest passage from there on
that the text has elsewhere too. Their union is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.words import Words, slices, split_words

#: A window of so many words counts as repeated if the text has it twice.
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from there on occur elsewhere in its text."""
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    end = np.repeat(words.first[1:], np.diff(words.first))
    order = np.lexsort((words.hashes, text))
    rank = _ranks(order, (text[order], words.hashes[order]))
    levels, length = [rank], 1
    active = _tied(rank)
    while len(active):
        beyond = active + length
        following = np.where(beyond < end[active], rank[np.minimum(beyond, n - 1)], -1)
        order = np.lexsort((following, rank[active]))
        moved, keys = active[order], (rank[active][order], following[order])
        # Ranks are places in the sorted order, so a group's members stay within its places.
        places = np.arange(len(order)) - np.maximum.accumulate(np.where(_begins(keys[:1]), np.arange(len(order)), 0))
        begins = np.maximum.accumulate(np.where(_begins(keys), places + keys[0], 0))
        rank = rank.copy()
        rank[moved] = begins
        levels.append(rank)
        length *= 2
        active = moved[_tied(begins)]
    suffixes = np.argsort(rank)
    left, right, common = suffixes[:-1], suffixes[1:], np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside.copy()
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        common[same] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _begins(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _ranks(order: np.ndarray, keys: tuple[np.ndarray, ...]) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(_begins(keys), np.arange(len(order)), 0)) if len(order) else 0
    return rank


def _tied(rank: np.ndarray) -> np.ndarray:
    """Indices of values that occur more than once."""
    order = np.argsort(rank, kind="stable")
    new = _begins((rank[order],)) if len(order) else np.zeros(0, bool)
    alone = new & np.append(new[1:], True)[:len(new)]
    return order[~alone]


def covered(words: Words, lengths: np.ndarray) -> np.ndarray:
    """Words of each text that lie within the passages of these lengths, one from each word."""
    steps = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(steps, np.arange(len(lengths)), lengths > 0)
    np.subtract.at(steps, np.arange(len(lengths)) + lengths, lengths > 0)
    return _per_text(steps.cumsum()[:-1] > 0, words.first)


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[first])


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _counts(least: int):
    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            w = split_words(part.column(0))
            longest = longest_repeats(w)
            begins = w.data & 0xC0 != 0x80
            blank = (w.data == 32) | ((w.data >= 9) & (w.data <= 13))
            most = np.zeros(part.num_rows, np.int64)
            some = np.diff(w.first) > 0
            if some.any():
                most[some] = np.maximum.reduceat(longest, w.first[:-1][some])
            rows.append(np.stack([
                np.diff(w.first), _per_text(begins & ~blank, w.texts),
                _per_text(np.isin(w.data, np.frombuffer(SYMBOLS.encode(), np.uint8)), w.texts),
                [_repeated_lines(t.as_py()) for t in part.column(0)],
                covered(w, np.where(longest >= WINDOW_WORDS, WINDOW_WORDS, 0)),
                covered(w, np.where(longest >= least, longest, 0)), most]))
        table = np.concatenate(rows, axis=1) if rows else np.zeros((len(_COUNTS), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in table], _COUNTS)

    return counts


def repetition_rules(docs: DataFrame, text_col: str = "text", least_words: int = 20, least_repeat: int = 5,
                     covered_percent: int = 30, most_repeat: int = 100) -> DataFrame:
    """``docs`` with counts of each whole text and the verdict ``kept``.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words in windows of eight that the text has twice),
    covered_words (words in repeated passages of ``least_repeat`` words or more) and
    longest_repeat (words of the longest repeated passage).

    base_failed: fewer than ``least_words`` words, or over 30 % of them in repeated windows.
    kept: not base_failed, at most ``covered_percent`` % of the words covered, and no repeat
    longer than ``most_repeat`` words. Null texts count as empty. Columns of ``docs`` with
    these names are replaced.
    """
    rows = docs.withColumn("_counts", _counts(least_repeat)(text_col))
    return rows.withColumns({c: F.col(f"_counts.{c}") for c in _COUNTS}).drop("_counts").withColumn(
        "base_failed", F.expr(f"n_words < {least_words} OR 100 * n_repeat_words > 30 * n_words")).withColumn(
        "kept", F.expr(f"NOT base_failed AND 100 * covered_words <= {covered_percent} * n_words "
                       f"AND longest_repeat <= {most_repeat}"))
