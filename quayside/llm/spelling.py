"""Spelling variants: words one letter apart, each traced to the common form it was probably meant to be.

Words are compared with a bit-sliced position index: for each position and letter, a bitset of the words
that have that letter there. A word is run against the index letter by letter. One bitset keeps
the words that have agreed so far, a second those with one letter replaced, and a third those with one
letter more, for which the index is read one position further on. A few bitwise operations per letter so
compare a word with thousands of others.

Two words that are one letter apart agree on the first or on the last half of the shorter one. Only words
with the same half are therefore brought together, and each pair is found from exactly one half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

#: By Latin-1 code: letters, with ASCII ones in lower case; anything else is a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: Words in one index. Larger groups are dealt out to several.
INDEX_WORDS = 4096
QUERIES_AT_ONCE = 512
#: Letters in one index, so that very long words make it hold fewer of them.
INDEX_LETTERS = INDEX_WORDS * 64
WORDS_HELD = 200_000


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of the letters A-Z and U+00C0 to U+00FF in a text, in Latin-1, with ASCII letters lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``word`` and ``n`` of all letter runs in ``text_col``; NULL texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(letter_runs(text.as_py()))
                if len(counts) > WORDS_HELD:
                    yield _word_rows(counts)
                    counts = Counter()
        yield _word_rows(counts)

    return docs.select(text_col).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_rows(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": [w.decode("latin-1") for w in counts], "n": pa.array(counts.values(), pa.int64())})


class PositionIndex:
    """Bitsets over some words for every position and letter."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        """``words`` has one row of letters for each word, filled up with zeros."""
        used, codes = np.unique(words, return_inverse=True)
        self.code = np.full(256, len(used), dtype=np.int64)
        self.code[used] = np.arange(len(used))
        codes, n = codes.reshape(words.shape), len(words)
        # One more letter that no word has, and one more position that all words end before.
        self.at = np.zeros((words.shape[1] + 1, len(used) + 1, -(-n // 64)), dtype=np.uint64)
        for k in range(words.shape[1]):
            self.at[k] = self._bitsets(codes[:, k], len(used) + 1)
        self.at[-1, self.code[0]] = ~np.uint64(0)
        self.long = self._bitsets(lengths, words.shape[1] + 2)

    @staticmethod
    def _bitsets(values: np.ndarray, kinds: int) -> np.ndarray:
        """For each kind of value the set of words that have it."""
        has = np.zeros((kinds, -(-len(values) // 64) * 64), dtype=bool)
        has[values, np.arange(len(values))] = True
        return np.packbits(has, axis=1, bitorder="little").view(np.uint64)

    def near(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Pairs (row of ``words``, indexed word) with one letter replaced, then those where the indexed word has one more."""
        codes = self.code[words]
        same = np.full((len(words), self.at.shape[2]), ~np.uint64(0))
        replaced, longer = np.zeros_like(same), np.zeros_like(same)
        for k in range(words.shape[1]):
            here, ahead = self.at[k, codes[:, k]], self.at[k + 1, codes[:, k]]
            longer = (longer | same) & ahead
            replaced = (replaced & here) | (same & ~here)
            same &= here
        yield *_members(replaced & self.long[lengths]), False
        yield *_members(longer & self.long[lengths + 1]), True


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, part = np.nonzero(sets)
    found, bit = np.nonzero(np.unpackbits(sets[row, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[found], part[found] * 64 + bit


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one, for the words of some whole groups of one index."""
    letters = np.array([w.encode("latin-1") for w in rows["word"]])
    order = np.unique(letters, return_inverse=True)[1]
    letters = letters.astype(f"S{letters.itemsize + 1}")  # so that each word ends before the last position
    letters = letters.view(np.uint8).reshape(len(rows), -1)
    lengths, group, n = (letters > 0).sum(axis=1), rows["group"].to_numpy(), rows["n"].to_numpy()
    begins = pd.factorize(rows["begin"])[0]
    held, asked = np.flatnonzero(rows["held"]), np.flatnonzero(rows["asks"])
    index = PositionIndex(letters[held], lengths[held])
    seen = []
    for k in range(0, len(asked), QUERIES_AT_ONCE):
        some = asked[k : k + QUERIES_AT_ONCE]
        for a, b, both in index.near(letters[some], lengths[some]):
            a, b = some[a], held[b]
            # Pairs that also have the same first half are found there; ``begin`` is NULL for such groups.
            right = (group[a] == group[b]) & ((begins[a] != begins[b]) | (begins[a] < 0))
            a, b = a[right], b[right]
            seen += [(a, b), (b, a)] if both else [(a, b)]
    word, near = (np.concatenate(x) for x in zip((np.empty(0, int), np.empty(0, int)), *seen, strict=True))
    best = np.lexsort((order[near], -n[near], word))
    word, near = word[best], near[best]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    text = rows["word"].to_numpy()
    return pd.DataFrame(
        {
            "word": text[word[first]],
            "n_near": np.diff(first, append=len(word)),
            "form_n": n[near[first]],
            "form": text[near[first]],
        }
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packs whole groups, which come sorted, into indexes of a bounded size."""
    held = None
    for batch in _with_end(batches):
        rows = held if batch is None else batch if held is None else pd.concat((held, batch), ignore_index=True)
        if rows is None or not len(rows):
            continue
        changed = (rows[["half", "part"]] != rows[["half", "part"]].shift()).any(axis=1).to_numpy()
        rows["group"] = np.cumsum(changed)
        ends = np.append(np.flatnonzero(changed)[1:], len(rows) if batch is None else [])
        width, begin = rows["word"].str.len().cummax().to_numpy(), 0
        while begin < (ends[-1] if len(ends) else 0):
            wanted = INDEX_WORDS
            while True:
                end = int(ends[max(np.searchsorted(ends, begin + wanted, "right") - 1, np.searchsorted(ends, begin, "right"))])
                if wanted == 1 or (end - begin) * width[end - 1] <= INDEX_LETTERS:
                    break
                wanted //= 2
            yield _near_words(rows.iloc[begin:end])
            begin = end
        held = None if batch is None else rows.iloc[begin:].drop(columns="group")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) with a near word: their number ``n_near``, and the most frequent.

    That one is ``form`` with its count ``form_n``; of equally frequent ones the first in code-point order.
    """
    length, shorter = F.length("word"), F.col("shorter")
    half = F.floor(shorter / 2).cast("int")
    begin, end = F.left("word", half), F.right("word", shorter - half)
    # A word asks among those of its length and those with one letter more, where it is the shorter one.
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    rows = rows.select("word", "n", "shorter", (length == shorter).alias("asks"), F.inline(F.array(
        F.struct(F.concat(shorter.cast("string"), F.lit("<"), begin).alias("half"), F.lit(None).cast("string").alias("begin")),
        F.struct(F.concat(shorter.cast("string"), F.lit(">"), end).alias("half"), begin.alias("begin")),
    )))
    parts = F.ceil(F.col("members") / INDEX_WORDS).cast("int").alias("parts")
    large = rows.groupBy("half").agg(F.count("*").alias("members")).where(F.col("members") > INDEX_WORDS).select("half", parts)
    rows = rows.join(materialize(large, "large-groups"), "half", "left").fillna(1, ["parts"])
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    asked = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    rows = rows.select("*", own.alias("own"), F.explode(asked).alias("part"))
    rows = rows.withColumn("held", F.col("own") == F.col("part")).drop("own", "parts")
    # The length comes first, so that words of one index are about equally long.
    rows = rows.repartition("half", "part").sortWithinPartitions("shorter", "half", "part")
    found = rows.mapInPandas(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("form_n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.form_n")).alias("form_n"), "best.form"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` over ``forms`` (``word``, ``form``).

    Each round doubles the steps taken. Forms are at least twice as frequent as their variants, so chains
    are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def find_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Groups the distinct ``words`` (``word``, ``n``) by the common form that each may be a misspelling of.

    Returns one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``. Words are near if
    they differ by one inserted, deleted or replaced letter. ``form`` is the most frequent near word, of equals the
    first in code-point order, if it occurs at least ``times`` as often (2 or more), else NULL. ``root`` is where the
    forms of forms end. Words may hold Latin-1 letters only. An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"), "words")
    near = near_words(words).withColumnRenamed("word", "_word")
    is_form = F.col("form_n") >= times * F.col("n")
    known = materialize(
        words.join(near, words["word"] == near["_word"], "left").select(
            "word",
            F.when(is_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text_col: str, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """:func:`find_variants` for the words of at least ``min_letters`` that occur ``min_count`` times in ``text_col``."""
    words = count_words(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    return find_variants(words, times)
