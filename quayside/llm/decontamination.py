"""Benchmark passages in a corpus, found by Wu-Manber search over words.

All windows of ten benchmark words are searched for at once. A table keyed by two adjacent words
says how far the search may jump: a pair that occurs in no window allows a jump over nearly a whole
window, so about one word in nine is looked at. Where the pair could end a window, a second table
lists the windows that end with it, and comparing the words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

WINDOW_WORDS = 10
#: Benchmark characters that one pass over the corpus searches for; more text takes more passes. The
#: tables of a pass take about 100 bytes for each of them in every Python worker.
BLOCK_CHARS = 2 << 20

# A-Z becomes a-z; all other ASCII but letters and digits separates words; other characters stay.
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or b in b"0123456789" + _LETTERS else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, ASCII digits and any non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds word windows of one length. ``windows`` maps each to the ids of its items."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str | None]]):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[object, int] = {}
        self.ending: dict[object, dict[tuple[bytes, ...], list[str | None]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end] if self.block == 2 else window[0]
                self.shift[key] = min(self.shift.get(key, self.default), length - end)
            self.ending[key][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """(start, item ids) of every occurrence, overlaps included."""
        end, last, get, default, length = self.length - 1, len(words), self.shift.get, self.default, self.length
        pairs = self.block == 2
        while end < last:
            key = (words[end - 1], words[end]) if pairs else words[end]
            if jump := get(key, default):
                end += jump
                continue
            start = end - length + 1
            if items := self.ending[key].get(tuple(words[start : end + 1])):
                yield start, items
            end += 1


class BenchmarkSearch:
    """Searches for all windows of a set of items, given as (id, text)."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS):
        by_length: dict[int, dict[tuple[bytes, ...], list[str | None]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = split_words(text)
            length = min(window_words, len(words))
            for window in {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} if words else ():
                by_length[length][window].append(item)
        self.searches = [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, hit spans as merged starts and ends, and the items found."""
        words = split_words(text)
        found: set[str | None] = set()
        spans: list[tuple[int, int]] = []
        for search in self.searches:
            for start, items in search.find(words):
                found.update(items)
                spans.append((start, start + search.length))
        starts, ends = merge_spans(spans)
        return len(words), starts, ends, sorted(found - {None})


def merge_spans(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


_SCAN = "n_words long, starts array<int>, ends array<int>, items array<string>"


def _scan_column(spark, items: list[tuple[str | None, str]], window_words: int, text: Column) -> Column:
    sent = spark.sparkContext.broadcast(items)
    built: list[BenchmarkSearch] = []

    @F.pandas_udf(_SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(BenchmarkSearch(sent.value, window_words))
        rows = [built[0].scan(t) for t in texts]
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return scan(text)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's rows in blocks of bounded size, read one after the other."""
    block: list[tuple[str | None, str]] = []
    size = 0
    rows = benchmark.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).distinct()
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_benchmark_items(
    df: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Adds (or replaces) the struct ``found`` in ``df``: ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``item_ids`` are the
    items with occurring windows as sorted, distinct strings. An item of fewer than ``window_words``
    words is one window. NULL texts have no words; NULL item ids are left out of ``item_ids`` though
    their windows count. Repeated rows are treated alike. The benchmark is the query set: it is read
    in blocks of at most ``BLOCK_CHARS``, and each block is searched for in the whole of ``df``.
    No row is shuffled; between blocks the rows are stored.
    """
    columns = df.columns
    plain = df.toDF(*[f"c{k}" for k in range(len(columns))])
    text = F.col(f"c{columns.index(text_col)}")
    scans = []
    for k, block in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        if k:  # Stored first, so that a worker holds the tables of one block only.
            plain = materialize(plain, "benchmark-pass")
        plain = plain.withColumn(f"scan{k}", _scan_column(df.sparkSession, block, window_words, text))
        scans.append(F.col(f"scan{k}"))
    if len(scans) == 1:
        n_hit = _length(scans[0]["starts"], scans[0]["ends"])
    else:
        n_hit = _covered([F.arrays_zip(s["starts"].alias("a"), s["ends"].alias("b")) for s in scans])
    found = F.struct(
        scans[0]["n_words"].alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[s["items"] for s in scans]))).alias("item_ids"),
    )
    renamed = [F.col(f"c{k}").alias(c) for k, c in enumerate(columns) if c != "found"]
    return plain.select(*renamed, found.alias("found"))


def _length(starts: Column, ends: Column) -> Column:
    """Words in spans that do not overlap."""
    return _total(ends) - _total(starts)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _covered(spans: list[Column]) -> Column:
    """Words covered by spans of several passes, which may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(F.concat(*spans)),
        start,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n"),
            F.greatest(s["end"], x["b"]).alias("end"),
        ),
        lambda s: s["n"],
    )


def drop_contaminated(df: DataFrame, text_col: str, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` whose text holds no window of the benchmark. Wordless texts stay."""
    plain = df.toDF(*[f"d{k}" for k in range(len(df.columns))])
    checked = find_benchmark_items(plain, f"d{df.columns.index(text_col)}", benchmark, **options)
    return checked.where(F.col("found.n_hit") == 0).select(*plain.columns).toDF(*df.columns)
