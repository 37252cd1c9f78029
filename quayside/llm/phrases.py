"""Collocations: phrases that stand together more often than their parts, found per language.

Every task turns its documents into shards of one language each and builds an FM-index of a shard's
word ids: the Burrows-Wheeler transform of the text, with suffixes sorted by their first words only, as
no longer phrases are asked for. In that order all occurrences of a phrase are one interval of rows.
Putting a word before a phrase gives a part of that word's own interval, and the rows it came from give
the phrase that follows; so one step over the rows lengthens all phrases of a shard by one word, and
tells for each how often it occurs and which shorter phrases it begins and ends with. Counts are then
summed over the shards.

A phrase can't be frequent unless its word pairs are. Pairs are therefore counted first, and only those
that are frequent in the whole language are lengthened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import arrow_batches, materialize

#: Bytes of text in a shard. A longer piece of text without any separator is still indexed whole.
SHARD_BYTES = 3_000_000
#: Shards in one file, and sent to Python at once. Each is a row of about 5 MB.
SHARDS_AT_ONCE = 4
#: Size of the filter that keeps rare word pairs from being lengthened.
PAIR_BITS = 1 << 26
UNDETERMINED = "und"
#: Lower-cases ASCII letters, ends a piece at punctuation and line breaks, and makes tabs spaces.
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
SHARDS = "lang string, transform binary, words array<string>, counts array<long>"


def word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Ids of the words of cleaned text, from 1, with 0 after each piece; and the words by id less 1."""
    tokens = pc.split_pattern(pa.array([text.replace(b"\n", b" \n ") + b" \n"], pa.large_binary()), b" ").values
    coded = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    ids, known = coded.indices.to_numpy(), coded.dictionary
    end = pc.index(known, b"\n").as_py()
    number = np.arange(1, len(known) + 1, dtype=np.int32)
    number[end:] -= 1
    number[end] = 0
    ids = number[ids]
    return ids[(ids > 0) | (np.append(1, ids[:-1]) > 0)], known.filter(pc.not_equal(known, b"\n")).cast(pa.string())


def transform(ids: np.ndarray, depth: int = 4) -> np.ndarray:
    """The word before each suffix of ``ids``, with suffixes sorted by at least their first ``depth`` words."""
    rank, width = ids.astype(np.int64), 1
    while width < depth:
        following = np.append(rank[width:], np.zeros(min(width, len(rank)), dtype=np.int64))
        pair = rank * (rank.max() + 1) + following
        order = np.argsort(pair, kind="stable").astype(np.int32)
        rank[order] = np.cumsum(_changes(pair[order]))
        width *= 2
    return ids[order - 1] if depth > 1 else ids[np.argsort(ids, kind="stable") - 1]


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before, and at the start."""
    out = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


class PhraseIndex:
    """The phrases of one shard as intervals of rows, from its Burrows-Wheeler transform alone."""

    def __init__(self, before: np.ndarray):
        #: The row of what follows the first word of each row.
        self.rest = np.argsort(before, kind="stable").astype(np.int32)
        self.first = before[self.rest]

    def phrases(self, max_words: int, frequent_pairs: np.ndarray | None = None) -> Iterator[tuple]:
        """Of each length from 2: first rows of the phrases and how often each occurs.

        ``frequent_pairs`` has the first rows of the pairs that longer phrases may be made of.
        """
        phrase, alive, word_starts = self.first, self.first > 0, _changes(self.first)
        for length in range(2, max_words + 1):
            starts = word_starts | _changes(phrase[self.rest])
            alive = alive & alive[self.rest]
            at = np.flatnonzero(starts)
            sizes = np.diff(at, append=len(starts))
            phrase = np.cumsum(starts, dtype=np.int32)
            if length == 2 and frequent_pairs is not None:
                alive &= np.repeat(np.isin(at, frequent_pairs), sizes)
            kept = alive[at]
            yield at[kept], sizes[kept]

    def words_at(self, rows: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """The ids of the first, second and further words of the phrases at ``rows``."""
        for _ in range(length):
            yield self.first[rows]
            rows = self.rest[rows]


def index_shards(docs: DataFrame, text_col: str, lang_col: str, max_words: int) -> DataFrame:
    """One row for each shard: its language, transform, words and how often each occurs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = {}, {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                cleaned = text.as_py().translate(CLEANED)
                while cleaned:
                    # A long text goes on in the next shard, after the end of a piece.
                    cut = cleaned.find(b"\n", SHARD_BYTES) + 1 or len(cleaned)
                    held.setdefault(lang, []).append(cleaned[:cut])
                    sizes[lang] = sizes.get(lang, 0) + cut
                    cleaned = cleaned[cut:]
                    for full in [k for k, v in sizes.items() if v >= SHARD_BYTES or sum(sizes.values()) >= 3 * SHARD_BYTES]:
                        yield from shard(full, b"\n".join(held.pop(full)))
                        del sizes[full]
        for lang, texts in held.items():
            yield from shard(lang, b"\n".join(texts))

    def shard(lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        ids, words = word_ids(text)
        if len(words):
            listed = lambda values: pa.ListArray.from_arrays([0, len(words)], values)
            yield pa.record_batch(
                {
                    "lang": [lang],
                    "transform": pa.array([transform(ids, max_words).astype("<i4").tobytes()], pa.binary()),
                    "words": listed(words),
                    "counts": listed(pa.array(np.bincount(ids)[1:], pa.int64())),
                }
            )
            pa.default_memory_pool().release_unused()

    lang, text = F.coalesce(lang_col, F.lit(UNDETERMINED)), F.coalesce(text_col, F.lit("")).cast("binary")
    return docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(build, SHARDS)


def _pair_hashes(index: PhraseIndex, at: np.ndarray, lang: str, words: pa.Array) -> np.ndarray:
    """A hash of language and words for the pairs whose first rows are ``at``."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.zeros(len(words) + 1, dtype=np.uint64)
    hashes[1:] = [xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()]
    one, two = (hashes[ids] for ids in index.words_at(at, 2))
    return (one * np.uint64(0x9E3779B97F4A7C15)) ^ (two + (one >> np.uint64(29)))


def _each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseIndex, str, pa.Array]]:
    for batch in batches:
        for k in range(len(batch)):
            index = PhraseIndex(np.frombuffer(batch["transform"][k].as_buffer(), dtype="<i4"))
            yield index, batch["lang"][k].as_py(), batch["words"][k].values
            pa.default_memory_pool().release_unused()


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index, lang, words in _each_shard(batches):
        ((at, n),) = index.phrases(2)
        pair = _pair_hashes(index, at, lang, words).view(np.int64)
        for k in range(0, len(at), 1 << 17):
            yield pa.record_batch({"pair": pair[k : k + (1 << 17)], "n": n[k : k + (1 << 17)]})


def _frequent_pairs(shards: DataFrame, min_count: int) -> np.ndarray:
    """Bits that are set for the hashes of all frequent pairs. However many there are, it takes 8 MB.

    A rare pair that shares its bit with a frequent one only costs time, as phrases are counted in full
    afterwards.
    """
    pairs = shards.select("lang", "transform", "words").mapInArrow(_pair_rows, "pair long, n long")
    frequent = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bit = F.col("pair").bitwiseAND(PAIR_BITS - 1)
    bytes_set = frequent.groupBy(F.floor(bit / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(pair & 7 as int))")).cast("short").alias("bits")
    )
    with arrow_batches(shards.sparkSession, SHARDS_AT_ONCE):
        bytes_set = materialize(bytes_set, "frequent-pairs")
    out = np.zeros(PAIR_BITS // 8, dtype=np.uint8)
    found = bytes_set.toArrow()
    out[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return out


def frequent_phrases(shards: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all words and phrases that occur ``min_count`` times in a language."""
    frequent = shards.sparkSession.sparkContext.broadcast(_frequent_pairs(shards, min_count))

    def phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, lang, words in _each_shard(batches):
            ((at, _),) = index.phrases(2)
            bit = _pair_hashes(index, at, lang, words) & np.uint64(PAIR_BITS - 1)
            pairs = at[(frequent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            for length, (at, n) in enumerate(index.phrases(max_words, pairs), 2):
                parts = [words.take(pa.array(ids - 1)) for ids in index.words_at(at, length)]
                phrase = pc.binary_join_element_wise(*parts, " ")
                size = np.full(len(at), length, dtype=np.int32)
                yield pa.record_batch({"lang": pa.repeat(lang, len(at)), "phrase": phrase, "size": size, "n": n})

    words = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = words.select("lang", F.col("w.words").alias("phrase"), F.lit(1).alias("size"), F.col("w.counts").alias("n"))
    phrases = shards.select("lang", "transform", "words").mapInArrow(phrase_rows, "lang string, phrase string, size int, n long")
    counted = words.union(phrases).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def find_collocations(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    min_count: int = 30,
    max_words: int = 4,
    inside_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are what spaces and tabs separate, with ASCII letters lower-cased; no phrase reaches over
    punctuation or a line break. A phrase of 2 to ``max_words`` words that occurs ``a`` >= ``min_count``
    times is cut where its parts, which occur ``l`` and ``r`` times, make the least of it: ``score`` is
    two million times a / (l + r), rounded down, and the earliest of equal cuts counts. A phrase is left
    out if a longer one that contains it occurs at least ``inside_percent`` as often. ``n`` is the
    language's number of words.

    A NULL language is ``und``. NULL and empty texts have no words, repeated rows count each time, and an
    empty table gives an empty result. Other columns are ignored.
    """
    shards = materialize(index_shards(docs, text_col, lang_col, max_words), "phrase-index", SHARDS_AT_ONCE)
    counts = frequent_phrases(shards, min_count, max_words)
    with arrow_batches(shards.sparkSession, SHARDS_AT_ONCE):
        counts = materialize(counts, "phrase-counts")
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumns(
        {"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr("(2000000 * cast(a as decimal(30, 0))) div (cast(l as decimal(30, 0)) + r)").alias("score")
    scored = cuts.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    words = F.split("phrase", " ")
    # All shorter phrases inside one, by their first word and length.
    spans = [(k, n) for n in range(2, max_words) for k in range(1, max_words - n + 2)]
    inner = F.array(*[F.when((F.col("size") > n) & (F.col("size") >= k + n - 1), F.array_join(F.slice(words, k, n), " ")) for k, n in spans])
    inner = found.where("size > 2").select("lang", "a", F.explode(F.array_compact(inner)).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    kept = scored.join(longest, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or 100 * cast(longer as decimal(30, 0)) < {inside_percent} * cast(a as decimal(30, 0))")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    n = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(n, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
