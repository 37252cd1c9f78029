"""Near-duplicate documents: SimHash fingerprints linked through anchor points of a covering code.

Comparing all fingerprints with each other is out of reach, so each one meets only those that are
near the same *anchor*. The 64 bits are cut into blocks whose thresholds make it certain that two
fingerprints within the allowed distance are close in at least one block. The anchors of a block are
the words of a covering code, so every block value has an anchor within the code's radius: its home.
A fingerprint is listed as home at that one anchor, and copied to every anchor within radius plus
threshold. If two fingerprints are within the threshold of each other, the second is therefore
always found at the home of the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.session import materialize

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
PAIRS_AT_ONCE = 2_000_000
FOREST_ROWS = 500_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 for NULL or a text without words.

    ASCII letters are lower-cased and words split at ASCII white space. Every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one shingle.
    """
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text_col: str, name: str, shingle_words: int = 4) -> DataFrame:
    """Adds the column ``name`` with the SimHash of ``text_col``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return df.withColumn(name, fingerprints(F.col(text_col)))


@dataclass(frozen=True)
class Block:
    """Bits ``shift`` to ``shift + width`` of a fingerprint and their covering code.

    The code is a Hamming code over the lowest bits, with all other bits free, so its radius is 1.
    With threshold 0 every value is its own anchor.
    """

    index: int
    shift: int
    width: int
    threshold: int

    @property
    def hamming_bits(self) -> int:
        return 2 ** ((self.width + 1).bit_length() - 1) - 1

    def syndrome(self, values: np.ndarray) -> np.ndarray:
        """The position (from 1) of the bit to flip for the nearest code word; 0 if it is one."""
        out = np.zeros(len(values), dtype=np.int64)
        for k in range(self.hamming_bits):
            out ^= np.where((values >> np.uint64(k)) & np.uint64(1), k + 1, 0)
        return out

    @cached_property
    def flips(self) -> dict[int, np.ndarray]:
        """By syndrome: the bit flips that lead to anchors within radius plus threshold."""
        masks = [
            sum(1 << k for k in bits) for n in range(self.threshold + 2) for bits in combinations(range(self.width), n)
        ]
        masks = np.array(masks, dtype=np.uint64)
        found = self.syndrome(masks)
        return {s: masks[found == s] for s in range(self.hamming_bits + 1)}

    def anchors(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces of (anchor key, fingerprint, whether that anchor is its home)."""
        values = (prints >> np.uint64(self.shift)) & np.uint64((1 << self.width) - 1)
        tag = np.uint64(self.index << 58)
        if not self.threshold:
            yield values | tag, prints, np.ones(len(prints), dtype=bool)
            return
        syndromes = self.syndrome(values)
        for s, flips in self.flips.items():
            own = syndromes == s
            home = flips == np.uint64(1 << (s - 1) if s else 0)
            keys = (values[own][:, None] ^ flips[None, :]) | tag
            yield keys.ravel(), np.repeat(prints[own], len(flips)), np.tile(home, int(own.sum()))


def blocks_for(max_distance: int) -> list[Block]:
    """Blocks whose thresholds plus one add up to ``max_distance`` plus one: ones, and a zero if needed.

    Were two fingerprints farther apart than the threshold in every block, they would differ in more
    than ``max_distance`` bits altogether.
    """
    thresholds = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    cuts = [64 * k // len(thresholds) for k in range(len(thresholds) + 1)]
    if len(thresholds) == 1:  # a key holds 58 bits; fewer only make groups larger
        cuts[1] = 56
    return [Block(k, cuts[k], cuts[k + 1] - cuts[k], t) for k, t in enumerate(thresholds)]


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges (node, smallest reachable node) as connect what the given edges connect."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def links_at_anchors(keys: np.ndarray, prints: np.ndarray, home: np.ndarray, max_distance: int) -> Iterator[tuple]:
    """Pairs of fingerprints within ``max_distance``, the first at home; rows are sorted by key."""
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    run = np.searchsorted(starts, np.flatnonzero(home), side="right") - 1
    at, first, length = np.flatnonzero(home), starts[run], starts[run + 1] - starts[run]
    at, first, length = at[length > 1], first[length > 1], length[length > 1]
    done = np.concatenate(([0], np.cumsum(length)))
    k = 0
    while k < len(at):
        stop = max(k + 1, int(np.searchsorted(done, done[k] + PAIRS_AT_ONCE, side="right")) - 1)
        n = length[k:stop]
        left = np.repeat(prints[at[k:stop]], n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        right = prints[np.repeat(first[k:stop], n) + offset]
        near = (np.bitwise_count(left ^ right) <= max_distance) & (left != right)
        if near.any():
            yield left[near], right[near]
        k = stop


def linked_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column of distinct longs. Each task keeps only a spanning forest of the links
    it finds, so thousands of near copies give about as many edges and not their square.
    """
    blocks = blocks_for(max_distance)

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.iloc[:, 0].to_numpy().view(np.uint64)
            for block in blocks:
                for keys, fps, home in block.anchors(values):
                    yield pd.DataFrame({"anchor": keys.view(np.int64), "print": fps.view(np.int64), "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = np.empty(0, np.uint64), np.empty(0, np.uint64)
        held = None
        for batch in _with_end(batches):
            rows = held if batch is None else batch if held is None else pd.concat((held, batch), ignore_index=True)
            if rows is None or not len(rows):
                continue
            keys = rows["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            held = None if batch is None else rows.iloc[cut:]
            found = links_at_anchors(
                keys[:cut], rows["print"].to_numpy().view(np.uint64)[:cut], rows["home"].to_numpy()[:cut], max_distance
            )
            for a, b in found:
                forest = spanning_forest(np.concatenate((forest[0], a)), np.concatenate((forest[1], b)))
            if len(forest[0]) > FOREST_ROWS:
                yield _edges(forest)
                forest = np.empty(0, np.uint64), np.empty(0, np.uint64)
        yield _edges(forest)

    listed = prints.mapInPandas(to_anchors, "anchor long, print long, home boolean")
    return listed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _edges(forest: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"a": forest[0].view(np.int64), "b": forest[1].view(np.int64)})


def group_fingerprints(rows: DataFrame, id_cols: list[str], max_distance: int = 4) -> DataFrame:
    """Columns ``fingerprint`` and ``first``: the least struct of ``id_cols`` in its component.

    ``rows`` holds the id columns and ``fingerprint``; one row per distinct fingerprint comes back.
    """
    least = materialize(
        rows.groupBy("fingerprint").agg(F.min(F.struct(*id_cols)).alias("first")), "fingerprints"
    )
    roots = materialize(connected_components(linked_fingerprints(least.select("fingerprint"), max_distance)), "roots")
    joined = least.join(roots, least["fingerprint"] == roots["node"])
    by_root = joined.groupBy("root").agg(F.min("first").alias("first"))
    linked = roots.join(materialize(by_root, "groups"), "root")
    linked = linked.select(F.col("node").alias("fingerprint"), F.col("first").alias("_linked"))
    grouped = least.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("_linked", "first").alias("first"))
    # A stored table lets adaptive execution split a fingerprint that very many rows share.
    return materialize(grouped, "groups")


def near_duplicate_groups(
    df: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_distance`` bits. NULL and wordless texts have fingerprint zero and link like any other.
    NULL ids count only where a component has no other id. Repeated rows come back as often as they
    occur, and other columns are ignored. An empty table gives an empty result.
    """
    rows = with_fingerprint(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "fingerprint", shingle_words)
    # NULL sorts first in a struct, so the flag keeps real ids ahead.
    rows = materialize(rows.select("id", "fingerprint").withColumn("no_id", F.col("id").isNull()), "simhash")
    groups = group_fingerprints(rows, ["no_id", "id"], max_distance)
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    df: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """The rows of ``df`` with one row of each near-duplicate group left: that with the smallest id.

    Texts without words are alike and form one group. Ties and rows without an id are settled by the
    row's place in the stored copy that this operator makes of its input.
    """
    plain = df.toDF(*[f"c{k}" for k in range(len(df.columns))])
    text, key = (f"c{df.columns.index(c)}" for c in (text_col, id_col))
    stored = materialize(
        with_fingerprint(plain, text, "fingerprint", shingle_words).withColumn("row", F.monotonically_increasing_id()),
        "simhash",
    )
    ids = stored.select("fingerprint", F.col(key).isNull().alias("no_id"), F.col(key).alias("id"), "row")
    kept = group_fingerprints(ids, ["no_id", "id", "row"], max_distance).select(F.col("first.row").alias("row")).distinct()
    return stored.join(kept, "row", "left_semi").select(*plain.columns).toDF(*df.columns)
