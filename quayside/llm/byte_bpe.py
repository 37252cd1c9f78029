"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings in merge order. Each byte becomes one printable character, so that
every entry is a piece of a sentencepiece BPE model, scored by its negative rank: the best-scored
merge is then the one with the lowest rank. The model has no normalisation and adds no prefix.
Texts are split into pre-tokens first, and each is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable
from contextlib import suppress

import numpy as np
import pandas as pd
import regex
import sentencepiece
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens before merging (contractions, letters, digits, other, space).
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How many pre-tokens a codec remembers beside the vocabulary, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40
BATCH_TEXTS = 500
#: Stands between pre-tokens: a byte that UTF-8 never uses, and a character that no byte is written as.
GAP_BYTE, GAP = b"\xff", "\u0400"

# One printable character for each byte: visible Latin-1 characters stand for themselves, the rest
# follow from U+0100 on. None of them is white space, which sentencepiece treats specially.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARS = "".join(chr(b if b in _VISIBLE else 0x100 + _HIDDEN.index(b)) for b in range(256))


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), by rank. Ranks must have no gaps."""
    with open(path, "rb") as lines:
        entries = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [entries[k] for k in range(len(entries))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def as_characters(token: bytes) -> str:
    """``token`` with each byte as its printable character."""
    return token.decode("latin-1").translate(_TO_CHARS)


_TO_CHARS = dict(enumerate(BYTE_CHARS))
_TO_PIECES = _TO_CHARS | {GAP_BYTE[0]: GAP}


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; one unknown piece follows."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, as_characters(token).encode()) + _field(2, float(-rank)) + _field(3, normal))
        for rank, token in enumerate(vocabulary)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    # No prefix, no trimming and no white-space marks.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encodes and decodes single texts.

    Which characters are letters or digits follows the Unicode version of the ``regex`` package.
    Ids of short pre-tokens are remembered as the bytes of 32-bit integers, because most of them
    recur. That memory is bounded: when it is full, it starts again from the vocabulary.
    """

    def __init__(self, vocabulary: list[bytes], model: bytes | None = None, pattern: str = PRE_TOKENS):
        self.vocabulary = vocabulary
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model or sentencepiece_model(vocabulary))
        self.pre_tokens = regex.compile(pattern).findall
        # A pre-token that is an entry itself is that entry, even where no merges lead to it.
        self.whole = {}
        for rank, token in enumerate(vocabulary):
            with suppress(UnicodeDecodeError):
                self.whole[token.decode()] = np.int32(rank).tobytes()
        self.known = dict(self.whole)

    def encode(self, text: str) -> np.ndarray:
        pre_tokens = self.pre_tokens(text)
        if len(self.known) > len(self.whole) + REMEMBERED:
            self.known = dict(self.whole)
        known = self.known
        new = list(set(pre_tokens).difference(known))
        if new:
            known.update(zip(new, self._merge(new), strict=True))
        out = np.frombuffer(b"".join(map(known.__getitem__, pre_tokens)), dtype=np.int32)
        for pre_token in new:
            if len(pre_token) > REMEMBERED_LENGTH:
                del known[pre_token]
        return out

    def _merge(self, pre_tokens: list[str]) -> Iterable[bytes]:
        """Ids of each pre-token; all go through the model in one call, a gap between each two."""
        # The gap is no piece of the model, so no merge crosses it and it comes back as unknown.
        text = GAP_BYTE.join(map(str.encode, pre_tokens)).decode("latin-1").translate(_TO_PIECES)
        ids = np.array(self.pieces.encode_as_ids(text), dtype=np.int32)
        packed, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == len(self.vocabulary))).tolist()
        return map(packed.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(packed)]))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


#: The codec a Python worker used last, kept across tasks.
_loaded: dict[tuple[int, str], ByteBpe] = {}


class BpeColumns:
    """``encode`` and ``decode`` for DataFrame columns, with the vocabulary sent to each executor once.

    The vocabulary is read on the driver; its size is that of the rank file, whatever the input.
    Texts reach Python in batches of ``BATCH_TEXTS``, set for the session, so that a batch of long
    texts with all its ids fits in a worker's memory.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None, pattern: str = PRE_TOKENS):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        vocabulary = read_ranks(rank_file or default_rank_file())
        sent = spark.sparkContext.broadcast((vocabulary, sentencepiece_model(vocabulary)))
        key = xxhash.xxh64_intdigest(b"\n".join(vocabulary)), pattern

        def codec() -> ByteBpe:
            if key not in _loaded:
                _loaded.clear()
                _loaded[key] = ByteBpe(*sent.value, pattern)
            return _loaded[key]

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series([codec().encode(t or "") for t in texts], dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series([codec().decode(x.tolist()) if x is not None else b"" for x in ids], dtype=object)

        @F.pandas_udf("ids array<int>, decoded binary")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            ids = [codec().encode(t or "") for t in texts]
            return pd.DataFrame({"ids": ids, "decoded": [codec().decode(x.tolist()) for x in ids]}, dtype=object)

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text, special tokens read as ordinary text. NULL is an empty text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; ids of a whole text give back its UTF-8 bytes."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as ``encode`` gives them and their bytes, ``decoded``, without sending the ids to Python again."""
        return self._round_trip(text)
