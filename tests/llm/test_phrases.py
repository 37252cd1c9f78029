"""Collocations against a plain count of all phrases. All texts are made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, max_words=4, inside_percent=80, top=2000):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            found[lang].update(tuple(w[i : i + k]) for k in range(1, max_words + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longest[p[i : i + size]] = max(longest[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if p in longest and 100 * longest[p] >= inside_percent * a:
                continue
            parts = [(count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts():
    random = np.random.default_rng(5)
    vocabulary = ["Sea", "port", "the", "of", "é", "ÉTÉ", "a b", "x\x1fy", "3rd", "\x00"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "!?", " \r\n "]
    for k in range(300):
        n = int(random.integers(0, 40))
        text = "".join(random.choice(vocabulary, p=[0.3, 0.3] + [0.05] * 8) + random.choice(joints) for _ in range(n))
        yield [None, "en", "fr"][k % 3], text
    yield from [("en", None), ("en", ""), ("de", " . "), ("fr", "sea port " * 400), ("fr", "sea port " * 400)]


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 300])
def test_collocations_match_a_plain_count(spark, monkeypatch, shard_bytes):
    rows = list(made_up_texts())
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, shard int").repartition(3)
    # Also with texts cut at the ends of pieces.
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    found = phrases.find_collocations(docs, "text", "lang", min_count=5, top=25)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, top=25)


def test_no_file_holds_many_shards(spark, monkeypatch):
    stored, materialize = {}, phrases.materialize

    def noted(df, purpose, *args):
        stored[purpose] = materialize(df, purpose, *args)
        return stored[purpose]

    monkeypatch.setattr(phrases, "materialize", noted)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 300)
    docs = spark.createDataFrame(list(made_up_texts()), "lang string, text string").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    phrases.find_collocations(docs, "text", "lang", min_count=5)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata.num_rows for f in stored["phrase-index"].inputFiles()]
    assert sum(files) > 20 and max(files) <= phrases.SHARDS_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_each_language_keeps_its_own_counts_on_real_texts(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    found = phrases.find_collocations(docs, "text", "lang")
    rows = [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30)


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_collocations(docs, "text", "lang").collect() == []


def test_longer_phrases_are_found_where_the_sort_is_cut_off():
    ids, words = phrases.word_ids(b"a b c d e\nb c d e\n" * 3)
    index = phrases.PhraseIndex(phrases.transform(ids, 4))
    for length, (rows, counts) in enumerate(index.phrases(4), 2):
        named = [" ".join(words[int(i) - 1].as_py() for i in p) for p in zip(*index.words_at(rows, length), strict=True)]
        whole = "abcde"
        assert dict(zip(named, counts.tolist(), strict=True)) == {
            " ".join(whole[k : k + length]): 6 if k else 3 for k in range(len(whole) - length + 1)
        }
