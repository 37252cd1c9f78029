"""Spelling variants against a comparison by all single deletions. All words are made up for the test."""

from collections import defaultdict

import numpy as np

from quayside.llm import spelling

SCHEMA = "word string, n long"


def plain_variants(counts, times=2):
    near, gaps = defaultdict(set), defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            shorter = word[:k] + word[k + 1 :]
            gaps[len(word), k, shorter].add(word)
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in gaps.values():
        for word in alike:
            near[word] |= alike - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= times * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out, key=repr)


def variants_of(spark, counts):
    found = spelling.find_variants(spark.createDataFrame(list(counts.items()), SCHEMA).repartition(3))
    return sorted(map(tuple, found.collect()), key=repr)


def made_up_words(letters, n, low, high):
    random = np.random.default_rng(3)
    words = {"".join(random.choice(list(letters), random.integers(low, high))) for _ in range(n)}
    return {w: int(2 ** random.integers(0, 12)) for w in sorted(words)}


def test_variants_match_a_comparison_by_deletions(spark):
    counts = made_up_words("abéÿ", 3000, 1, 8) | {"long" * 5000: 9, "long" * 5000 + "s": 30, "aaaaaaaa": 4, "aaaaaaaaa": 4}
    assert variants_of(spark, counts) == plain_variants(counts)


def test_a_half_shared_by_many_words_is_dealt_out(spark, monkeypatch):
    counts = {f"harbour{w}": n for w, n in made_up_words("abcdef", 2500, 4, 7).items()}
    monkeypatch.setattr(spelling, "INDEX_WORDS", 64)
    assert variants_of(spark, counts) == plain_variants(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh"[: k + 1]: 2**k for k in range(8)}
    assert {r[2] for r in variants_of(spark, counts)} == {"abcdefgh"}


def test_words_of_documents(spark):
    texts = ["Harbour harbour HARBOUR, harbor; harbor-harbor", None, "", "ÉTÉS étés 港 Straße×7 harbour"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counted = {r["word"]: r["n"] for r in spelling.count_words(docs, "text").collect()}
    assert counted == {"harbour": 4, "harbor": 3, "ÉtÉs": 1, "étés": 1, "straße×": 1}
    found = spelling.spelling_variants(docs, "text", times=1).select("word", "form").collect()
    assert sorted(map(tuple, found)) == [("harbor", "harbour"), ("harbour", None)]


def test_no_words_no_variants(spark):
    assert spelling.find_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([], "text string"), "text").collect() == []
