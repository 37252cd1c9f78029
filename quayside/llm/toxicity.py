"""Toxicity scores from a lexicon that forgives misspellings and minds the context.

The lexicon is a trie of abusive words and word stems. Starting from a short list, it learns further
entries from labelled texts. A Levenshtein automaton runs along the trie, so one walk over a word's
letters finds every entry within one edit of it. A window around each hit tells a quotation or a
report from abuse. A small logistic model turns the counted hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

#: Insults that the lexicon holds from the start, unless labelled clean texts use them.
KNOWN_INSULTS = (
    "arsehole asshole bastard bitch clown cretin cunt degenerate disgusting dumbass fucker idiot imbecile loser moron "
    "motherfucker pathetic scum scumbag stupid trash vermin whore worthless"
).split()
#: Words near a hit that mark it as reported or discussed speech.
REPORTING = frozenset(
    "called calls quote quoted quotes said says slur term word wrote sagte schrieb wort zitat dit mot écrit citation dijo "
    "escribió palabra cita".split()
)
QUOTES = "\"“”„«»‘"
CONTEXT_WORDS = 6
#: Labelled texts of each class that the lexicon and the model learn from.
SAMPLE_PER_CLASS = 5000
SIGNATURES = 6
SHORTEST_STEM, LONGEST_STEM = 4, 12
#: A form that only looks misspelt is in ordinary use if so many texts have it, and most of them no other hit.
LEAST_USES, HARMLESS_SHARE = 3, 0.75
#: How many times more often than in clean texts an entry has to occur in toxic ones.
LEAST_RATIO = 20
TOXIC_FROM = 0.7

#: Shorter texts count as this long, so that one hit among a few words is no heavy abuse yet.
LEAST_LENGTH = 20

_WORDS = re.compile(r"\w+").findall
_CACHED_WORDS = 300_000
#: Weights before any labels: bias, plain hits, misspelt hits, quoted hits, unquoted hits per hundred words
#: (all but the first log1p).
_PRIOR = np.array([-3.0, 5.5, 3.0, 1.0, 0.0])


class LexiconAutomaton:
    """A Levenshtein automaton over a trie of ``entries``, built state by state as words come in.

    A state is the set of trie nodes that the letters so far can have led to, each with the edits
    spent. An entry that ends in ``*`` is a stem and matches whatever follows.
    """

    def __init__(self, entries: Iterable[str], edits: int):
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.word_ends: set[int] = set()
        self.stem_ends: set[int] = set()
        for entry in entries:
            node = 0
            for letter in entry.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem_ends if entry.endswith("*") else self.word_ends).add(node)
        self.states: list[dict[int, int]] = [self._with_missing_letters({0: 0})]
        self.numbers = {frozenset(self.states[0].items()): 0}
        self.moves: list[dict[str, int]] = [{}]

    def _with_missing_letters(self, state: dict[int, int]) -> dict[int, int]:
        todo = list(state.items())
        while todo:
            node, spent = todo.pop()
            if spent < self.edits:
                for child in self.children[node].values():
                    if state.get(child, self.edits + 1) > spent + 1:
                        state[child] = spent + 1
                        todo.append((child, spent + 1))
        return state

    def _move(self, number: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, spent in self.states[number].items():
            steps = [(child, spent + (c != letter)) for c, child in self.children[node].items()]
            for to, cost in [*steps, (node, spent + 1)]:
                if cost <= min(self.edits, after.get(to, self.edits)):
                    after[to] = cost
        key = frozenset(self._with_missing_letters(after).items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[number][letter] = self.numbers[key]
        return self.numbers[key]

    def form(self, word: str) -> str | None:
        """What of ``word`` matches an entry: the word, or the longest beginning (with ``*``) that matches a stem."""
        number, found = 0, None
        for k, letter in enumerate(word, 1):
            to = self.moves[number].get(letter)
            number = self._move(number, letter) if to is None else to
            state = self.states[number]
            if not state:
                return found
            if not self.stem_ends.isdisjoint(state):
                found = word[:k] + "*"
        return found if self.word_ends.isdisjoint(self.states[number]) else word

    def matches(self, word: str) -> bool:
        return self.form(word) is not None


@dataclass
class ToxicityModel:
    """What scoring needs: lexicon entries, forms that only look misspelt, and the weights."""

    entries: list[str]
    exceptions: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=_PRIOR.tolist)


class Scorer:
    """Scores single texts with a model; remembers what kind of hit a word is.

    Misspelt hits go by the form that :meth:`LexiconAutomaton.form` returns, so that all words with one
    beginning are excused together.
    """

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.plain = LexiconAutomaton(model.entries, 0)
        self.misspelt = LexiconAutomaton(model.entries, 1)
        self.seen: dict[str, int] = {}

    def kind(self, word: str) -> int:
        """2 for a lexicon entry, 1 for a misspelt one, else 0."""
        if self.plain.matches(word):
            return 2
        form = self.misspelt.form(word)
        return int(form is not None and form not in self.model.exceptions)

    def found(self, words: Iterable[str]) -> list[str]:
        """The different ones among lower-case words that are hits."""
        words = set(words)
        if len(self.seen) > _CACHED_WORDS:
            self.seen = {}
        for word in words.difference(self.seen):
            self.seen[word] = self.kind(word)
        return [w for w in words if self.seen[w]]

    def hits(self, text: str | None) -> tuple[int, int, int, int, list[str]]:
        """Numbers of plain, misspelt and quoted hits and of all words, and the misspelt forms."""
        lower = (text or "").lower()
        words = _WORDS(lower)
        found = self.found(words)
        if not found:
            return 0, 0, 0, len(words), []
        counts = [0, 0, 0]
        for hit in re.finditer(rf"\b(?:{'|'.join(sorted(map(re.escape, found)))})\b", lower):
            counts[2 if is_quoted(lower, hit.start(), hit.end()) else 2 - self.seen[hit[0]]] += 1
        return counts[0], counts[1], counts[2], len(words), [self.misspelt.form(w) for w in found if self.seen[w] == 1]

    def score(self, text: str | None) -> float:
        z = float(np.dot(self.model.weights, _features(*self.hits(text)[:4])))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the passage stands in quotation marks within its line, or next to a reporting word."""
    before = text[max(0, start - 12 * CONTEXT_WORDS) : start].rpartition("\n")[2]
    after = text[end : end + 12 * CONTEXT_WORDS].partition("\n")[0]
    opened = sum(c in QUOTES for c in before) % 2 == 1 and any(c in QUOTES for c in after)
    near = _WORDS(before)[-CONTEXT_WORDS:] + _WORDS(after)[:CONTEXT_WORDS]
    return opened or not REPORTING.isdisjoint(near)


def _features(plain: int, misspelt: int, quoted: int, words: int) -> list[float]:
    share = 100 * (plain + misspelt) / max(LEAST_LENGTH, words)
    return [1.0, math.log1p(plain), math.log1p(misspelt), math.log1p(quoted), math.log1p(share)]


def _signature(text: str | None) -> list[int]:
    """Hashes of which near copies share most: in each residue class, the lowest of all five-word runs."""
    words = (text or "").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 5])) >> 1 for k in range(max(1, len(words) - 4))]
    whole = xxhash.xxh64_intdigest(text or "") >> 1
    return [min((h for h in hashes if h % SIGNATURES == k), default=whole) for k in range(SIGNATURES)]


def _sample(df: DataFrame, id_col: str, text_col: str, labels: DataFrame) -> DataFrame:
    """Texts of up to ``SAMPLE_PER_CLASS`` labelled ids of each class, without near copies."""
    ids = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("id")
    known = ids.agg(F.max("toxic").alias("toxic")).withColumn("order", F.xxhash64("id"))
    chosen = [known.where(F.col("toxic") == k).orderBy("order").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    few = F.broadcast(chosen[0].union(chosen[1]))
    signature = F.pandas_udf(lambda texts: texts.map(_signature), "array<long>")
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(few, "id").select("text", "toxic")
    rows = materialize(rows.withColumn("signature", signature("text")), "labelled")
    # Many copies of one text would make all its words look toxic.
    for k in range(SIGNATURES):
        rows = rows.withColumn("same", F.col("signature")[k]).dropDuplicates(["same", "toxic"])
    return materialize(rows.select("text", "toxic"), "labelled")


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a word or a word with a given beginning."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = {w for w in _WORDS((text or "").lower()) if len(w) >= SHORTEST_STEM}
            stems = {w[:k] + "*" for w in words for k in range(SHORTEST_STEM, min(len(w), LONGEST_STEM + 1))}
            counts[toxic].update(words | stems)
    # Only what toxic texts use can become an entry; clean counts of other terms are never needed.
    for toxic in (1, 0):
        yield pd.DataFrame({"term": list(counts[toxic]), "toxic": toxic, "n": list(counts[toxic].values())})


def choose_entries(terms: Iterable[tuple[str, int, int]], toxic_texts: int, clean_texts: int) -> list[str]:
    """Lexicon entries from (term, toxic texts, clean texts) counts.

    A term has to be far more common in toxic texts, beyond what chance gives among so many terms. A
    stem gives way to a longer term that covers almost the same texts, and a term to its stem.
    """
    terms = list(terms)
    share = toxic_texts / max(1, toxic_texts + clean_texts)
    surprise = math.log(2 * len(terms) + 2)
    strong = {
        term: n
        for term, n, clean in terms
        if n * math.log(1 / share) - clean * math.log(LEAST_RATIO) >= surprise
        and n * clean_texts >= LEAST_RATIO * clean * toxic_texts
    }
    longest: dict[str, int] = {}
    for term, n in strong.items():
        stem = term.removesuffix("*")
        for k in range(SHORTEST_STEM, len(stem) + (not term.endswith("*"))):
            longest[stem[:k]] = max(longest.get(stem[:k], 0), n)
    chosen: set[str] = set()
    for term in sorted(strong, key=lambda t: (len(t.removesuffix("*")), t)):
        stem = term.removesuffix("*")
        replaced = term.endswith("*") and longest.get(stem, 0) >= 0.95 * strong[term]
        covered = any(stem[:k] + "*" in chosen for k in range(SHORTEST_STEM, len(stem) + 1))
        if not replaced and not covered:
            chosen.add(term)
    return sorted(chosen)


def fit_weights(rows: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps, drawn towards the prior weights where labels say little."""
    weights, pull = _PRIOR.copy(), np.eye(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (p - toxic) + pull @ (weights - _PRIOR)
        weights -= np.linalg.solve((rows.T * (p * (1 - p))) @ rows + pull, gradient)
    return weights.tolist()


def _ordinary_forms(df: DataFrame, text_col: str, model: ToxicityModel) -> frozenset[str]:
    """Misspelt forms that the texts of ``df`` use as words of their own.

    Abuse seldom comes alone: misspelt insults stand beside other hits, ordinary words do not.
    """

    def count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, texts, alone = Scorer(model), Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                found = scorer.found(_WORDS((text or "").lower()))
                forms = {scorer.misspelt.form(w) for w in found if scorer.seen[w] == 1}
                texts.update(forms)
                if len(found) == 1:
                    alone.update(forms)
        if texts:
            yield pd.DataFrame([(f, n, alone[f]) for f, n in texts.items()], columns=["form", "n", "alone"], dtype=object)

    counted = df.select(F.col(text_col).alias("text")).mapInPandas(count_forms, "form string, n long, alone long")
    used = counted.groupBy("form").agg(F.sum("n").alias("n"), F.sum("alone").alias("alone"))
    # Few forms lie within one edit of an entry, however large the corpus.
    ordinary = used.where((F.col("alone") >= LEAST_USES) & (F.col("alone") >= HARMLESS_SHARE * F.col("n")))
    return frozenset(r.form for r in ordinary.select("form").collect())


def learn_toxicity(df: DataFrame, id_col: str, text_col: str, labels: DataFrame) -> ToxicityModel:
    """Learns lexicon entries and weights from the texts that ``labels`` (id and ``toxic``) marks.

    Uses at most ``SAMPLE_PER_CLASS`` texts of each class, picked by the hash of their id. NULL labels
    are ignored; of contradicting labels toxic wins. Without labels, the known insults and prior
    weights remain. Which words only look misspelt is counted over all texts of ``df``.
    """
    sample = _sample(df, id_col, text_col, labels)
    texts = dict(sample.groupBy("toxic").count().collect())
    counted = sample.select("text", "toxic").mapInPandas(_count_terms, "term string, toxic int, n long")
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    # Terms of toxic texts number a few hundred thousand for a full sample, most of them rare.
    terms = counted.groupBy("term").agg(of(1).alias("toxic"), of(0).alias("clean")).where("toxic >= 4 and toxic > clean")
    rows = [tuple(r) for r in terms.collect()]
    known = {r[0]: r[1] for r in counted.where(F.col("term").isin(KNOWN_INSULTS) & (F.col("toxic") == 0)).groupBy("term").agg(F.sum("n")).collect()}
    learned = choose_entries(rows, texts.get(1, 0), texts.get(0, 0)) if texts.get(1) else []
    model = ToxicityModel(sorted({*learned, *(w for w in KNOWN_INSULTS if not known.get(w))}))

    def count_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            hits = pd.DataFrame([scorer.hits(t) for t in batch["text"]], columns=["plain", "misspelt", "quoted", "length", "words"])
            yield hits.assign(toxic=batch["toxic"].to_numpy())

    hits = sample.mapInPandas(count_hits, "plain int, misspelt int, quoted int, length int, words array<string>, toxic int").collect()
    # What clean texts use is no misspelling.
    model.exceptions = frozenset(w for r in hits if not r.toxic for w in r.words)
    model.exceptions |= _ordinary_forms(df, text_col, model)
    if not hits:
        return model
    left = [0 if model.exceptions.issuperset(r.words) else r.misspelt for r in hits]
    rows = [(_features(r.plain, n, r.quoted, r.length), r.toxic) for r, n in zip(hits, left, strict=True)]
    # Labelled texts hold too few misspellings to weigh them, so toxic texts also count as misspelt throughout.
    rows += [(_features(0, r.plain + n, r.quoted, r.length), 1) for r, n in zip(hits, left, strict=True) if r.toxic]
    features, toxic = zip(*rows, strict=True)
    model.weights = fit_weights(np.array(features), np.array(toxic, dtype=float))
    return model


def with_toxicity(df: DataFrame, text_col: str, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Adds ``name``: a score from 0 to 1 for the whole text, higher for more likely toxic.

    NULL and empty texts get the score of a text without hits. Rows are neither dropped nor shuffled.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    made: list[Scorer] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Scorer(sent.value))
        return pd.Series([made[0].score(t) for t in texts], dtype="float64")

    return df.withColumn(name, score(F.col(text_col)))


def drop_toxic(df: DataFrame, text_col: str, model: ToxicityModel) -> DataFrame:
    """The rows of ``df`` whose text scores below ``TOXIC_FROM``."""
    plain = df.toDF(*[f"c{k}" for k in range(len(df.columns))])
    scored = with_toxicity(plain, f"c{df.columns.index(text_col)}", model, "score")
    return scored.where(F.col("score") < TOXIC_FROM).select(*plain.columns).toDF(*df.columns)
