"""Licence texts and notices in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the holder's name. All
of that is normalised away, so that equal licences have equal digests, and a hash join with the
digests of known texts finds them. Compared are entire texts, wherever they stand: a known text is
found if a run of whole lines equals it, be it the whole document, a paragraph after a heading, or
the comment above some code. Where a run may begin is told by its first words, and how far it goes by
the length of the known texts that begin so. Only these runs are digested.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.expressions import let
from quayside.session import materialize

#: Spellings that mean the same: pattern, canonical form. They apply to lower-cased text.
EQUIVALENT = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("https://", "http://"),
    ("version ", "v"),
    ("©", "(c)"),
]

#: A canonical line that only names a holder: "copyright c 2020 a person", "c 2020 a person".
COPYRIGHT_LINE = r"^(copyright )?(c )?[0-9]{4}( |$)|^copyright c "

#: Words by which the beginning of a known text is recognised.
OPENING_WORDS = 3
#: Known texts that one search can take.
MOST_KNOWN = 10_000
_RUNS = "array<struct<digest:string,whole:boolean>>"

#: Licence id and a text or notice that declares it, from the data file. Callers may bring a longer list.
KNOWN_TEXTS = [
    (known["license"], known["text"])
    for known in map(json.loads, files("quayside.llm").joinpath("license_texts.jsonl").read_text("utf-8").split("\n")[:-1])
]


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN_TEXTS, "license string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; blank lines and copyright lines become empty."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for spelling, canonical in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(canonical))
    words = F.trim(F.regexp_replace(F.regexp_replace(plain, r"[\p{Punct}\p{IsPunctuation}\x00-\x09\x0b-\x1f]+", " "), " {2,}", " "))
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.transform(lines, lambda line: F.when(line.rlike(COPYRIGHT_LINE), F.lit("")).otherwise(line))


def _text_lines(text: Column) -> Column:
    """The canonical lines that hold any words."""
    return F.array_remove(canonical_lines(text), "")


def _opening(lines: Column, at: Column) -> Column:
    """Hash of the first words from line ``at`` on; as each line has a word, as many lines hold them."""
    return F.xxhash64(F.substring_index(F.array_join(F.slice(lines, at + 1, OPENING_WORDS), " "), " ", OPENING_WORDS))


def _runs(lines: Column, lengths: dict[int, list[int]]) -> Column:
    """Digests of the runs of whole lines that begin like a known text and are as long as it.

    ``lengths`` gives the lengths of known texts by the hash of their first words.
    """
    if not lengths:
        return F.array().cast(_RUNS)
    by_opening = F.create_map(*[F.lit(x) for opening in lengths for x in (opening, lengths[opening])])
    openings = F.transform(lines, lambda _, at: F.struct(at.alias("at"), _opening(lines, at).alias("opening")))
    begins = F.filter(openings, lambda o: o["opening"].isin(*lengths))

    def of_length(at: Column, length: Column) -> Column:
        # A run of so many characters has fewer lines than that; the next character tells whether its last line is whole.
        text = F.substring(F.array_join(F.slice(lines, at + 1, length), "\n"), F.lit(1), length + 1)
        ends = (F.length(text) == length) | (F.substring(text, length + 1, F.lit(1)) == "\n")
        digest = F.sha2(F.translate(F.substring(text, F.lit(1), length), "\n", " "), 256)
        whole = (at == 0) & (F.length(F.array_join(lines, " ")) == length)
        return F.when(ends & (F.length(text) >= length), F.struct(digest.alias("digest"), whole.alias("whole")))

    runs = F.transform(begins, lambda b: F.transform(by_opening[b["opening"]], lambda n: of_length(b["at"], n)))
    return F.array_distinct(F.array_compact(F.flatten(runs))).cast(_RUNS)


def find_licenses(df: DataFrame, id_col: str, text_col: str, known: DataFrame) -> DataFrame:
    """One row per input row: its id, ``licenses`` and ``whole_text``.

    ``licenses`` lists the ids of all known texts (columns ``license`` and ``text`` of ``known``) that
    equal a run of whole lines of the document, sorted and distinct; ``whole_text`` says whether the
    document is nothing but a known text. NULL and blank texts hold none, as do known texts that are
    blank. Repeated rows are treated alike, and an empty table gives an empty result.

    ``known`` may hold up to ``MOST_KNOWN`` texts, as their digests are sent to every task; more raise
    a ``ValueError``. The documents themselves are never shuffled.
    """
    lines = _text_lines(F.col("text"))
    listed = materialize(
        known.select("license", let(lines, lambda x: F.struct(F.array_join(x, " ").alias("text"), _opening(x, F.lit(0)).alias("opening"))).alias("k"))
        .where("k.text <> ''")
        .select("license", F.sha2("k.text", 256).alias("digest"), F.length("k.text").alias("length"), "k.opening")
        .distinct(),
        "known-licenses",
    )
    outline = listed.select("opening", "length").distinct().limit(MOST_KNOWN + 1).collect()
    if len(outline) > MOST_KNOWN or listed.count() > MOST_KNOWN:
        raise ValueError(f"More than {MOST_KNOWN} known texts")
    lengths: dict[int, list[int]] = {}
    for r in outline:
        lengths.setdefault(r["opening"], []).append(r["length"])
    runs = let(_text_lines(F.col(text_col)), lambda x: _runs(x, lengths))
    stored = materialize(
        df.select(F.col(id_col).alias("id"), runs.alias("runs")).withColumn("row", F.monotonically_increasing_id()), "licenses"
    )
    found = (
        stored.select("row", F.explode("runs").alias("run"))
        .select("row", "run.*")
        .join(F.broadcast(listed.select("license", "digest")), "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text"))
    )
    none = stored.where(F.size("runs") == 0).select("id", F.array().cast("array<string>"), F.lit(False))
    some = stored.where(F.size("runs") > 0).join(found, "row", "left")
    some = some.select("id", F.coalesce("licenses", F.array().cast("array<string>")), F.coalesce("whole_text", F.lit(False)))
    return none.union(some).toDF(id_col, "licenses", "whole_text")
