"""Text quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Each text gets a few measures. Their distribution is summarised per language and source in quantile
sketches, which merge: small sources fall back on the merged sketch of their language, and small
languages on that of the corpus. The thresholds read from the sketches are joined back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import let
from quayside.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SHORTEST = 10
MOST_REPEATED_PERCENT = 20
#: Sketches of fewer texts say too little about the tails of a distribution.
LEAST_TEXTS = 500
#: A measure fails beyond the quartiles by so many times their distance, and by the slack at least.
SPREAD = 4.0
#: Each measure and its slack.
MEASURES = {"word_length": 3.0, "symbol_share": 0.1, "dup_line_share": 0.1, "repeat_share": 0.1}


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""
    positions = F.sequence(F.lit(0), F.size(words) - WINDOW)
    window = lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at"))

    def repeats(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted.
        same = lambda i, k: F.get(ordered, i + k)["hash"].eqNullSafe(F.get(ordered, i)["hash"])
        return F.array_sort(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: same(i, -1) | same(i, 1)),
                lambda i: F.get(ordered, i)["at"],
            )
        )

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = lambda found: F.aggregate(
        found,
        start,
        lambda s, at: F.struct(
            (s["n"] + at + WINDOW - F.greatest(s["end"], at)).alias("n"), (at + WINDOW).alias("end")
        ),
        lambda s: s["n"],
    )
    counted = let(F.array_sort(F.transform(positions, window)), lambda ordered: covered(repeats(ordered)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; NULL has no words.

    ``n_words`` (runs without ASCII white space), ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``.
    """
    whole = F.coalesce(text, F.lit(""))
    spaces = " \t\n\x0b\x0c\r"
    words = F.array_remove(F.split(F.translate(whole, spaces, " " * len(spaces)), " "), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, spaces, "")) > 0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(whole, spaces, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, _repeated_words).cast("long").alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
    )


def _ranges(measured: DataFrame) -> DataFrame:
    """Per language and source the usual range of each measure, ``low`` and ``high``."""
    names = list(MEASURES)
    by_source = materialize(
        measured.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]),
        "sketches",
    )
    merged = lambda df: df.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])
    by_lang = merged(by_source.groupBy("lang")).select(F.col("lang").alias("_lang"), F.struct("n", *names).alias("in_lang"))
    overall = merged(by_source.groupBy()).select(F.struct("n", *names).alias("in_all"))
    enough = lambda level: F.when(F.col(f"{level}.n") >= LEAST_TEXTS, F.col(level))
    own = F.when(F.col("n") >= LEAST_TEXTS, F.struct("n", *names))
    chosen = (
        by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
        .crossJoin(F.broadcast(overall))  # one row
        .select("lang", "source", F.coalesce(own, enough("in_lang"), F.col("in_all")).alias("s"))
    )

    def bounds(measure: str) -> Column:
        q1, q3 = (F.kll_sketch_get_quantile_double(F.col(f"s.{measure}"), F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(MEASURES[measure]), SPREAD * (q3 - q1))
        return F.struct((q1 - reach).alias("low"), (q3 + reach).alias("high")).alias(measure)

    return chosen.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *map(bounds, names))


def judge_quality(df: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """One row per input row: its id, the counts of :func:`text_measures`, ``base_failed`` and ``kept``.

    A text fails outright with fewer than ten words or if over a fifth of its words repeat. Any other
    is kept unless a measure lies far outside the usual range of its language and source. NULL
    languages and sources are groups like any other. One repeated line is no sign of junk yet: it and
    its share of the words are left out of the measures, which matters in texts of few lines only. Repeated rows are judged alike, and an empty
    table gives an empty result. Texts never leave the scan: sketches and joins see numbers only.
    """
    m = F.col("m")
    share = lambda part, total: F.coalesce(m[part] / F.nullif(m[total], F.lit(0)), F.lit(0.0))
    few = m["n_words"] < SHORTEST
    one_line = F.when(m["n_dup_lines"] > 0, 1 / m["n_lines"]).otherwise(0.0)
    measured = materialize(
        df.select(
            F.col(id_col).alias("id"),
            F.col(lang_col).alias("lang"),
            F.col(source_col).alias("source"),
            text_measures(F.col(text_col)).alias("m"),
        ).select(
            "id",
            "lang",
            "source",
            "m.*",
            (few | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])).alias("base_failed"),
            share("word_chars", "n_words").alias("word_length"),
            share("n_symbols", "word_chars").alias("symbol_share"),
            (share("n_dup_lines", "n_lines") - one_line).alias("dup_line_share"),
            # A line and its copy both count as repeated words.
            F.greatest(share("n_repeat_words", "n_words") - 2 * one_line, F.lit(0.0)).alias("repeat_share"),
        ),
        "measures",
    )
    ranges = _ranges(measured)
    usual = F.lit(True)
    for name in MEASURES:
        usual &= measured[name].between(ranges[name]["low"], ranges[name]["high"])
    same = measured["lang"].eqNullSafe(ranges["_lang"]) & measured["source"].eqNullSafe(ranges["_source"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.join(ranges, same, "left").select(
        F.col("id").alias(id_col), *counts, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")
    )
