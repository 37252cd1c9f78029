"""Credentials in texts, told apart from copied examples by how many owners publish them.

Patterns give candidates. A value that many owners publish is a documentation example or a default,
and so is one that two owners publish in many repositories. One that stays with a single owner, or in
few places, looks live. So hashes of all candidates are counted over the whole corpus by distinct
repositories and owners, and the counts decide. Everything is a Spark expression; only the few texts
with candidates take part in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

#: Kind, pattern, and the group that holds the secret itself. The first three are reported wherever
#: they occur; service keys only if their ownership makes them look live.
PATTERNS = [
    (
        "assign",
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0),
    ("hex", r"[0-9a-f]{32,}", 0),
    ("service", r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza|eyJ[A-Za-z0-9_-]{8,}\.eyJ)[A-Za-z0-9_.-]{16,}", 0),
]
BASE_KINDS = ("assign", "access", "hex")
SHORTEST_ASSIGNED = 8
#: A value published by at least so many owners counts as a copied example.
EXAMPLE_OWNERS = 3
#: So does one in at least so many repositories, unless they all belong to one owner.
EXAMPLE_REPOSITORIES = 20
REDACTED = "[SECRET]"

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,secret_start:int,hash:bigint>>"


def _kind_spans(text: Column, number: int) -> Column:
    """Leftmost non-overlapping matches of one pattern with their code-point positions."""
    kind, pattern, group = PATTERNS[number]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their positions.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        match = part["match"]
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(match)
        secret = F.regexp_extract(match, pattern, group) if group else match
        span = F.struct(
            start.alias("start"),
            F.lit(number).alias("kind_no"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            (end - F.length(secret)).alias("secret_start"),
            F.xxhash64(secret).alias("hash"),
        )
        long_enough = F.length(secret) >= SHORTEST_ASSIGNED
        added = F.when(match.isNotNull() & long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), added.cast(_SPANS).alias("spans"))

    found = F.aggregate(parts, empty, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def secret_candidates(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; an empty array for NULL."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_kind_spans(whole, k) for k in range(len(PATTERNS))]))


def _judged(stored: DataFrame, repository: str, owner: str) -> DataFrame:
    """``row`` and ``judged``: the row's spans, each with the owners and repositories of its secret."""
    found = stored.where(F.size("candidates") > 0).select(
        "row", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.explode("candidates").alias("span")
    )
    counts = (
        found.select(F.col("span.hash").alias("hash"), "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    spans = found.select("row", "span", F.col("span.hash").alias("hash")).join(counts, "hash")
    widespread = (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    live = (F.col("owners") < EXAMPLE_OWNERS) & ~widespread
    return spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.*", "owners", "repositories", live.alias("live")))).alias("judged")
    )


def find_secrets(df: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per input row: its id and ``secrets``, an array of spans sorted by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``owners`` and
    ``repositories`` (how many distinct ones publish the value) and ``live``: fewer than
    ``EXAMPLE_OWNERS`` owners, and a single one or fewer than ``EXAMPLE_REPOSITORIES`` repositories. Service keys that are not live are left out. NULL texts are empty. A
    NULL owner or repository counts as one of its own. Repeated rows are all reported and add no
    owner. An empty table gives an empty result.
    """
    narrow = df.select(
        F.col(id_col).alias("id"),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        secret_candidates(F.col(text_col)).alias("candidates"),
    )
    stored = materialize(narrow.withColumn("row", F.monotonically_increasing_id()), "secrets")
    judged = _judged(stored, "repository", "owner")
    joined = stored.where(F.size("candidates") > 0).join(judged, "row")
    none = judged.schema["judged"].dataType
    reported = F.filter("judged", lambda s: s["live"] | s["kind"].isin(*BASE_KINDS))
    return (
        stored.where(F.size("candidates") == 0)
        .select("id", F.array().cast(none).alias("secrets"))
        .union(joined.select("id", reported))
        .withColumnRenamed("id", id_col)
    )


def redact_secrets(df: DataFrame, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """``df`` with every live-looking secret in its texts replaced by ``REDACTED``.

    Copied examples and texts without secrets stay as they are, and no row is dropped. Overlapping
    spans become one mark. NULL texts stay NULL.
    """
    plain = df.toDF(*[f"c{k}" for k in range(len(df.columns))])
    text, repository, owner = (f"c{df.columns.index(c)}" for c in (text_col, repository_col, owner_col))
    stored = materialize(
        plain.withColumn("candidates", secret_candidates(F.col(text))).withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    live = F.filter("judged", lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), span["secret_start"] - state["at"]))
        mark = F.when(span["secret_start"] >= state["at"], F.lit(REDACTED)).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], between, mark).alias("text")
        )

    clean_text = F.aggregate(
        F.array_sort(F.transform(live, lambda s: F.struct(s["secret_start"].alias("secret_start"), s["end"].alias("end")))),
        start,
        step,
        lambda state: F.concat(state["text"], F.substring(F.col(text), state["at"] + 1, F.length(F.col(text)))),
    )
    dirty = stored.where(F.size("candidates") > 0).join(_judged(stored, repository, owner), "row")
    redacted = dirty.withColumn(text, clean_text).select(*plain.columns)
    return stored.where(F.size("candidates") == 0).select(*plain.columns).union(redacted).toDF(*df.columns)
