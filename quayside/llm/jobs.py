"""Runnable corpus jobs: each applies one operator to a folder of tables and returns its result.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn,
role, text) and ``embeddings`` (vec_id, embedding). Long results such as token ids or spans are returned as digests, so that runs can
be compared cheaply; call the operators themselves for the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    html_text,
    license_scan,
    neighbours,
    phrases,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from quayside.session import scratch_path
from quayside.sources.tables import table

SHARDS = 16


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash: four-word shingles, up to four differing bits."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), "doc_id", "text", 4, 4)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document, and how many of them look live.

    A document counts as a repository of its own and its source as the owner.
    """
    found = secret_scan.find_secrets(table(spark, folder, "documents"), "doc_id", "text", "doc_id", "source")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(of_kind, secret_scan.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to sixteen shards with near-equal bytes, each row with its place in its shard."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = sharding.assign_shards(sized, "size", ["doc_id", "text_crc32"], SHARDS, scratch_path(spark, "slot-map"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests of ids and bytes."""
    coded = byte_bpe.BpeColumns(spark).round_trip(F.col("text"))
    return table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """A fixed third of all documents, whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = table(spark, folder, "labels").where(~_held_out())
    return toxicity.learn_toxicity(docs, "doc_id", "text", labels)


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = table(spark, folder, "documents")
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), "text", _toxicity_model(spark, docs, folder), "score")
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages, "html", "url").withColumn("n_chars", F.length("text").cast("long"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    known = license_scan.known_licenses(spark)
    return license_scan.find_licenses(table(spark, folder, "documents"), "doc_id", "text", known)


def chats(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back, as digests of turns and trained text."""
    formatted = chat_format.format_conversations(conversations, "conv_id", "turn", "role", "text")
    read = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted"))).withColumn(
        "trained", chat_format.trained_text(F.col("formatted"), chat_format.loss_spans(F.col("formatted")))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with thresholds per language and source."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), "doc_id", "text", "lang", "source")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, "text", table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    found = neighbours.nearest_neighbours(vectors, "vec_id", "embedding", "vec_id % 100 = 0", k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language: phrases of up to four words that occur thirty times."""
    return phrases.find_collocations(table(spark, folder, "documents"), "text", "lang")


# Stages of the corpus pipeline: each takes the documents that the one before left.


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score as not toxic, by a model learned from the folder's labels."""
    return toxicity.drop_toxic(docs, "text", _toxicity_model(spark, docs, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", 4, 4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that repeat no passage of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, "text", table(spark, folder, "benchmark"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs, "text", "doc_id", "source")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids in place of the text, and whether the ids decode to it (``restored``)."""
    coded = byte_bpe.BpeColumns(spark).round_trip(F.col("text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "lang", "source", "text", coded.alias("coded")).select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == text).alias("restored"),
    )
