"""Landing files: discovery, JSON document parsing and Parquet conforming.

Landed content arrives in two shapes, both as DataFrames so every step is a Spark job:

* JSON documents as ``(file_path, body)``: one row per file holding its whole text. Read from files
  with :func:`read_json_bodies` or taken from a table.
* Flat Parquet records as ``(file_path, row_index, booking_id, ..., price)``. Read from files with
  :func:`read_parquet_records` (``_metadata.row_index``) or taken from a table.

Both are flattened to the raw text layout ``(source_file, src_pos, booking_id, ..., price)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.config import (
    BUSINESS_COLUMNS,
    EMPTY_FILE,
    JSON_FIELD_PATHS,
    JSON_RECORD_SCHEMA,
    MALFORMED,
    NO_BOOKINGS_ARRAY,
)

JSON, PARQUET = "json", "parquet"
RECORD_COLUMNS = ["source_file", "src_pos"] + BUSINESS_COLUMNS
#: Spark's JSON reader accepts these two departures from the standard unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Tasks that read the footers of one load's Parquet files.
FOOTER_TASKS = 256
#: Columns of files read with Spark's binary file source.
BINARY_FILES = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


# --- discovery ---------------------------------------------------------------------------------


def file_format(path: Column) -> Column:
    """'json' or 'parquet' from the exact, case-sensitive suffix; NULL for anything else."""
    return F.when(path.endswith(".json"), F.lit(JSON)).when(path.endswith(".parquet"), F.lit(PARQUET))


def loadable_files(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Listing rows a non-recursive scan of ``landing_dir`` would load, with their reader format.

    Kept: paths directly in the folder (no subfolder) whose name ends exactly in '.json' or
    '.parquet' and does not start with '_' or '.'. Folder-style Parquet datasets count as one file;
    zero-byte files count; names with spaces are kept as listed.
    """
    prefix = landing_dir.rstrip("/") + "/"
    path = F.col("file_path")
    name = F.substring(path, len(prefix) + 1, 1 << 30)
    return (
        listing.filter(path.startswith(prefix))
        .withColumn("_name", name)
        .filter(~F.col("_name").contains("/") & ~F.col("_name").startswith("_") & ~F.col("_name").startswith("."))
        .withColumn("format", file_format(path))
        .filter(F.col("format").isNotNull())
        .drop("_name")
    )


def new_files(listing: DataFrame, ledger: DataFrame, landing_dir: str) -> DataFrame:
    """Loadable listing rows not yet recorded in the ledger (exact path match): an anti join."""
    done = ledger.select(F.col("filename").alias("file_path"))
    return loadable_files(listing, landing_dir).join(done, "file_path", "left_anti")


# --- JSON documents ----------------------------------------------------------------------------


def classify_documents(docs: DataFrame) -> DataFrame:
    """Parses each ``(file_path, body)`` once; adds ``elements`` and ``reason``.

    ``elements`` is the 'bookings' array with every element kept as JSON text. ``reason`` is NULL
    for a loadable document, else 'empty_file' (empty body), 'malformed' (not valid JSON) or
    'no_bookings_array' (valid JSON but not an object whose 'bookings' member is an array). An
    empty array is loadable.
    """
    # The body is read as the first of two array elements, so that text after the document shows.
    enveloped = F.concat(F.lit("["), F.col("body"), F.lit(', {"end": true}]'))
    doc = F.from_json(enveloped, "array<struct<bookings: array<string>, end: boolean>>", STRICT_JSON)
    parsed = docs.withColumn("_docs", doc)
    whole = (F.size("_docs") == 2) & F.get("_docs", F.lit(1))["end"]
    elements = F.when(whole, F.get("_docs", F.lit(0))["bookings"])
    # A document that fails the declared schema may still be valid JSON (e.g. 'bookings' holds an
    # object); only then is it worth a second, schema-free parse to tell the two apart.
    value = F.try_parse_json(enveloped)
    valid = F.try_variant_get(value, "$[1].end", "boolean") & F.try_variant_get(value, "$[2]", "variant").isNull()
    reason = (
        F.when(F.col("body") == "", F.lit(EMPTY_FILE))
        .when(elements.isNotNull(), F.lit(None).cast("string"))
        .when(valid, F.lit(NO_BOOKINGS_ARRAY))
        .otherwise(F.lit(MALFORMED))
    )
    return parsed.select(
        *[c for c in docs.columns if c != "body"],
        F.when(reason.isNull(), elements).alias("elements"),
        reason.alias("reason"),
    )


def _dotted(record: Column, path: str) -> Column:
    out = record
    for part in path.split("."):
        out = out.getField(part)
    return out


def explode_records(classified: DataFrame) -> DataFrame:
    """One text row per element of every loadable document, ``src_pos`` its 0-based position.

    Each element is parsed on its own against the declared string-leaf record schema: strings
    keep their exact text, numbers a spelling that reads back to the same value, and a missing
    key, a null or a non-object 'metadata' gives NULL. Extra fields are ignored.
    """
    exploded = classified.filter(F.col("reason").isNull()).select(
        F.col("file_path").alias("source_file"), F.posexplode("elements").alias("src_pos", "_element")
    )
    record = F.from_json("_element", JSON_RECORD_SCHEMA)
    return exploded.withColumn("_r", record).select(
        "source_file",
        F.col("src_pos").cast("bigint").alias("src_pos"),
        *[_dotted(F.col("_r"), p).alias(c) for c, p in JSON_FIELD_PATHS.items()],
    )


def json_records(docs: DataFrame) -> DataFrame:
    """Flattens landed JSON documents ``(file_path, body)`` to raw text records."""
    return explode_records(classify_documents(docs))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """``(file_path, reason)`` of documents a load must refuse."""
    return classify_documents(docs).filter(F.col("reason").isNotNull()).select("file_path", "reason")


# --- Parquet records ---------------------------------------------------------------------------


def _number_text(c: Column) -> Column:
    return c.cast("string")


def conform_parquet_records(rows: DataFrame) -> DataFrame:
    """Conforms flat Parquet rows ``(file_path, row_index, ...)`` to raw text records.

    Numbers become text that reads back to the same value (NaN as 'NaN'); text columns are copied
    exactly; NULL stays NULL.
    """
    return rows.select(
        F.col("file_path").alias("source_file"),
        F.col("row_index").cast("bigint").alias("src_pos"),
        *[
            (_number_text(F.col(c)) if c in ("booking_id", "rating", "price") else F.col(c).cast("string")).alias(c)
            for c in BUSINESS_COLUMNS
        ],
    )


# --- readers for real folders ------------------------------------------------------------------


def _listed_path(path: Column) -> Column:
    """A path as a listing spells it: without the scheme of local files."""
    return F.regexp_replace(path, "^file:/+", "/")


def plain_folder(folder: str) -> str:
    return re.sub("^file:/+", "/", folder).rstrip("/")


def _readable(paths: list[str]) -> list[str]:
    """Paths for Spark's readers, which would take brackets and asterisks in file names for patterns."""
    return [re.sub(r"([][{}*?\\])", r"\\\1", p) for p in paths]


def _entry(path: Column, folder: str) -> Column:
    """The file or folder-style dataset directly in ``folder`` that ``path`` is or lies in."""
    root = plain_folder(folder) + "/"
    inner = F.substring(path, len(root) + 1, 1 << 30)
    return F.concat(F.lit(root), F.substring_index(inner, "/", 1))


def as_listing(found: DataFrame, folder: str) -> DataFrame:
    """``(file_path, is_dir, size_bytes, modified_at)`` from rows of Spark's binary file source.

    A folder-style Parquet dataset is one row with its total size and latest change.
    """
    path = _listed_path(F.col("path"))
    found = found.select(path.alias("path"), _entry(path, folder).alias("file_path"), "length", "modificationTime")
    return found.groupBy("file_path").agg(
        F.bool_or(F.col("path") != F.col("file_path")).alias("is_dir"),
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").alias("modified_at"),
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``folder``, as :func:`as_listing` gives them. Only names and sizes are read.

    Spark leaves out names that begin with '_' or '.'. A folder that is not local must be given with
    its store, such as ``hdfs://host/landing``.
    """
    return as_listing(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(*_readable([folder])), folder)


def read_json_bodies(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_path, body)`` for JSON files, each file read whole as one row.

    Reading whole files keeps parsing under the same declared-schema rules as table input, and
    keeps a malformed file from silently yielding no rows.
    """
    if not paths:
        return spark.createDataFrame([], "file_path STRING, body STRING")
    files = spark.read.format("binaryFile").load(_readable(paths))
    return files.select(_listed_path(F.col("path")).alias("file_path"), F.col("content").cast("string").alias("body"))


def _parquet_columns(path: str) -> str:
    """Names and types of the columns of a Parquet file, or of the first file of a dataset, from its footer."""
    store, path = FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)
    if store.get_file_info(path).type == FileType.Directory:
        inner = store.get_file_info(FileSelector(path, recursive=True))
        path = min(i.path for i in inner if i.type == FileType.File and i.base_name[0] not in "_.")
    with store.open_input_file(path) as file:
        return str(pq.read_schema(file).remove_metadata())


def same_columns(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Groups the paths of Parquet files and datasets by their columns. Tasks open the files, not the driver."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(columns=[_parquet_columns(p) for p in batch["path"]])

    tasks = min(len(paths), FOOTER_TASKS)
    given = spark.createDataFrame([(p,) for p in paths], "path string").repartition(tasks)
    found = given.mapInPandas(read, "path string, columns string").groupBy("columns").agg(F.collect_list("path").alias("paths"))
    return [sorted(r["paths"]) for r in found.collect()]


def read_parquet_records(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """``(file_path, row_index, business columns)`` for flat Parquet files or datasets directly in ``folder``.

    Files may disagree on column types (an integer price in one, a double in another), which makes
    a single merged read fail. Paths with the same columns are read together and cast to text before
    the union. Positions count on through the part files of a dataset, in order of their names.
    """
    out = spark.createDataFrame([], "part STRING, row_index BIGINT, " + ", ".join(f"{c} STRING" for c in BUSINESS_COLUMNS))
    for same in same_columns(spark, paths) if paths else []:
        df = spark.read.option("recursiveFileLookup", True).parquet(*_readable(same))
        columns = [(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in BUSINESS_COLUMNS]
        out = out.unionByName(df.select(F.col("_metadata.file_path").alias("part"), "_metadata.row_index", *columns))
    # One row for each part file, with the number of rows in the parts before it.
    before = Window.partitionBy("file_path").orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    # Paths of rows come percent-encoded, in which a plus sign stands for itself.
    name = _listed_path(F.url_decode(F.replace("part", F.lit("+"), F.lit("%2B"))))
    sizes = out.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn("name", name)
    begins = sizes.withColumn("file_path", _entry(F.col("name"), folder)).select(
        "part", "file_path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")
    )
    return out.join(begins, "part").select("file_path", (F.col("begin") + F.col("row_index")).alias("row_index"), *BUSINESS_COLUMNS)


# --- DuckDB statements of the same rules, over the snapshot tables as views (used by the tests) ---

# Loadable documents and their records. DuckDB keeps a number's spelling as written ('62.90')
# where Spark writes the value's own spelling ('62.9'); both read back to the same number.
LOADABLE_DOCUMENTS_SQL = """
SELECT file_path, body FROM landing_json
WHERE body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.bookings') = 'ARRAY'
"""

JSON_ELEMENTS_SQL = f"""
SELECT file_path AS source_file, unnest(range(len(arr))) AS src_pos, unnest(arr) AS e
FROM (SELECT file_path, json_extract(body, '$.bookings[*]') AS arr FROM ({LOADABLE_DOCUMENTS_SQL}))
"""

SCAN_JSON_BOOKINGS_SQL = f"""
SELECT source_file, src_pos,
  json_extract_string(e, '$.booking_id') AS booking_id, json_extract_string(e, '$.type') AS type,
  json_extract_string(e, '$.location') AS location,
  CASE WHEN json_type(e, '$.metadata') = 'OBJECT' THEN json_extract_string(e, '$.metadata.name') END AS name,
  CASE WHEN json_type(e, '$.metadata') = 'OBJECT' THEN json_extract_string(e, '$.metadata.category') END AS category,
  CASE WHEN json_type(e, '$.metadata') = 'OBJECT' THEN json_extract_string(e, '$.metadata.rating') END AS rating,
  CASE WHEN json_type(e, '$.metadata') = 'OBJECT' THEN json_extract_string(e, '$.metadata.price') END AS price
FROM ({JSON_ELEMENTS_SQL})
"""

SCAN_PARQUET_BOOKINGS_SQL = """
SELECT file_path AS source_file, row_index AS src_pos, CAST(booking_id AS VARCHAR) AS booking_id, type, location,
       name, category, CAST(rating AS VARCHAR) AS rating, CAST(price AS VARCHAR) AS price
FROM landing_rows
"""

LIST_NEW_FILES_SQL = """
SELECT file_path, CASE WHEN suffix(file_path, '.json') THEN 'json' ELSE 'parquet' END AS format, modified_at
FROM landing_listing
WHERE starts_with(file_path, '/data/landing/')
  AND NOT contains(substr(file_path, 15), '/')
  AND (suffix(file_path, '.json') OR suffix(file_path, '.parquet'))
  AND NOT starts_with(substr(file_path, 15), '_') AND NOT starts_with(substr(file_path, 15), '.')
  AND file_path NOT IN (SELECT filename FROM processed_files)
"""

REJECT_MALFORMED_FILES_SQL = f"""
SELECT j.file_path,
  CASE WHEN j.body = '' THEN 'empty_file'
       WHEN NOT json_valid(j.body) THEN 'malformed'
       ELSE 'no_bookings_array' END AS reason
FROM landing_json j JOIN ({LIST_NEW_FILES_SQL}) n ON n.file_path = j.file_path AND n.format = 'json'
WHERE j.file_path NOT IN (SELECT file_path FROM ({LOADABLE_DOCUMENTS_SQL}))
"""
