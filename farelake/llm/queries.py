"""Predefined queries that apply each operator to a full table in a data directory.

Queries that write files use a new workspace under ``spark.checkpoint.dir`` and report on the data they read back.
"""

import logging
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licences,
    quality,
    token_files,
)
from farelake.llm.pii.replacement import replace_personal_data
from farelake.llm.warc import reader, writer
from farelake.sources.locations import escape_glob
from farelake.sources.tables import get_table_path
from farelake.workspace import materialise, new_workspace_path

END_OF_DOCUMENT_ID = 0
SURROGATE_KEY_CONF = "spark.farelake.pii.secret"
DEMO_SURROGATE_KEY = "not a secret"

log = logging.getLogger(__name__)


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference SQL that tests compare a query against. Only queries expressible in SQL have one."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from ``data_dir``: ``documents``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(escape_glob(get_table_path(data_dir, name)))


def get_pseudonymisation_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or the demo key if unset. Spark redacts this config in logs by name."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s isn't set, so stand-ins come from a public key; don't publish them",
            SURROGATE_KEY_CONF,
        )
    return (key or DEMO_SURROGATE_KEY).encode()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files and read back each one's offset, token count and token id checksum."""
    output_dir = new_workspace_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, end_id=END_OF_DOCUMENT_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard similarity threshold of 0.8."""
    return jaccard_join.similarity_classes(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "n_links", "class_size")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages and read back each page's record type, payload size and payload SHA-1."""
    output_dir = new_workspace_path(spark, "web-archive")
    writer.write_packages(read_table(spark, data_dir, "pages"), output_dir)
    page_id = F.col("headers")[writer.PAGE_ID_HEADER.lower()].cast("long")
    records_df = reader.read_records(reader.read_index(spark, output_dir)).select(
        "record_type",
        "payload_digest",
        page_id.alias("page_id"),
        page_id.alias("stored_with"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    return reader.resolve_revisits(
        materialise(records_df), ["stored_with", "payload_bytes", "sha1"]
    ).select(
        "page_id",
        "payload_bytes",
        F.col("sha1").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored_with")).alias(
            "refers_to"
        ),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII and credentials replaced by keyed surrogates."""
    pseudonymised_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_pseudonymisation_key(spark)
    )
    return pseudonymised_df.select(
        "doc_id",
        "text",
        "n_replaced",
        F.array_join("replaced_kinds", ",").alias("replaced_kinds"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result, and outlier check for its language and source."""
    quality_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded_df = bpe.with_token_ids(
        read_table(spark, data_dir, "documents"), packed=True
    )
    return bpe.with_decoded_text(encoded_df).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, its Dice similarity to the template, and all licences mentioned."""
    licences_df = licences.with_licences(read_table(spark, data_dir, "documents"))
    return licences_df.select(
        "doc_id", "licence", "dice", F.array_join("licences", ",").alias("licences")
    )
