"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenise raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.farelake.pii.secret=KEY \\
        corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage is materialised as Parquet,
so executor loss only recomputes part of one stage, and an interrupted run resumes at the first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import bpe, decontamination, jaccard_join, quality
from farelake.llm.pii.replacement import replace_personal_data
from farelake.llm.queries import read_table, get_pseudonymisation_key
from farelake.session import build_session
from farelake.sources.locations import Location
from farelake.workspace import new_workspace_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates, and recompute ``n_chars`` if present."""
    pseudonymised_df = replace_personal_data(
        docs, get_pseudonymisation_key(spark), report=False
    )
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and record in ``lossless`` whether decoding reproduces the text."""
    encoded_df = bpe.with_decoded_text(bpe.with_token_ids(docs))
    is_lossless = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii_surrogates", pseudonymise),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subfolder of ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
    Completed stages are skipped, so use a new folder for new data. Existing output is never overwritten.
    """
    output = Location(spark, output_dir or new_workspace_path(spark, "corpus-pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.exists(name):
            staging_path = f"_attempts/{name}-{len(output.glob(f'_attempts/{name}-*'))}"
            stage(spark, docs, sf_dir).write.parquet(f"{output.url}/{staging_path}")
            output.move(staging_path, name)
        docs = spark.read.parquet(output.pattern(name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table for each stage")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.data_dir, args.output_dir)
    doc_count, token_count = encoded_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()
