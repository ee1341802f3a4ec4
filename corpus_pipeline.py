"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the `documents` schema. Null text is treated as an empty string, and empty
input produces empty output. See the operator docstrings for how null ids, ties and duplicate rows
are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfcast.llm import queries
from shelfcast.llm.corpus import wrap_rows, read_documents, unwrap_rows
from shelfcast.llm.quality_rules import filter_by_policy
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.session import build_session
from shelfcast.storage.folders import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the default quality policy, including empty documents."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest id in each cluster."""
    return find_near_duplicates(docs).keep_one_per_group()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified documents.

    Widely copied example secrets are not redacted. No rows are dropped.
    """
    wrapped_df = wrap_rows(docs, {name: name for name in ("doc_id", "source", "text")})
    updated_row = col("_row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("IF(text <=> _row.text, _row.n_chars, length(text))")
        updated_row = updated_row.withField("n_chars", n_chars)
    return unwrap_rows(
        queries.scan_by_source(wrapped_df).redact().select(updated_row.alias("_row"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return queries.standard_mix(docs).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into 2,048-token sequences."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Rerunning with the same `out_dir` resumes after the last completed stage.
    """
    output_folder = Folder.for_job(spark, out_dir, "corpus_pipeline")
    output_folder.pin_settings(
        {"data_dir": sf_dir, "stages": [name for name, _ in STAGES]}
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = (output_folder / name).read_or_write(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="where each stage's result is kept")
    arguments = parser.parse_args()
    run_pipeline(
        build_session("corpus_pipeline"), arguments.data_dir, arguments.out_dir
    )
