"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Results are
checkpointed to Parquet, so a stage never recomputes an earlier one. Every stage except the last
preserves its input columns. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
``doc_id``, and every stage accepts an empty table.

Run it with ``spark-submit corpus_pipeline.py <data dir> <output dir>``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.corpus import filter_documents, deduplicate_by_id, read_documents
from kerbside.llm.exact_duplicates import find_exact_duplicates
from kerbside.llm.jobs import SEQUENCE_TOKENS, build_training_pieces
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.packing import assemble_sequences, pack_pieces
from kerbside.llm.personal_data import redacted
from kerbside.llm.quality_rules import apply_policy, write_quality_metrics
from kerbside.llm.resuming import bind_folder_to_source, read_or_compute_table
from kerbside.llm.sketching import SimilarityConfig
from kerbside.session import build_session
from kerbside.workspace import new_work_dir

log = logging.getLogger("kerbside.corpus_pipeline")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including null and empty texts."""
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, apply_policy(write_quality_metrics(docs)))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their 5-word shingles, keeping the smallest id.

    Blank texts are always kept.
    """
    docs = deduplicate_by_id(docs)
    return filter_documents(
        docs, find_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type and update ``n_chars`` for changed texts. Null text stays null."""
    updates = {"text": redacted(F.col("text"))}
    if "n_chars" in docs.columns:
        new_length = F.length(updates["text"]).cast(docs.schema["n_chars"].dataType)
        is_changed = updates["text"] != F.col("text")
        updates["n_chars"] = F.when(is_changed, new_length).otherwise(F.col("n_chars"))
    return deduplicate_by_id(docs).withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing results to ``output_dir``.

    A rerun with the same ``output_dir`` resumes after the last completed stage. It fails if the
    source documents have changed in the meantime.
    """
    docs = read_documents(spark, sf_dir)
    if output_dir:
        bind_folder_to_source(output_dir, docs)
    checkpoint_dir = output_dir or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = read_or_compute_table(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        log.info("Rows after %s: %d", name, docs.count())
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean, deduplicate and pack a corpus, and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument(
        "output_dir", help="receives each stage's table; give it again to resume"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)

    spark = build_session(options.master)
    pieces = run(spark, options.data_dir, options.output_dir)
    read_or_compute_table(
        spark, f"{options.output_dir}/sequences", partial(assemble_sequences, pieces)
    )


if __name__ == "__main__":
    main()
