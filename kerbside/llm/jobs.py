"""Jobs that run each corpus operator on the ``documents`` table in a data directory.

Jobs return checksums in place of large operator outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.class_model import fit_class_model, score_documents
from kerbside.llm.corpus import read_documents
from kerbside.llm.encoding import resolve_tokenizer_path
from kerbside.llm.exact_duplicates import find_exact_duplicates
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.packing import tokenize_into_pieces, pack_pieces
from kerbside.llm.personal_data import BASE_KINDS, find_personal_data
from kerbside.llm.quality_rules import BASE_POLICY, apply_policy, write_quality_metrics
from kerbside.llm.repeated_spans import remove_repeated_spans
from kerbside.llm.sentence_pieces import encode_pieces
from kerbside.llm.sketching import SimilarityConfig
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.workspace import new_work_dir

SEQUENCE_TOKENS = 1024


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and return a summary row per document."""
    token_dir = output_dir or new_work_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        read_documents(spark, data_dir), token_dir, tokenizer_path, end_id=1
    )
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using an 85% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into checksummed pieces that fit in a sequence."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id=2, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences and return each piece's sequence and position."""
    pieces = build_training_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id per group as kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir), output_dir)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's main quality metrics and its base and prose policy results."""
    return apply_policy(
        write_quality_metrics(read_documents(spark, data_dir), output_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (BASE_POLICY.broken_rules() != 0).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir), window_words=35)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class model with about a seventh of the documents held out, then score all documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_class_model(docs.filter(~is_held_out))
    return score_documents(model, docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
