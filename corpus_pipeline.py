"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All stages but the last preserve the document schema.
The first stage drops null and empty texts and the third drops duplicate rows; empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from chartledger.llm.bpe import Vocabulary, encode_texts
from chartledger.llm.decontamination import drop_contaminated, find_contamination
from chartledger.llm.frames import WORD_PATTERN, pack_rows, unpack_rows
from chartledger.llm.inputs import read_benchmark, read_documents
from chartledger.llm.jobs import RANKS_FILE
from chartledger.llm.line_dedup import remove_repeated_lines
from chartledger.llm.quality_rules import flag_quality_by_host, measure_documents
from chartledger.llm.simhash import drop_near_duplicates
from chartledger.sources.scratch import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or from a host where most documents fail a quality rule."""
    metrics_df = measure_documents(pack_rows(docs, "source", "text")).drop("text")
    return unpack_rows(flag_quality_by_host(metrics_df).where("kept"), [])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of repeated line spans, update ``n_chars`` and drop documents left with no words."""
    deduplicated_df = remove_repeated_lines(pack_rows(docs, "doc_id", "text"))
    has_removed_lines = size("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
    remaining_df = deduplicated_df.where(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    return unpack_rows(remaining_df.withColumn("n_chars", n_chars), ["text", "n_chars"])


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item in ``sf_dir``."""
    return drop_contaminated(
        docs, find_contamination(docs, read_benchmark(spark, sf_dir))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count, using the vocabulary in ``TOKENIZER_DIR``."""
    encoded_df = encode_texts(docs, Vocabulary.from_file(RANKS_FILE))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
