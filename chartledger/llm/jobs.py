"""Jobs that run each corpus operator over its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from chartledger.functions.columns import aliased_exprs
from chartledger.llm.bpe import Vocabulary, encode_texts
from chartledger.llm.capture_index import index_captures
from chartledger.llm.decontamination import find_contamination, flag_contamination
from chartledger.llm.inputs import read_benchmark, read_documents, read_pages
from chartledger.llm.language_id import fit_language_model, identify_languages
from chartledger.llm.licenses import scan_licenses
from chartledger.llm.line_dedup import remove_repeated_lines
from chartledger.llm.quality_rules import flag_quality_by_host, measure_documents
from chartledger.llm.sharding import assign_shards, add_document_weights
from chartledger.llm.simhash import near_duplicate_groups
from chartledger.llm.substring_dedup import remove_repeated_substrings
from chartledger.llm.warc import read_archives, resolve_revisits, write_archives
from chartledger.operators.sizing import ensure_parallelism
from chartledger.sources.scratch import new_folder_path

SHARD_COUNT = 40
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, data_dir).select("doc_id", "text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by bytes, and report its size and checksum."""
    weighted_docs = add_document_weights(read_documents(spark, data_dir))
    weighted_docs = weighted_docs.select(
        "doc_id",
        "size",
        "n_tokens",
        "text_group",
        *aliased_exprs(text_crc32="crc32(coalesce(text, ''))"),
    )
    return assign_shards(weighted_docs, SHARD_COUNT).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(RANKS_FILE, tokenizer_dir)
    return encode_texts(
        _read_texts(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        *aliased_exprs(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remainder."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *aliased_exprs(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's failure rate and whether it passes the filters."""
    doc_metrics = measure_documents(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return flag_quality_by_host(doc_metrics.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("rule_failed", "host", "host_failure_rate", "host_rejected"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive category and legal sentence ids."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the lines removed from each document."""
    deduplicated = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed_lines", size("removed_lines"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the highest similarity."""
    docs = _read_texts(spark, data_dir)
    return flag_contamination(
        docs, find_contamination(docs, read_benchmark(spark, data_dir))
    ).drop("text")


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each page through WARC and return its record metadata and position in the merged capture index."""
    archives = write_archives(
        read_pages(spark, data_dir), new_folder_path(spark, "archives")
    )
    return resolve_revisits(
        index_captures(read_archives(archives, with_payloads=False))
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *(
            "url_key",
            "captured_at",
            "index_position",
            "capture_number",
            "capture_count",
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model whose training data excludes the 25% ``held_out`` split."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    model = fit_language_model(read_documents(spark, data_dir).where(~held_out))
    return identify_languages(
        _read_texts(spark, data_dir).withColumn("held_out", held_out), model
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
