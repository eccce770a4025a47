"""Document-level and host-level quality rules, implemented with DataFrame operations only.

A document that is too short or too repetitive is rejected outright. These failures, along with soft rule
failures, are also counted per host. Each host's failure rate is shrunk towards the global rate using a beta
prior fitted across all hosts, so a host and all its documents are rejected only with sufficient evidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.llm.frames import WORD_PATTERN, pack_rows, unpack_rows
from chartledger.operators.joins import look_up
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.scratch import materialize_to_parquet

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the fitted prior's weight, expressed as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. The first two reject a document; the next three only affect its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on the ``MEASURES`` columns that flags too short or too repetitive documents."""
        return expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )

    def any_failed(self) -> Column:
        """Return a predicate on the ``MEASURES`` columns that flags documents failing any rule."""
        min_length, max_length = self.mean_word_length
        return self.base_failed() | expr(f"""
            n_symbols > {self.max_symbols_per_word} * n_words
            OR n_dup_lines > {self.max_duplicate_line_share} * n_lines
            OR word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words
        """)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns, computed on the full text without a shuffle. All are 0 for null or blank text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the
    lines containing a word, and ``n_dup_lines`` how many of those duplicate an earlier line. ``n_repeat_words``
    counts the words covered by trigrams that occur more than once, including the first occurrence.
    """
    text = coalesce("text", lit(""))
    tokenized = pack_rows(
        docs,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    # Sorting makes identical trigrams adjacent; putting the hash first avoids most word comparisons.
    trigrams_expr = """
        IF(size(words) < 4, NULL, sort_array(transform(sequence(0, size(words) - 3), i ->
            struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, slice(words, i + 1, 3) AS words, i))))
    """
    duplicate_indices_expr = """
        filter(sequence(1, greatest(size(windows) - 1, 1)), k ->
            windows[k].hash = windows[k - 1].hash AND windows[k].words = windows[k - 1].words)
    """
    repeat_starts_expr = f"array_distinct(flatten(transform({duplicate_indices_expr}, k -> array(windows[k - 1].i, windows[k].i))))"
    measure_cols = expr_map(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint(size(array_distinct(flatten(transform({repeat_starts_expr}, i -> array(i, i + 1, i + 2))))))",
    )
    return unpack_rows(
        tokenized.withColumns(expr_map(windows=trigrams_expr)).withColumns(
            measure_cols
        ),
        MEASURES,
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host of a URL without ``www.``, or null if blank. Non-URL values are treated as hosts."""
    normalized = lower(trim(source))
    url_host = regexp_extract(
        normalized, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return nullif(
        regexp_replace(
            when(url_host != "", url_host).otherwise(normalized), r"^www\.|\.$", ""
        ),
        lit(""),
    )


def fit_beta_prior(
    hosts: int, documents: int, failures: int, rate_squares: float, size_squares: float
) -> tuple[float, float]:
    """Fit the mean and weight of a beta prior on host failure rates by the method of moments (Kleinman, 1973).

    ``rate_squares`` is the sum over hosts of failures^2 / documents, and ``size_squares`` is the sum of documents^2.
    """
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    mean = failures / documents if documents else 0.0
    variance = mean * (1 - mean)
    denominator = variance and variance * (
        documents - size_squares / documents - (hosts - 1)
    )
    if denominator <= 0:
        return mean, max_weight
    correlation = (
        rate_squares - failures * mean - variance * (hosts - 1)
    ) / denominator
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def flag_quality_by_host(
    measured_docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Add quality flags to the output of ``measure_documents``. ``source_col`` names a column of URLs or hostnames.

    Adds ``base_failed``, ``rule_failed`` (any rule), ``host``, the smoothed ``host_failure_rate``,
    ``host_rejected`` and ``kept`` (neither ``base_failed`` nor ``host_rejected``). A document without a host has
    a null rate and is evaluated on document-level rules only. Duplicate rows are counted separately.
    The input is materialized once, so drop unneeded columns first.
    """
    flag_cols = [
        thresholds.base_failed().alias("base_failed"),
        thresholds.any_failed().alias("rule_failed"),
    ]
    rows = materialize_to_parquet(
        pack_rows(
            measured_docs, extract_host(col(source_col)).alias("host"), *flag_cols
        ),
        "measured",
    )
    host_stats = checkpoint_with_stats(
        rows.groupBy("host").agg(
            *aliased_exprs(
                size="count(*)", known="count(host)", failed="count_if(rule_failed)"
            )
        ),
        hosts="count(host)",
        documents="coalesce(sum(known), 0)",
        failures="sum(IF(known > 0, failed, 0))",
        rate_squares="sum(IF(known > 0, pow(failed, 2) / known, 0))",
        size_squares="sum(pow(known, 2))",
    )
    prior_mean, prior_weight = fit_beta_prior(**host_stats.totals)
    failure_rate = when(
        col("known") > 0,
        (col("failed") + prior_mean * prior_weight) / (col("known") + prior_weight),
    )
    host_rejected = coalesce(
        failure_rate > thresholds.max_host_failure_rate, lit(False)
    )
    output_cols = {
        "host_failure_rate": failure_rate,
        "host_rejected": host_rejected,
        "kept": ~col("base_failed") & ~host_rejected,
    }
    flagged = look_up(rows, host_stats, ["host"], weight="size").withColumns(
        output_cols
    )
    return unpack_rows(flagged, ["base_failed", "rule_failed", "host", *output_cols])
