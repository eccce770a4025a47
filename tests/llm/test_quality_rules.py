"""Test document quality metrics against a pure-Python reference, and host-level quality filtering."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartledger.llm import jobs
from chartledger.llm.quality_rules import (
    fit_beta_prior,
    extract_host,
    flag_quality_by_host,
    measure_documents,
)
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    random_text,
    uses_python,
    with_placeholder_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    documents = [
        (i, "".join(rng.choices("aab#  \n", k=i))) for i in range(90)
    ] + edge_case_documents()
    documents += [(100, "a a a"), (101, "a a a a"), (102, "ab c d a bc d")]
    metrics_df = measure_documents(
        with_placeholder_columns(
            make_dataframe(spark, documents), "words", "row", "n_words"
        )
    )
    assert not uses_python(metrics_df)
    actual = Counter(
        map(
            tuple, metrics_df.select("doc_id", "words", "row", *COUNT_COLUMNS).collect()
        )
    )
    assert actual == Counter(
        (doc_id, "words", "row", *counts(text)) for doc_id, text in documents
    )


def test_extracts_host_from_urls_and_source_names(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8/a?b": "example.org",
        " Src1 ": "src1",
        "http://[::1]/": "[::1]",
        "": None,
    }
    sources_df = spark.createDataFrame(
        [(source,) for source in expected_hosts], "source string"
    )
    assert (
        dict(sources_df.select("source", extract_host(col("source"))).collect())
        == expected_hosts
    )


def test_beta_prior_recovers_host_failure_rate_distribution():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    mean, concentration = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (failures**2 / sizes).sum(),
        (sizes**2).sum(),
    )
    assert (mean, concentration) == pytest.approx((0.2, 10), rel=0.05)


def test_rejects_host_only_with_sufficient_evidence(spark):
    good_text, junk_text = random_text(1, 50), random_text(1, 50).replace(" ", "# ")
    counts_by_host = {"spam": (10, 30), "small": (1, 2), None: (1, 30)} | {
        f"site{n}": (20 - n % 4, n % 4) for n in range(20)
    }
    rows = [
        (host, text)
        for host, (good_count, junk_count) in counts_by_host.items()
        for text in [good_text] * good_count + [junk_text] * junk_count
    ]
    rows += [
        ("site0", random_text(1, 49)),
        ("site0", None),
        ("site1", f"{random_text(2, 25)} {random_text(3, 50)} {random_text(2, 25)}"),
    ]
    rows += [
        ("site1", f"{random_text(2, 25)} {random_text(3, 49)} {random_text(2, 25)}")
    ]
    docs_df = with_placeholder_columns(
        spark.createDataFrame(rows, "source string, text string"),
        "size",
        "failed",
        "kept",
    )
    results = flag_quality_by_host(measure_documents(docs_df)).collect()

    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert len(results) == len(rows) and {
        (row["size"], row.failed) for row in results
    } == {("size", "failed")}
    assert (
        failure_rates["small"] < 0.5 < failure_rates["spam"] < 0.75
        and failure_rates[None] is None
    )
    assert {row.host for row in results if row.host_rejected} == {"spam"}
    assert sorted(row.n_words for row in results if row.base_failed) == [0, 49, 99]
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in results
    )


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    def build_expected_row(doc):
        metrics = counts(doc["text"])
        failed = metrics[0] < 50 or 100 * metrics[-1] > 50 * metrics[0]
        return doc["doc_id"], *metrics, failed, not failed

    results = jobs.host_quality(spark, sample_dir).collect()
    assert sorted(row[:8] for row in results) == sorted(
        map(build_expected_row, sample_documents)
    )
