"""Test forward-backward against brute-force enumeration, and accuracy on held-out and code-switched text."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from chartledger.llm import jobs
from chartledger.llm.crf import forward_backward
from chartledger.llm.inputs import read_documents
from chartledger.llm.language_id import fit_language_model, identify_languages
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    with_placeholder_columns,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(read_documents(spark, sample_dir).where("doc_id % 2 = 0"))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 5, 5, 6, 10])
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for start, stop in pairwise(np.unique(offsets)):
        paths = list(product(range(3), repeat=stop - start))
        path_scores = [
            scores[range(start, stop), p].sum()
            + sum(transitions[transition] for transition in pairwise(p))
            for p in paths
        ]
        weights = np.exp(path_scores)
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[range(start, stop), path] += probability
            for transition in pairwise(path):
                expected_counts[transition] += probability
    marginals, transition_counts = forward_backward(scores, transitions, offsets)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_counts
    )


def test_identifies_word_languages_in_code_switched_text(model, sample_documents):
    held_out = [doc for doc in sample_documents if doc["doc_id"] % 2]
    segments = [
        (" ".join(doc["text"].split()[5:15]) + " ", doc["lang"]) for doc in held_out
    ]
    char_labels = np.array([lang for segment, lang in segments for _ in segment])
    spans = model.identify(pa.array(["".join(segment for segment, _ in segments)]))[
        0
    ].as_py()["lang_spans"]
    is_correct = np.concatenate(
        [char_labels[span["start"] : span["end"]] == span["lang"] for span in spans]
    )
    assert is_correct.mean() > 0.93 and len(is_correct) > 0.9 * len(char_labels)
    assert (
        model.tagger.transitions.argmax(axis=1) == np.arange(len(model.languages))
    ).all()


def test_predictions_are_independent_of_batch_slicing(model, sample_documents):
    texts = pa.array([doc["text"] for doc in sample_documents[:60]])
    assert (
        model.identify(texts[37:]).to_pylist() == model.identify(texts).to_pylist()[37:]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    documents = [*edge_case_documents(), (1, "123 !? ́ ²"), (2, "x")]
    rows = identify_languages(
        with_placeholder_columns(
            make_dataframe(spark, documents), "score", "found", "row"
        ),
        model,
    ).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")), "found")
        for doc_id, text in documents
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und", row.found) for row in rows)
        == expected
    )
    assert all(
        0.25 <= row.score <= 1 if row.lang_pred in model.languages else row.score == 0
        for row in rows
    )


@pytest.mark.parametrize(
    ("rows", "predicted"),
    [([(None, "abc"), ("xx", None)], "und"), ([("xx", "abc")] * 3, "xx")],
)
def test_fits_model_with_little_or_no_training_data(spark, rows, predicted):
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    assert model.identify(pa.array(["some words", None])).field(
        "lang_pred"
    ).to_pylist() == [predicted, "und"]


def test_sample_held_out_accuracy_exceeds_threshold(
    spark, sample_dir, sample_documents
):
    languages = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
