"""Word-level language identification, aggregated into a prediction per document.

Corpora only have document-level labels, so the tagger is trained on synthetic code-switched text built
from a bounded sample of monolingual documents. Inference reads the full text and requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from chartledger.functions.columns import aliased_exprs
from chartledger.llm.arrays import to_list_array, concat_ranges, text_slices
from chartledger.llm.crf import WordTagger
from chartledger.llm.frames import pack_rows, unpack_rows
from chartledger.llm.words import Words, WordSplitter
from chartledger.operators.sizing import checkpoint_with_stats

UNDETERMINED = "und"

# Training sample limits. Each sampled document contributes one excerpt.
SAMPLE_DOCUMENTS = 2000
EXCERPT_CHARS = 400

MAX_LANGUAGES = 256

# Mean number of words between source switches in the synthetic training text.
_SPAN_WORDS = 20

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. If it has no languages, every text is labelled undetermined."""

    languages: list[str]
    splitter: WordSplitter
    tagger: WordTagger | None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the columns added by ``identify_languages`` for a batch of texts."""
        taggable_texts = [
            text if self.tagger and any(map(str.isalpha, text or "")) else None
            for text in texts.to_pylist()
        ]
        words = self.splitter.split(pa.array(taggable_texts, pa.large_string()))
        probabilities = (
            self.tagger.probabilities(words) if len(words.hashes) else np.zeros((0, 1))
        )
        word_counts = np.diff(words.text_words)
        row_indices = np.repeat(np.arange(len(texts)), word_counts)
        lang_scores = np.array(
            [np.bincount(row_indices, column, len(texts)) for column in probabilities.T]
        ) / np.maximum(word_counts, 1)
        lang_codes = pa.array([UNDETERMINED, *self.languages])

        labels = probabilities.argmax(axis=1)
        is_span_start = np.diff(row_indices * len(lang_codes) + labels, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        text_offsets = words.text_points[row_indices[is_span_start]]
        spans = [
            words.starts[is_span_start] - text_offsets,
            words.ends[np.roll(is_span_start, -1)] - text_offsets,
            lang_codes.take(labels[is_span_start] + 1),
        ]
        columns = {
            "lang_pred": lang_codes.take(
                np.where(word_counts > 0, lang_scores.argmax(axis=0) + 1, 0)
            ),
            "score": np.clip(lang_scores.max(axis=0), 0, 1).round(6),
            "lang_spans": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
                np.searchsorted(span_starts, words.text_words),
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _sample_excerpts(labelled_docs: DataFrame, limit: int) -> pa.Table:
    """Sample excerpts from up to ``limit`` distinct texts by hash, roughly balanced across languages."""
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    lang_counts = checkpoint_with_stats(valid_docs.groupBy("lang").count())
    if lang_counts.row_count > MAX_LANGUAGES:
        raise ValueError(
            f"Found {lang_counts.row_count} languages; at most {MAX_LANGUAGES} can be learned"
        )
    start_expr = f"1 + pmod(hash(text), greatest(length(text) - {EXCERPT_CHARS}, 1))"
    sample_columns = aliased_exprs(
        turn="abs(xxhash64(text) / pow(2, 63)) * count",
        excerpt=f"substr(text, {start_expr}, {EXCERPT_CHARS})",
    )
    candidates = valid_docs.join(lang_counts.join_side, "lang").select(
        "lang", *sample_columns
    )
    return (
        candidates.where(col("turn") <= limit)
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(limit)
        .toArrow()
    )


def _shuffle_spans(words: Words) -> np.ndarray:
    """Return a permutation of word indices that shuffles short spans, preserving order within each span."""
    rng = np.random.default_rng(0)
    boundaries = np.union1d(
        np.flatnonzero(rng.random(len(words.hashes)) < 1 / _SPAN_WORDS),
        words.text_words,
    )
    span_order = rng.permutation(len(boundaries) - 1)
    return concat_ranges(boundaries[span_order], np.diff(boundaries)[span_order])


def fit_language_model(
    labelled_docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Fit a model on up to ``sample_documents`` rows with a non-null ``lang`` and at least one letter in ``text``."""
    sample = _sample_excerpts(labelled_docs, sample_documents)
    splitter = WordSplitter("LM")
    words = splitter.split(sample["excerpt"].combine_chunks())
    if not len(words.hashes):
        return LanguageModel([], splitter, None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    labels = np.repeat(labels, np.diff(words.text_words))
    order = _shuffle_spans(words)
    reordered_fields = {
        name: getattr(words, name)[order] for name in ("starts", "ends", "hashes")
    }
    code_switched = replace(
        words, **reordered_fields, text_words=np.array([0, len(order)])
    )
    return LanguageModel(
        languages.tolist(),
        splitter,
        WordTagger.fit(code_switched, labels[order], len(languages)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row, based only on its ``text``.

    The prediction is the language with the largest expected fraction of the words, and the score is that
    fraction. Ties are broken alphabetically. Spans are runs of words with the same most likely language,
    given as end-exclusive code point offsets. Null texts and texts without letters are labelled ``und``,
    with score 0 and no spans.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.identify(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    predictions = pack_rows(docs, identify("text").alias("found")).select(
        "row", "found.*"
    )
    return unpack_rows(predictions, predictions.columns[1:])
