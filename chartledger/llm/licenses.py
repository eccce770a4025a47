"""Detect licenses by sentence matching.

Sentences are normalised and mapped to ids, and the id sequence is matched against ordered rules
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source
code files", 2010). The scan is a single projection of built-in functions and requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from chartledger.llm.frames import pack_rows, unpack_rows
from chartledger.llm.license_rules import (
    CATEGORIES,
    SPELLING_REPLACEMENTS,
    LEGAL_STEMS,
    NOTICE_STEMS,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

# Id for a sentence that contains a legal stem but matches no pattern. Rules cannot match across it.
UNKNOWN = "Unknown"

# Split on terminal punctuation followed by whitespace (except after some abbreviations), or on a line without words.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[ \t\r*#/;-]*\n"

# Characters that normalisation collapses into a single space between words.
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"

# Matches sequences of only UNKNOWN and qualifier ids, which are not enough to count as legal text.
_NO_NOTICE = rf"^(?: ?(?:{'|'.join([UNKNOWN, *QUALIFIERS])}))+$"


def _has_stem(text: Column, stems: Sequence[str]) -> Column:
    """Check whether lowercased text contains any stem, allowing line breaks and comment markers between words."""

    def contains_phrase(words: list[str]) -> Column:
        has_longest_word = text.contains(max(words, key=len))
        return (
            has_longest_word & text.rlike(_WORD_SEPARATOR.join(map(re.escape, words)))
            if len(words) > 1
            else has_longest_word
        )

    return reduce(or_, (contains_phrase(stem.split(" ")) for stem in stems))


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercased sentence to single-spaced words and version numbers with canonical spellings."""
    words = trim(
        regexp_replace(
            regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "),
            r"[^\p{L}\p{N}.]+",
            " ",
        )
    )
    return reduce(
        lambda text, replacement: regexp_replace(text, *replacement),
        SPELLING_REPLACEMENTS.items(),
        words,
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids matched in a normalised sentence, in order. Missing punctuation can merge several sentences."""
    match_ends = [
        length(regexp_extract(sentence, rf"^.*?\b(?:{pattern})\b", 0))
        for pattern in patterns.values()
    ]
    candidates = arrays_zip(array(*match_ends), array(*map(lit, patterns))).cast(
        "array<struct<end: int, id: string>>"
    )
    matched_ids = array_join(
        sort_array(F.filter(candidates, lambda candidate: candidate.end > 0))["id"], " "
    )
    return regexp_replace(matched_ids, "^$", UNKNOWN)


def _build_id_sequence(
    text: Column, patterns: Mapping[str, str], stems: Sequence[str]
) -> Column:
    """Build a string of the legal sentence ids in lowercased text, each prefixed with a space."""

    def preprocess(sentence: Column) -> Column:
        return struct(
            _has_stem(sentence, stems).alias("legal"),
            normalise_sentence(sentence).alias("words"),
        )

    def match_ids(sentence: Column) -> Column:
        return struct(
            sentence.legal.alias("legal"),
            _match_sentence_ids(sentence.words, patterns).alias("ids"),
        )

    all_stems = (*stems, *NOTICE_STEMS)
    candidates = F.filter(
        split(text, _SENTENCE_END), lambda sentence: _has_stem(sentence, all_stems)
    )
    tagged_sentences = transform(transform(candidates, preprocess), match_ids)
    legal_sentences = F.filter(
        tagged_sentences,
        lambda sentence: sentence.legal | ~sentence.ids.rlike(_NO_NOTICE),
    )
    return when(
        _has_stem(text, all_stems),
        concat(lit(" "), array_join(legal_sentences["ids"], " ")),
    ).otherwise("")


def _mark_rule_matches(id_sequence: Column, rules: Sequence[Rule]) -> Column:
    """Replace each rule's matches in a sequence of space-prefixed ids with ``#<rule index>``."""
    for index, rule in enumerate(rules):
        id_patterns = (
            rf"(?: {name.rstrip('?')}\b){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        id_sequence = regexp_replace(id_sequence, "".join(id_patterns), f" #{index}")
    return id_sequence


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Scan each row's full ``text`` and add license detection columns.

    ``license_sentences`` lists the legal sentence ids, and ``licenses`` lists the distinct SPDX identifiers
    of the matched rules, both in order of appearance. ``license_category`` is the most restrictive matched
    category. It is ``unknown`` if there are legal sentences but no rule matches, and ``none`` if there are
    no legal sentences, as with null or empty text.
    """
    id_sequence = _build_id_sequence(col("lowered"), patterns, stems)
    packed_docs = pack_rows(docs, lower("text").alias("lowered")).select(
        "row", id_sequence.alias("sequence")
    )

    rule_indices = regexp_extract_all(
        _mark_rule_matches(col("sequence"), rules), lit(r"#(\d+)")
    ).cast("array<int>")
    sentence_ids = regexp_extract_all("sequence", lit(r"\w+"), 0)
    packed_docs = packed_docs.select(
        "row", sentence_ids.alias("license_sentences"), rule_indices.alias("matched")
    )

    license_names = array(*(lit(rule.license) for rule in rules))
    category_ranks = array(*(lit(CATEGORIES.index(rule.category)) for rule in rules))
    strictest_category = get(
        array(*map(lit, CATEGORIES)),
        array_max(transform("matched", lambda index: category_ranks[index])),
    )
    result_columns = {
        "licenses": array_distinct(
            transform("matched", lambda index: license_names[index])
        ),
        "license_category": coalesce(
            strictest_category,
            when(size("license_sentences") > 0, "unknown").otherwise("none"),
        ),
    }
    return unpack_rows(
        packed_docs.withColumns(result_columns), [*result_columns, "license_sentences"]
    )
