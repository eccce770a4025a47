"""Remove later occurrences of repeated runs of lines, using a suffix array over line ids.

A repeated run cannot contain a unique line, so documents are first split into *spans* of repeated lines,
and identical spans are deduplicated before sorting. In the suffix array, all occurrences of a run form
one longest common prefix (LCP) interval, and the earliest occurrence is kept. Only DataFrame operations
are used, and the texts are shuffled once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    materialize_with_metrics,
    unpack_rows,
)
from chartledger.llm.suffix_array import add_lcp_intervals, suffix_array
from chartledger.sources.scratch import materialize_to_parquet

# By default every repeated run qualifies, since headers and footers are often a single line. The character
# threshold only has an effect when the caller raises min_lines.
MIN_LINES = 1
MIN_CHARS = 100


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with a ``line_id`` and their ``index`` among the non-blank lines."""
    trimmed_lines_expr = r"""
        transform(split(text, '\n'), (line, number) -> struct(number, btrim(line, ' \t\r\u000B\u000C') AS content))
    """
    lines = docs.select(*document_key(), "text").selectExpr(
        *DOCUMENT_KEY,
        f"posexplode(filter({trimmed_lines_expr}, line -> line.content != '')) AS (index, line)",
    )
    line_cols = aliased_exprs(
        number="line.number",
        chars="length(line.content)",
        digest="unhex(md5(line.content))",
    )
    lines = materialize_to_parquet(
        lines.select(*DOCUMENT_KEY, "index", *line_cols), "lines"
    )
    repeated_digests = lines.groupBy("digest").count().where("count > 1")
    line_ids = materialize_to_parquet(
        repeated_digests.select(
            "digest", *aliased_exprs(line_id="monotonically_increasing_id()")
        ),
        "line-ids",
    )
    return lines.join(line_ids, "digest")


def _find_repeated_spans(lines: DataFrame) -> DataFrame:
    """Return one row per maximal span of repeated lines in a document; ``position`` is its corpus-wide sort key."""
    lines_by_doc = lines.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(lines="collect_set(struct(index, number, chars, line_id))")
    )
    return (
        lines_by_doc.selectExpr(
            *DOCUMENT_KEY, "posexplode(sort_array(lines)) AS (rank, line)"
        )
        .groupBy(*DOCUMENT_KEY, expr("line.index - rank"))
        .agg(*aliased_exprs(lines="sort_array(collect_list(line))"))
        .selectExpr(
            *DOCUMENT_KEY,
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, lines[0].index AS index) AS position",
            "unhex(md5(array_join(lines.line_id, ' '))) AS stretch",
            "lines.line_id AS symbols",
            "lines.chars AS chars",
            "lines.number AS numbers",
        )
    )


def _deduplicate_spans(
    occurrences: DataFrame, width: int, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each distinct span with its ``runs`` of up to ``width`` lines that meet a removal threshold.

    Any longer run is covered by overlapping runs from this set. A run is encoded as ``offset * width + lines - 1``.
    """
    offset_expr = f"run DIV {width}"
    line_count_expr = f"run % {width} + 1"
    char_count_expr = f"aggregate(slice(chars, {offset_expr} + 1, {line_count_expr}), 0L, (total, more) -> total + more)"
    runs_expr = f"""
        filter(sequence(0, size(chars) * {width} - 1), run ->
            {offset_expr} + {line_count_expr} <= size(chars) AND ({line_count_expr} >= {min_lines} OR {char_count_expr} >= {min_chars}))
    """
    spans = occurrences.groupBy("stretch").agg(
        *aggregate_each("first", "symbols", "chars"),
        *aliased_exprs(earliest="min(position)", copies="count(*)"),
    )
    return spans.withColumns(
        expr_map(runs=runs_expr, sequence="monotonically_increasing_id()")
    ).drop("chars")


def _find_earliest_runs(
    spans: DataFrame, suffixes: DataFrame, suffix_count: int, width: int
) -> DataFrame:
    """Return the ``sequence`` and ``run`` of the earliest occurrence in each LCP interval."""
    runs = spans.selectExpr("sequence", "earliest", "explode(runs) AS run")
    runs = runs.withColumns(
        expr_map(offset=f"int(run DIV {width})", depth=f"run % {width} + 1")
    )
    prefixes = materialize_to_parquet(
        runs.join(suffixes, ["sequence", "offset"]), "runs"
    )
    intervals = add_lcp_intervals(prefixes, suffix_count).groupBy("depth", "interval")
    return intervals.agg(
        *aliased_exprs(member="min(struct(earliest, run, sequence))")
    ).select("member.sequence", "member.run")


def _find_lines_to_remove(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Compute ``removed_lines`` and ``longest_repeat`` for each document that has a repeated line."""
    occurrences = materialize_to_parquet(
        _find_repeated_spans(_find_repeated_lines(docs)), "stretch-copies"
    )
    width = max(min_lines, 2)
    spans = _deduplicate_spans(occurrences, width, min_lines, min_chars)
    spans, metrics = materialize_with_metrics(
        spans, "stretches", lines="coalesce(sum(size(symbols)), 0)"
    )
    suffixes = materialize_to_parquet(suffix_array(spans), "suffix-array")

    matches = suffixes.where("lcp > 0").selectExpr(
        "explode(array(sequence, previous_sequence)) AS sequence", "lcp"
    )
    repeat_stats = _find_earliest_runs(
        spans, suffixes, metrics["lines"], width
    ).unionByName(matches, True)
    repeat_stats = repeat_stats.groupBy("sequence").agg(
        *aliased_exprs(originals="collect_list(run)", longest="max(lcp)")
    )
    runs_by_span = spans.join(repeat_stats, "sequence", "left").selectExpr(
        "stretch",
        "earliest",
        "runs",
        "array_except(runs, coalesce(originals, array())) AS copied_runs",
        "IF(copies > 1, size(symbols), longest) AS longest",
    )
    covered_lines_expr = f"""
        flatten(transform(IF(position = earliest, copied_runs, runs), run ->
            sequence(numbers[int(run DIV {width})], numbers[int(run DIV {width}) + run % {width}])))
    """
    return (
        occurrences.join(runs_by_span, "stretch")
        .select(
            *DOCUMENT_KEY,
            "longest",
            *aliased_exprs(covered=f"array_distinct({covered_lines_expr})"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *aliased_exprs(
                removed_lines="sort_array(flatten(collect_list(covered)))",
                longest_repeat="max(longest)",
            )
        )
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return every row, with later occurrences of repeated runs of lines removed from its ``text``.

    By default only the first occurrence of each line is kept. To allow short headings to repeat, raise
    ``min_lines``: a run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters.

    An occurrence is removed if the run also starts earlier in the same document, or in a document that
    sorts earlier by id (nulls last, ties broken by text hash). Lines are compared after trimming ASCII
    whitespace. Blank lines do not interrupt a run, and are removed only when inside a removed run.

    Adds ``n_lines`` (before removal), ``removed_lines`` (zero-based line numbers) and ``longest_repeat``
    (the line count of the longest run that also occurs elsewhere, including first occurrences). Null text
    stays null and has no lines. Rows with the same id and text are treated as one document and are not
    deduplicated against each other.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    joined = join_documents(docs, _find_lines_to_remove(docs, min_lines, min_chars))
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    output_cols = expr_map(
        text=f"IF(size(removed_lines) > 0, array_join({retained_lines_expr}, '\\n'), row.text)",
        n_lines="IF(lines IS NULL, 0, size(lines))",
        removed_lines="coalesce(removed_lines, array())",
        longest_repeat="coalesce(longest_repeat, 0)",
    )
    return unpack_rows(
        joined.withColumn("lines", split("row.text", "\n")).withColumns(output_cols),
        list(output_cols),
    )
