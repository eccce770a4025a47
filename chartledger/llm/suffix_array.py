"""Build a distributed suffix array with longest common prefixes (LCP) using only DataFrame operations.

Suffixes are sorted by prefix doubling with discarding (Dementiev et al., "Better external memory suffix
array construction", 2008). LCPs are derived from the irreducible LCP values (Kärkkäinen et al.,
"Permuted longest-common-prefix array", 2009). Equal prefixes are only aggregated or joined, so a frequent
prefix does not create a skewed group; the largest window partition is a single sequence.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    element_at,
    expr,
    lag,
    last,
    lead,
)

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.operators.ranking import number_rows
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.scratch import materialize_to_parquet

_SUFFIX_COLUMNS = ("sequence", "offset", "remaining", "before", "names")
_PAIR_SQL = "array_join(array_prepend(tail, head), ' ') AS pair"


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return every suffix with ``names``, the order-preserving ranks of its first 1, 2, 4, ... symbols.

    A suffix is fully ranked once its latest rank is unique or covers the whole suffix, and no more ranks are
    appended. The rank arrays therefore sort in suffix order. A sequence is excluded from later iterations
    once all of its suffixes are fully ranked.
    """
    suffixes = sequences.selectExpr(
        "sequence", "size(symbols) AS length", "posexplode(symbols) AS (offset, symbol)"
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    suffixes = suffixes.withColumn(
        "before", lag("symbol").over(sequence_window)
    ).withColumns(
        expr_map(
            remaining="length - offset", names="array(bigint(symbol))", unsettled="true"
        )
    )
    completed_dfs, prefix_length = [], 1
    while True:
        paired = materialize_to_parquet(
            suffixes.select(
                *_SUFFIX_COLUMNS,
                "unsettled",
                element_at("names", -1).alias("head"),
                coalesce(
                    lead("names", prefix_length).over(sequence_window), array()
                ).alias("tail"),
                bool_or("unsettled")
                .over(Window.partitionBy("sequence"))
                .alias("needed"),
            ),
            "suffix-pairs",
        )
        rank_pairs = paired.where("unsettled").groupBy("head", "tail")
        rank_pairs = rank_pairs.agg(
            *aliased_exprs(
                tied=f"count(*) > 1 AND min(remaining) >= {2 * prefix_length}"
            )
        ).orderBy("head", "tail")
        ranks = checkpoint_with_stats(
            rank_pairs.selectExpr(
                _PAIR_SQL, "tied", "monotonically_increasing_id() AS name"
            ),
            ties="count_if(tied)",
        )
        reranked = (
            paired.where("unsettled")
            .selectExpr("*", _PAIR_SQL)
            .join(ranks.join_side, "pair")
        )
        reranked = reranked.withColumns(
            expr_map(names="array_append(names, name)", unsettled="tied")
        )
        suffixes = reranked.select(paired.columns).union(
            paired.where("needed AND NOT unsettled")
        )
        completed_dfs.append(paired.where("NOT needed"))
        if not ranks.totals["ties"]:
            return reduce(DataFrame.union, completed_dfs, suffixes).select(
                *_SUFFIX_COLUMNS
            )
        prefix_length *= 2


def _pair_adjacent_suffixes(sorted_suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor and derive lower and upper LCP bounds from their shared ranks."""
    predecessors = sorted_suffixes.selectExpr(
        "place + 1 AS place",
        *(f"`{name}` AS previous_{name}" for name in _SUFFIX_COLUMNS),
    )
    shared_rank_count_sql = "coalesce(size(filter(zip_with(names, previous_names, (a, b) -> a = b), same -> same)), 0)"
    pairs = sorted_suffixes.join(predecessors, "place", "left").withColumns(
        expr_map(span=f"shiftleft(1L, greatest({shared_rank_count_sql}, 0))")
    )
    return pairs.selectExpr(
        "sequence",
        "offset",
        "place",
        "previous_sequence",
        "previous_offset",
        "names[0] AS symbol",
        "coalesce(before != previous_before, true) AS irreducible",
        "int(least(span DIV 2, remaining)) AS at_least",
        "int(least(span - 1, remaining, previous_remaining)) AS at_most",
    )


def _find_first_mismatches(adjacent_pairs: DataFrame) -> DataFrame:
    """Find each irreducible pair's first mismatch within its LCP bounds, in O(n log n) total symbol comparisons."""
    positions = adjacent_pairs.where("irreducible AND at_least < at_most").selectExpr(
        "sequence",
        "offset",
        "previous_sequence",
        "previous_offset",
        "explode(sequence(at_least, at_most - 1)) AS step",
    )
    current_symbols = adjacent_pairs.selectExpr("sequence", "offset AS here", "symbol")
    previous_symbols = adjacent_pairs.selectExpr(
        "sequence AS previous_sequence", "offset AS there", "symbol AS previous_symbol"
    )
    return (
        positions.withColumns(
            expr_map(here="offset + step", there="previous_offset + step")
        )
        .join(current_symbols, ["sequence", "here"])
        .join(previous_symbols, ["previous_sequence", "there"])
        .where("symbol != previous_symbol")
        .groupBy("sequence", "offset")
        .agg(*aliased_exprs(mismatch="min(step)"))
    )


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the integer arrays in ``symbols``, each identified by a unique ``sequence`` id.

    Returns one row per suffix: ``sequence``, the 0-based ``offset``, the 1-based sort position ``place``, and
    the ``lcp`` with the preceding suffix, which belongs to ``previous_sequence``. A prefix sorts before its
    extensions, ties are broken by sequence id, and matches never extend past the end of a sequence.
    """
    sorted_suffixes = number_rows(
        _rank_suffixes(sequences), [], ["names", "sequence"], "place", largest_group=0
    )
    adjacent_pairs = materialize_to_parquet(
        _pair_adjacent_suffixes(sorted_suffixes), "neighbours"
    )
    with_mismatches = adjacent_pairs.join(
        _find_first_mismatches(adjacent_pairs), ["sequence", "offset"], "left"
    )
    # A reducible (left-extendable) match ends where the previous offset's match does, so forward-fill its end.
    match_end = expr("IF(irreducible, offset + coalesce(mismatch, at_most), NULL)")
    lcp = last(match_end, ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("offset")
    ) - col("offset")
    return with_mismatches.select(
        "sequence", "offset", "place", "previous_sequence", lcp.alias("lcp")
    )


def add_lcp_intervals(prefixes: DataFrame, suffix_count: int) -> DataFrame:
    """Add ``interval``, the start position of the LCP interval for each suffix's first ``depth`` symbols.

    Input rows are suffixes with ``place``, ``lcp`` and ``depth`` columns, and must include either all or none of
    an interval's members. The array is scanned in about sqrt(n) blocks to spread wide intervals across tasks.
    """
    with_blocks = prefixes.withColumns(
        expr_map(
            block=f"place DIV {isqrt(suffix_count) + 1}",
            opening="IF(lcp < depth, place, NULL)",
        )
    )
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_starts = with_blocks.groupBy("depth", "block").agg(
        F.max(F.max("opening")).over(preceding_blocks).alias("carried")
    )
    latest_start = F.max("opening").over(
        Window.partitionBy("depth", "block").orderBy("place")
    )
    joined = with_blocks.join(broadcast_if_small(preceding_starts), ["depth", "block"])
    return joined.select(
        *prefixes.columns, coalesce(latest_start, "carried").alias("interval")
    )
