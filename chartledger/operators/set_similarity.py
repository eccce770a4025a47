"""Set similarity joins that avoid an all-pairs comparison.

A set consists of the ``element`` values of one ``owner``. Sets are compared by Jaccard similarity, and only
within the same ``scope``. Identical sets are deduplicated before the search. Candidate pairs come from prefix
filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), which has no false
negatives, or from MinHash LSH banding. Every candidate is then verified by computing its exact similarity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.operators.components import connected_components
from chartledger.operators.joins import salted_join, look_up, with_group_size
from chartledger.operators.ranking import number_rows
from chartledger.operators.sizing import checkpoint_with_stats, task_count
from chartledger.sources.scratch import reliable_checkpoint, measured

# Large sets are intersected in chunks of about this many elements.
PIECE_ELEMENTS = 4096

# Grouping compares all sets that share a prefix element pairwise only up to this many sets.
CROWD_SETS = 1_000

_SET_KEY = ["scope", "owner"]
_ELEMENT_KEY = ["scope", "element"]
_PREFIX_COLUMNS = [*_SET_KEY, "size", "element", "frequency", "rest"]
_PAIR_COLUMNS = ["scope", "owner_a", "size_a", "owner_b", "size_b"]
_FINGERPRINT_KEY = ["scope", "size", "hash_1", "hash_2"]

# Keeps rounding errors from ruling out a pair that lies exactly on a bound.
_EPSILON = 1e-6


def minhash_buckets(
    members: DataFrame,
    owner: Sequence[str],
    element: str,
    num_bands: int,
    hashes_per_band: int,
) -> DataFrame:
    """Return one ``bucket`` per owner and band. Two sets of similarity ``s`` collide with probability ``s ** hashes_per_band``."""
    minhashes_sql = ", ".join(
        f"min(xxhash64({seed}, band, element_hash))" for seed in range(hashes_per_band)
    )
    hashed = members.selectExpr(*owner, f"xxhash64({element}) AS element_hash")
    banded = hashed.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    return (
        banded.groupBy(*owner, "band")
        .agg(*aliased_exprs(bucket=f"xxhash64({minhashes_sql})"))
        .drop("band")
    )


def _with_side_suffix(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("owner", "size", "rest", "elements")}
    )


def _min_overlap_fraction(threshold: float) -> float:
    """Return the overlap two sets need to reach the threshold, as a fraction of their summed sizes."""
    return threshold / (1 + threshold)


def _split_prefixes(
    prefixes: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the prefixes for the smaller and the larger set of a pair. The smaller set can use a shorter prefix."""
    return _with_side_suffix(
        prefixes.where(f"rest >= 2 * size * {_min_overlap_fraction(threshold)}D"), "a"
    ), _with_side_suffix(prefixes, "b")


def _cross_component_matches(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return prefix matches, skipping pairs where both sets are in the element's most common ``component``."""
    component_counts = prefixes.groupBy(*_ELEMENT_KEY, "component").count()
    dominant_components = component_counts.groupBy(*_ELEMENT_KEY).agg(
        *aliased_exprs(crowd="max_by(component, count)", holders="sum(count)")
    )
    labeled_prefixes = look_up(
        prefixes, checkpoint_with_stats(dominant_components), _ELEMENT_KEY, "holders"
    )
    (dominant_a, dominant_b), (other_a, other_b) = (
        _split_prefixes(
            labeled_prefixes.where(f"component {operator} crowd").select(
                *_PREFIX_COLUMNS
            ),
            threshold,
        )
        for operator in ("=", "!=")
    )
    other_b_matches = salted_join(
        dominant_a.union(other_a), other_b, _ELEMENT_KEY, "frequency"
    )
    return other_b_matches.unionByName(
        salted_join(dominant_b, other_a, _ELEMENT_KEY, "frequency")
    )


class SetFamily:
    """A collection of sets, given as distinct rows of ``scope``, ``owner`` and ``element``.

    Identical sets are represented by the one with the lowest owner, their ``original``. Searches return pairs of originals.
    """

    def __init__(self, members: DataFrame):
        self._tasks = task_count(members.sparkSession)
        members = reliable_checkpoint(members)
        sets = reliable_checkpoint(
            members.groupBy(*_SET_KEY).agg(
                *aliased_exprs(
                    size="count(*)",
                    hash_1="bit_xor(xxhash64(1, element))",
                    hash_2="bit_xor(xxhash64(2, element))",
                )
            )
        )
        distinct_sets = checkpoint_with_stats(
            sets.groupBy(*_FINGERPRINT_KEY).agg(*aliased_exprs(original="min(owner)")),
            largest="coalesce(max(size), 0)",
        )
        self._largest = distinct_sets.totals["largest"]
        self._members = members.join(
            distinct_sets.join_side.selectExpr("scope", "original AS owner", "size"),
            _SET_KEY,
        )
        self.sets = sets.join(distinct_sets.join_side, _FINGERPRINT_KEY).select(
            *_SET_KEY, "size", "original"
        )

    def similar_pairs(self, threshold: float) -> DataFrame:
        """Return every pair whose similarity is at least ``threshold``.

        With elements sorted by ascending frequency, such a pair must share an element in its prefixes. This
        avoids joining on the most frequent elements, which would amount to a cross join.
        """
        smaller, larger = _split_prefixes(self._prefixes(threshold), threshold)
        return self._verified(
            salted_join(smaller, larger, _ELEMENT_KEY, "frequency"), threshold
        )

    def groups(self, threshold: float) -> DataFrame:
        """Return the ``connected_components`` of all sets, with an edge wherever similarity is at least ``threshold``.

        When very many sets share an element, each is first compared with a single hub set. Sets connected this
        way need no further comparison, so the cost of a cluster of near-duplicates is linear in its size.
        """
        prefixes, stats = measured(
            self._prefixes(threshold), busiest="coalesce(max(frequency), 0)"
        )
        nodes = self.sets.selectExpr("scope", "owner AS node")
        edges = self.sets.selectExpr("scope", "owner AS a", "original AS b")
        if stats["busiest"] <= CROWD_SETS:
            matches = salted_join(
                *_split_prefixes(prefixes, threshold), _ELEMENT_KEY, "frequency"
            )
        else:
            hub_components = reliable_checkpoint(
                connected_components(
                    nodes, self._links_to_hubs(prefixes, threshold), ["scope"]
                )
            )
            edges = edges.union(hub_components.select("scope", "node", "component"))
            matches = _cross_component_matches(
                prefixes.join(
                    hub_components.withColumnRenamed("node", "owner"), _SET_KEY
                ),
                threshold,
            )
        similarity_edges = self._verified(matches, threshold).select(
            "scope", "owner_a", "owner_b"
        )
        return connected_components(nodes, edges.union(similarity_edges), ["scope"])

    def likely_similar_pairs(
        self, threshold: float, num_bands: int, hashes_per_band: int
    ) -> DataFrame:
        """Return the pairs that share one of their ``minhash_buckets`` and whose similarity is at least ``threshold``."""
        repartitioned = self._members.repartition(
            self._tasks,
            *_SET_KEY,
            *aliased_exprs(piece=f"pmod(hash(element), {_chunk_count_sql('size')})"),
        )
        buckets = reliable_checkpoint(
            minhash_buckets(
                repartitioned,
                [*_SET_KEY, "size"],
                "element",
                num_bands,
                hashes_per_band,
            )
        )
        shared_buckets = with_group_size(buckets, ["scope", "bucket"], "sharers").where(
            "sharers > 1"
        )
        matches = salted_join(
            _with_side_suffix(shared_buckets, "a"),
            _with_side_suffix(shared_buckets, "b"),
            ["bucket", "scope"],
            "sharers",
        )
        return self._intersected(matches, threshold)

    def with_copies(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of originals to pairs of all sets, including identical ones, with the lower owner first."""
        duplicated_sets = (
            self.sets.where("owner != original")
            .select("scope", "original", "size")
            .distinct()
        )
        original_pairs = pairs.selectExpr(
            "scope", "owner_a AS a", "owner_b AS b", "shared_count", "similarity"
        )
        original_pairs = original_pairs.union(
            duplicated_sets.selectExpr("scope", "original", "original", "size", "1D")
        )
        owners = checkpoint_with_stats(self.sets).join_side
        return (
            original_pairs.join(
                owners.selectExpr("scope", "original AS a", "owner AS first"),
                ["scope", "a"],
            )
            .repartition(self._tasks, "first")
            .join(
                owners.selectExpr("scope", "original AS b", "owner AS second"),
                ["scope", "b"],
            )
            .where("a != b OR first < second")
            .withColumns(
                expr_map(
                    owner_a="least(first, second)", owner_b="greatest(first, second)"
                )
            )
            .select("scope", "owner_a", "owner_b", "shared_count", "similarity")
        )

    def _prefixes(self, threshold: float) -> DataFrame:
        """Return each set's rarest elements. ``rest`` counts the elements from that position to the end of the set."""
        with_frequency = with_group_size(self._members, _ELEMENT_KEY, "frequency")
        ranked = number_rows(
            with_frequency,
            _SET_KEY,
            ["frequency", "element"],
            "position",
            self._largest,
        )
        shared_elements = ranked.where("frequency > 1").withColumns(
            expr_map(rest=f"size - position + 1 + {_EPSILON}")
        )
        return shared_elements.where(f"rest >= size * {threshold}D").drop("position")

    def _links_to_hubs(self, prefixes: DataFrame, threshold: float) -> DataFrame:
        """Return the similar pairs between each element's smallest set (its hub) and its other sets."""
        hub_aggs = aliased_exprs(
            size_a="min(size)",
            owner_a="min(struct(size, owner)).owner",
            holders="count(*)",
        )
        hub_matches = look_up(
            _with_side_suffix(prefixes, "b"),
            checkpoint_with_stats(prefixes.groupBy(*_ELEMENT_KEY).agg(*hub_aggs)),
            _ELEMENT_KEY,
            "holders",
        )
        return self._intersected(hub_matches, threshold).selectExpr(
            "scope", "owner_a AS a", "owner_b AS b"
        )

    def _verified(self, matches: DataFrame, threshold: float) -> DataFrame:
        """Verify the pairs that pass the positional filter: enough elements remain at the match to reach the threshold."""
        positional_filter = f"least(rest_a, rest_b) >= (size_a + size_b) * {_min_overlap_fraction(threshold)}D"
        return self._intersected(matches.where(positional_filter), threshold)

    def _intersected(self, matches: DataFrame, threshold: float) -> DataFrame:
        """Filter pairs by exact similarity, intersecting chunk by chunk. The larger set determines the chunk count."""
        size_filter = f"(size_a < size_b OR size_a = size_b AND owner_a < owner_b) AND size_a / size_b >= {threshold}D"
        candidates = matches.where(size_filter).select(*_PAIR_COLUMNS).distinct()
        chunk_counts_sql = f"transform(sequence({_split_level_sql('size')}, {_split_level_sql(f'size / {threshold}D + 1')}), level -> 1L << level)"
        chunks = (
            self._members.selectExpr(
                *_SET_KEY, "element", f"explode({chunk_counts_sql}) AS pieces"
            )
            .groupBy(
                *_SET_KEY, "pieces", *aliased_exprs(piece="pmod(hash(element), pieces)")
            )
            .agg(*aliased_exprs(elements="collect_list(element)"))
        )
        return (
            candidates.withColumns(expr_map(pieces=_chunk_count_sql("size_b")))
            .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
            .join(
                _with_side_suffix(chunks, "a"), ["owner_a", "scope", "pieces", "piece"]
            )
            .join(
                _with_side_suffix(chunks, "b"), ["owner_b", "scope", "pieces", "piece"]
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                *aliased_exprs(
                    shared_count="sum(size(array_intersect(elements_a, elements_b)))"
                )
            )
            .withColumns(
                expr_map(similarity="shared_count / (size_a + size_b - shared_count)")
            )
            .where(f"similarity >= {threshold}D")
        )


def _split_level_sql(size: str) -> str:
    return f"int(greatest(ceil(log2(({size}) / {PIECE_ELEMENTS})), 0))"


def _chunk_count_sql(size: str) -> str:
    """Return SQL for the number of chunks needed for a set of this size, rounded up to a power of two."""
    return f"1L << {_split_level_sql(size)}"
