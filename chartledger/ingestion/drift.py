"""Schema drift detection: compare the keys and types in feed documents with those the normalizer reads.

A renamed key or changed type raises no error in the normalizer; it silently produces a null column.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode_outer, expr, regexp_replace, when
from pyspark.sql.types import ArrayType, DataType, StructType

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.ingestion.feeds import FEED_DOCUMENT, parse_feeds
from chartledger.sources.schemas import to_ddl

# Capture a whole key, or only the quotes of any other string. Once strings are emptied, a value's type can be
# inferred from its text.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"(?=\s*:))|("){_STRING_BODY_PATTERN}(")'
)

_JSON_TYPE_SQL = """CASE coalesce(left(value, 1), 'n')
    WHEN '' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
END"""

_CHILDREN_SQL = """IF(json_type = 'object',
    transform(map_entries(from_json(value, 'map<string, string>')), e -> struct(path || '.' || e.key AS path, e.value)),
    transform(from_json(value, 'array<string>'), element -> struct(path || '[]' AS path, element AS value)))
"""


def _iter_schema_paths(
    data_type: DataType, path: str = "$", depth: int = 0
) -> Iterator[tuple[int, str, str]]:
    """Yield the depth, path and JSON type of every value that a schema accepts."""
    if isinstance(data_type, StructType):
        yield depth, path, "object"
        for field in data_type:
            yield from _iter_schema_paths(
                field.dataType, f"{path}.{field.name}", depth + 1
            )
    elif isinstance(data_type, ArrayType):
        yield depth, path, "array"
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]", depth + 1)
    else:
        yield from ((depth, path, json_type) for json_type in ("string", "number"))


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Return counts, first and last seen times, and ``is_read`` per ``path`` and ``json_type`` in valid documents.

    Paths look like ``$.feed.results[].genres[].name``. Children of values the normalizer doesn't read are omitted.
    """
    schema_paths = list(_iter_schema_paths(StructType.fromDDL(to_ddl(FEED_DOCUMENT))))
    is_read = concat_ws(" ", "path", "json_type").isin(
        [f"{path} {json_type}" for _, path, json_type in schema_paths]
    )
    file_cols = ("file_name", "modified_at")
    masked_payload = regexp_replace("payload", _KEY_OR_STRING_PATTERN, "$1$2$3").alias(
        "value"
    )
    values = parse_feeds(files).where("document IS NOT NULL")
    values = values.select(
        *file_cols,
        masked_payload,
        *aliased_exprs(path="'$'", json_type="'object'", count="1L"),
    ).repartition(*file_cols)

    # Each iteration explodes one nesting level. An expanded parent keeps its row, with its value set to null.
    for _ in range(max(depth for depth, _, _ in schema_paths)):
        is_expandable = is_read & expr(
            "json_type IN ('object', 'array') AND value IS NOT NULL"
        )
        nodes = when(is_expandable, expr(f"concat({_CHILDREN_SQL}, array(NULL))"))
        node_cols = expr_map(path="coalesce(node.path, path)", value="node.value")
        values = values.withColumn("node", explode_outer(nodes)).withColumns(node_cols)
        values = values.withColumns(
            expr_map(json_type=f"IF(node IS NULL, json_type, {_JSON_TYPE_SQL})")
        )
        values = values.groupBy(*file_cols, "path", "json_type", "value").agg(
            *aggregate_each("sum", "count")
        )

    usage_aggs = aliased_exprs(
        value_count="sum(count)",
        file_count="count(DISTINCT file_name)",
        first_seen_at="min(modified_at)",
        last_seen_at="max(modified_at)",
    )
    return (
        values.groupBy("path", "json_type")
        .agg(*usage_aggs)
        .withColumn("is_read", is_read)
    )
