"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, struct

from chartledger.functions.columns import aliased_exprs
from chartledger.operators.joins import null_safe_join
from chartledger.sources.scratch import materialize_to_parquet

# Composite key that handles null or duplicate ids. Rows with the same key are treated as the same document.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` to the shared scratch directory and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize_to_parquet(
            rows.observe(observation, *aliased_exprs(**aggregates)), purpose
        ),
        observation.get,
    )


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY`` from a documents DataFrame."""
    return aliased_exprs(doc_id="bigint(doc_id)", text_hash="xxhash64(text)")


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Undo ``pack_rows`` and add ``result_columns``, replacing original columns of the same name (ignoring case)."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | {name.lower(): col(name) for name in result_columns}).values()
    )


def join_documents(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack ``docs`` and null-safe join to ``annotations``, which must have at most one row per ``DOCUMENT_KEY``."""
    return null_safe_join(
        pack_rows(docs, *document_key()), annotations, DOCUMENT_KEY, how
    )
