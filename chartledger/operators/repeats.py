"""Turning counts back into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from chartledger.operators.sizing import task_count

CHUNK_ROWS = 20_000


def repeat_rows(
    rows: DataFrame, count: str, number: str, key: Sequence[str] = ()
) -> DataFrame:
    """Each row as often as its column ``count`` says, with the copies numbered from 1 in ``number``.

    A large count is cut into chunks that different tasks expand. They are dealt out by all columns, or by
    a ``key`` that tells most rows apart; columns that no reader needs are then left out of all earlier steps.
    """
    total = col(count).cast("bigint")
    starts = sequence(lit(1).cast("bigint"), total, lit(CHUNK_ROWS).cast("bigint"))
    chunks = rows.where(total > 0).withColumn(number, explode(starts))
    spread = chunks.repartition(
        task_count(rows.sparkSession), *([*key, number] if key else chunks.columns)
    )
    last = least(col(number) + CHUNK_ROWS - 1, total)
    return spread.withColumn(number, explode(sequence(number, last))).drop(count)
