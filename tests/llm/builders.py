"""Builders for small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ri",
    "vo",
    "é",
    "ß",
    "qu",
    "zen",
    "bar",
    "dos",
    "fi",
    "gu",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate seeded random text in which word trigrams are unlikely to repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, non-Latin scripts, duplicate rows and ids, extreme ids and very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c\n"),
        (9004, "word"),
        (9005, "Ünï ÇODE   x y 漢字かな 😀😀 é \x00 \x1c it's\r\n1234 #*$%&|<>"),
        (9006, random_text(9006, 80)),
        (9006, random_text(9006, 80)),
        (9007, random_text(9007, 70)),
        (9007, random_text(9008, 70)),
        (None, random_text(9007, 70)),
        (None, None),
        (-(2**63), random_text(9009, 60)),
        (2**63 - 2, random_text(9009, 60)),
        (9010, random_text(9010, 30_000)),
        (9011, "a" * 3000),
    ]


def make_dataframe(
    spark: SparkSession, documents: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of the documents with three partitions."""
    rows = [{id_column: doc_id, "text": text} for doc_id, text in documents]
    table = pa.Table.from_pylist(
        rows, pa.schema({id_column: pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(3)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def nulls_last_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders ids ascending with nulls last."""
    return doc_id is None, doc_id or 0


def uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
