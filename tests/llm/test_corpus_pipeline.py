"""Test the pipeline stages end to end, and every job on empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from chartledger.llm import jobs
from chartledger.llm.bpe import Vocabulary, decode_tokens
from chartledger.llm.inputs import read_documents
from chartledger.sources.scratch import materialize_to_parquet
from tests.llm.builders import (
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def write_folder(folder, **rows_by_table) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=False)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    footer = random_text(100, 36)
    benchmark_item = random_text(101, 30)
    texts = {
        1: f"{random_text(1, 60)}\n{footer}",
        2: f"{random_text(2, 60)}\n{footer}",
        3: random_text(3, 20),
        4: f"{random_text(1, 60)}\n{footer}",
        5: random_text(5, 900, line_words=10),
        6: random_text(5, 900, line_words=11) + " end",
        7: f"{random_text(7, 60)} {benchmark_item}",
    }
    documents = [
        (doc_id, text, "xx", "site", len(text)) for doc_id, text in texts.items()
    ] + edge_case_documents()
    input_dir = write_folder(
        tmp_path, documents=documents, benchmark=[(1, benchmark_item)]
    )
    docs_df = with_placeholder_columns(
        read_documents(spark, input_dir),
        "kept",
        "row",
        "n_words",
        "removed_lines",
        "text_hash",
        "a.b",
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, input_dir), "stage")
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.where("source = 'site'").collect())
        )
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 5, 7],
        [1, 2, 5],
        [1, 2, 5],
    ]

    rows = decode_tokens(
        docs_df, Vocabulary.from_file(jobs.RANKS_FILE, tokenizer_dir)
    ).collect()
    assert sorted(row.doc_id for row in rows) == [
        -(2**63),
        1,
        2,
        5,
        9006,
        9007,
        9007,
        9010,
    ]
    assert {(row.kept, row.row, row.removed_lines) for row in rows} == {
        ("kept", "row", "removed_lines")
    }
    decoded = {row.doc_id: (row.decoded.decode(), row.n_chars) for row in rows}
    assert decoded[1] == (texts[1], len(texts[1])) and decoded[2] == (
        random_text(2, 60),
        len(random_text(2, 60)),
    )


def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_dir):
    input_dir = write_folder(tmp_path)
    module_functions = {
        name: job
        for name, job in getmembers(jobs, isfunction)
        if job.__module__ == jobs.__name__
    }
    public_jobs = [
        corpus_pipeline.run,
        *(job for name, job in module_functions.items() if not name.startswith("_")),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, input_dir).collect(), public_jobs))
            == [[]] * 11
        )
