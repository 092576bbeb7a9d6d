"""Test the predefined jobs against sample and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from swipeguard.llm import queries, queries_sql
from swipeguard.llm.__main__ import main
from swipeguard.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from swipeguard.sources import folders
from swipeguard.sources.datasets import table_path
from tests.comparison import assert_same_rows
from tests.llm import brute_force

COLUMNS = {
    "jaccard_components": "doc_id int64, n_shingles int64, component_id int64",
    "embedding_near_duplicates": "vec_id int64, n_links int64, component_id int64, kept bool",
    "balanced_shards": (
        "doc_id int64, size int64, text_crc32 int64, law string, shard int32, slot int64, grown_shard int32"
    ),
    "exact_duplicates": "doc_id int64, keep_id int64, group_size int64, kept bool, text_sha256 string",
    "boilerplate_lines": "doc_id int64, n_removed int64, text string",
    "source_mix": (
        "doc_id int64, size int64, source_size int64, target double, taken int64, source string, copies int32"
    ),
    "bpe_round_trip": "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256 string",
    "predicted_languages": "doc_id int64, held_out bool, lang_pred string, score double",
    "repeated_passages": "doc_id int64, n_words int64, n_removed int64, kept_sha256 string",
    "repeated_bytes": "doc_id int64, n_bytes int64, n_removed int64, n_spans int64, kept_sha256 string",
}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    """Provide a function that returns a job's result sorted by ID.

    All jobs run concurrently because a single job leaves most cores idle.
    """
    empty_dir = tmp_path_factory.mktemp("no-documents")
    for name in ("documents", "embeddings"):
        pq.write_table(
            pq.read_schema(table_path(sample_dir, name)).empty_table(),
            table_path(empty_dir, name),
        )

    def run_job(name: str, is_empty: bool) -> pa.Table:
        table = getattr(queries, name)(
            spark, str(empty_dir) if is_empty else sample_dir
        ).toArrow()
        return table.sort_by(table.column_names[0])

    with ThreadPoolExecutor(5) as pool:
        futures = {
            case: pool.submit(run_job, *case)
            for case in product(COLUMNS, (False, True))
        }
    return lambda name, is_empty=False: futures[name, is_empty].result()


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pandas()
    )


@pytest.mark.parametrize("name", COLUMNS)
def test_schema_matches_for_empty_and_non_empty_input(run, name):
    for table in (run(name), run(name, is_empty=True)):
        assert (
            ", ".join(f"{field.name} {field.type}" for field in table.schema)
            == COLUMNS[name]
        )
    assert len(run(name, is_empty=True)) == 0 < len(run(name))


@pytest.mark.parametrize(
    "name", [name for name in COLUMNS if hasattr(queries_sql, name.upper())]
)
def test_job_matches_reference_sql(run, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(sample_dir, 'documents')}'"
        )
        assert_same_rows(
            run(name), pa.table(connection.sql(getattr(queries_sql, name.upper())))
        )


def test_embedding_edges_match_brute_force(run, sample_dir):
    rows = pq.read_table(table_path(sample_dir, "embeddings")).to_pylist()
    edges = brute_force.cosine_links([tuple(row.values()) for row in rows], 0.93)
    actual = run("embedding_near_duplicates").to_pandas()
    assert actual.n_links.sum() == 2 * len(edges)
    assert dict(zip(actual.vec_id, actual.component_id)) == brute_force.components(
        actual.vec_id, edges
    )


def test_shards_are_balanced_and_colocate_duplicates(run, documents):
    actual = run("balanced_shards").to_pandas()
    assert list(actual.text_crc32) == [
        zlib.crc32(text.encode()) for text in documents.text
    ]
    assert actual.groupby(documents.text).shard.nunique().max() == 1
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.25 * shard_sizes.min()
    )


def test_each_source_is_within_half_a_document_of_target(run, documents):
    actual = run("source_mix").to_pandas()
    assert list(actual["size"]) == [
        len(brute_force.words(text)) for text in documents.text
    ]
    source_stats = actual.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(actual["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_token_digests_match_tiktoken(spark, run, documents):
    reference_tokenizer = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(spark),
        special_tokens={},
    )
    actual = run("bpe_round_trip").to_pandas()
    expected_ids = [
        np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        for text in documents.text
    ]
    assert list(actual.ids_sha256) == [
        sha256(token_ids.tobytes()) for token_ids in expected_ids
    ]
    assert list(actual.decoded_sha256) == [
        sha256(text.encode()) for text in documents.text
    ]


def test_language_predictions_are_accurate_on_held_out_documents(run, documents):
    actual = run("predicted_languages").to_pandas()
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in documents.doc_id
    ]
    assert (actual.lang_pred == documents.lang)[actual.held_out].mean() >= 0.98
    assert actual.score.between(0, 1).all()


def test_repeated_bytes_match_brute_force(run, documents):
    texts = [text.encode() for text in documents.text]
    actual = run("repeated_bytes").to_pandas()
    spans = brute_force.removed_spans(texts, 200)
    assert list(actual.n_spans) == list(map(len, spans))
    assert list(actual.kept_sha256) == [
        sha256(brute_force.remove_spans(*pair)) for pair in zip(texts, spans)
    ]


def test_cli_saves_job_result(spark, run, sample_dir, tmp_path):
    main(["exact_duplicates", "--data", sample_dir, "--save", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").toArrow(), run("exact_duplicates")
    )


@pytest.mark.parametrize("name", ["balanced_shards", "exact_duplicates", "source_mix"])
def test_plans_contain_no_python_operators_or_cross_joins(
    spark, sample_dir, monkeypatch, name
):
    original_write, step_dfs = folders._written, []
    monkeypatch.setattr(
        folders,
        "_written",
        lambda df, path: step_dfs.append(df) or original_write(df, path),
    )
    step_dfs.append(getattr(queries, name)(spark, sample_dir))
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in step_dfs)
    assert len(step_dfs) > 1 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans
    )
