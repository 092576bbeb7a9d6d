from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from swipeguard.llm.byte_bpe import ByteBpe, read_ranks
from swipeguard.sources.datasets import table_path
from tests.builders import records
from tests.llm import brute_force
from tests.llm.corpora import (
    make_cluster_with_transitive_duplicate,
    make_document_table,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)

NUM_CLEAN_DOCUMENTS = 120
FOOTER = "\nAll rights reserved."


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's input rows, keyed by stage name, and the final output."""
    rng = random.Random(12)
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {
            "text": generate_text(rng, 150, lang) + FOOTER * (n < 50),
            "lang": lang,
            "source": f"site-{n % 12:02}",
        }
        for n, lang in enumerate(["ka", "gr"] * (NUM_CLEAN_DOCUMENTS // 2))
    ]
    rows += [
        {"text": text, "source": "site-00"}
        for text in (None, "", "1234 5678", "ᚠᚢᚦ ᚨᚱᚲ")
    ]
    rows += [
        rows[60] | {"lang": None},
        rows[61] | {"text": apply_random_edits(rng, rows[61]["text"], 1)},
    ]
    rows.append(rows[62] | {"doc_id": 62})
    table = make_document_table(rows)
    table = table.append_column("score", pa.array(["own"] * len(rows)))
    pq.write_table(
        table.append_column("removed_lines", table["score"]),
        table_path(data_dir, "documents"),
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs[name] = records(docs, "doc_id")
            return stage(spark, docs, sf_dir)

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        result_df = corpus_pipeline.run(spark, str(data_dir))
    return stage_inputs, records(
        ByteBpe(spark, read_ranks(spark)).decode(result_df), "doc_id"
    )


def test_every_stage_receives_original_columns(stages):
    stage_inputs, _ = stages
    assert len({tuple(rows[0]) for rows in stage_inputs.values()}) == 1
    assert all(
        row["score"] == row["removed_lines"] == "own"
        for rows in stage_inputs.values()
        for row in rows
    )


def test_filters_remove_only_invalid_documents_boilerplate_and_duplicates(stages):
    stage_inputs, _ = stages
    assert {row["doc_id"] for row in stage_inputs["line_dedup"]} == {
        *range(NUM_CLEAN_DOCUMENTS),
        NUM_CLEAN_DOCUMENTS + 4,
        NUM_CLEAN_DOCUMENTS + 5,
    }
    assert [row["lang"] for row in stage_inputs["line_dedup"][-2:]] == ["ka", "gr"]
    expected_texts = [
        row["text"].removesuffix(FOOTER) for row in stage_inputs["line_dedup"]
    ]
    assert [row["text"] for row in stage_inputs["near_duplicates"]] == expected_texts
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_inputs["near_duplicates"]
    )
    assert [row["doc_id"] for row in stage_inputs["source_mix"]] == list(
        range(NUM_CLEAN_DOCUMENTS)
    )


def test_output_is_tokenized_weighted_mixture(stages):
    stage_inputs, result = stages
    assert Counter(row["source"] for row in result) == {
        f"site-{n:02}": 5 * (n % 3 + 1) for n in range(12)
    }
    assert [row["decoded"].decode() for row in result] == [
        row["text"] for row in stage_inputs["byte_bpe"]
    ]
    assert all(row["round_trips"] for row in result)


def test_long_transitive_duplicate_is_deduplicated_with_its_cluster(spark, tmp_path):
    texts = make_cluster_with_transitive_duplicate(2004, range(300, 300 + 44 * 30, 30))
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in enumerate(texts)
    }
    edges = brute_force.jaccard_links(shingle_sets, Fraction("0.8"))
    assert {pair: similarity for pair, similarity in edges.items() if 21 in pair} == {
        (20, 21): 1780 / 2220
    }
    assert set(brute_force.components(shingle_sets, edges).values()) == {0}
    deduplicated_df = dict(corpus_pipeline.STAGES)["near_duplicates"](
        spark, documents(spark, texts), str(tmp_path)
    )
    assert collect_results(deduplicated_df, "doc_id") == [(0,)]


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(make_document_table([]), table_path(tmp_path, "documents"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
