"""Test each stage of the corpus pipeline. The documents and the credential in them are fake."""

import re

import pytest

import corpus_pipeline
from hearthline.llm import queries
from hearthline.session import materialize
from hearthline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_records


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, tiny):
    benchmark_text = read_table(spark, tiny, "benchmark").first().text
    rows = [
        (1, generate_text(1)),
        (2, "spam " * 300),
        (3, generate_text(1).replace(" ", "\n", 3)),
        (4, f"{generate_text(4)} {benchmark_text}"),
        (5, f"{generate_text(5)} password = madeup123"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(
        spark, rows, "kept", "fingerprint", "leaks", "secrets", "rate"
    ).selectExpr(
        "*",
        "string(NULL) lang",
        "if(doc_id > 1, 'a', NULL) source",
        "bigint(NULL) n_chars",
    )
    *filtered_dfs, mixed_df = collect_stage_results(spark, docs_df, tiny)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [
        [doc_id for (doc_id,) in collect_records(df, "doc_id")] for df in filtered_dfs
    ] == [
        [None, -3, 1, 3, 4, 5, 905, 905, 905],
        [None, -3, 1, 4, 5, 905, 905],
        *[[None, -3, 1, 5, 905, 905]] * 2,
    ]
    redacted_text = f"{generate_text(5)} password = [REDACTED]"
    assert collect_records(
        filtered_dfs[-1].filter("doc_id = 5"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]
    assert (
        set()
        < set(collect_records(mixed_df, "text"))
        <= set(collect_records(filtered_dfs[-1], "text"))
    )


def test_all_stages_handle_empty_input(spark, tiny):
    docs_df = read_table(spark, tiny, "documents").limit(0)
    assert all(df.isEmpty() for df in collect_stage_results(spark, docs_df, tiny))


def test_end_to_end_run_removes_duplicates_leaks_and_secrets(spark, tiny):
    texts = dict(collect_records(corpus_pipeline.run(spark, tiny), "doc_id", "text"))
    items = [text for _, text in collect_records(read_table(spark, tiny, "benchmark"))]
    assert len(set(texts.values())) == len(texts) > 50
    assert not any(item in text for text in texts.values() for item in items)
    assert not any(re.search("[0-9a-f]{24}", text) for text in texts.values())


@pytest.mark.parametrize("query", [queries.linked_secrets, queries.compression_quality])
def test_row_level_queries_avoid_shuffle_and_prune_columns(spark, tiny, capsys, query):
    query(spark, tiny).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert len(re.findall(r"\(\d+\) \w*Python", plan)) == (
        query is queries.compression_quality
    )
