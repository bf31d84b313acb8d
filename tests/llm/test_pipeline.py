"""Test the corpus pipeline on synthetic documents designed to exercise every stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import random_words
from tests.samples import make_df, collect_sorted
from tickloom.sources.dataset import get_table_path
from tickloom.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write_tables(documents: list, labels: list, benchmark: list) -> str:
        make_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
            get_table_path(str(tmp_path), "documents")
        )
        make_df(spark, "doc_id long, toxic int", labels).write.parquet(
            get_table_path(str(tmp_path), "labels")
        )
        make_df(spark, "item_id long, text string", benchmark).write.parquet(
            get_table_path(str(tmp_path), "benchmark")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(random_words(rng, 60) + ["nitwit"] * 3 * (doc_id < 20))
        for doc_id in range(200)
    }
    benchmark_item = " ".join(random_words(rng, 30))
    texts |= {
        200: texts[50],
        201: f"a line of its own\n{texts[51].upper()}",
        202: texts[52][:150] + texts[52][150:].replace(" ", "\n", 1) + " more",
        203: f"before {benchmark_item} after",
        204: None,
        205: "",
        None: "a document without an id",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        [*rows, rows[60]],
        [(doc_id, int(doc_id < 20)) for doc_id in range(200)],
        [(1, benchmark_item)],
    )

    docs, dropped_by_stage = (
        spark.read.parquet(get_table_path(data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_columns_df = docs.selectExpr(
            "*", "1 AS score", "1 AS removed_lines", "1 AS doc", "1 AS contaminated"
        )
        output_df = materialize(stage(spark, conflicting_columns_df, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_rows = collect_sorted(
            docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        )
        dropped_by_stage[name], docs = [doc_id for (doc_id,) in dropped_rows], output_df
    assert list(dropped_by_stage.values()) == [list(range(20)), [200], [60, 202], [203]]
    assert collect_sorted(docs.where("doc_id = 201"), "text", "n_chars") == [
        ("a line of its own", 17)
    ]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted(encoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in collect_sorted(docs, "doc_id", "text")
    ]


def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert collect_sorted(corpus_pipeline.run(spark, write_corpus([], [], []))) == []
