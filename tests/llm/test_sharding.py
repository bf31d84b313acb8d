"""Test the invariants of histogram-sort sharding."""

import random
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tests.llm.corpus import documents, get_executed_plan, sql
from tests.samples import fail_first_task_attempt, make_df, collect_sorted
from tickloom.llm import queries
from tickloom.llm.sharding import HistogramSort, shard_documents


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_clustered_keys_are_sorted_and_balanced_within_tolerance(spark):
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        None,
        *(10**15 + rng.randrange(10**4) for _ in range(3_000)),
        *range(-1_000, 1_000),
    ]
    df = make_df(
        spark,
        "key long, size long",
        [(key, rng.choice([None, 1, 5, 9])) for key in keys],
    )
    sharded_pdf = (
        HistogramSort(
            fail_first_task_attempt(df), F.col("key"), F.col("size"), 3, tolerance=0.005
        )
        .exchange()
        .toPandas()
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(sharded_pdf) == len(keys)
        and (abs(shard_sizes / shard_sizes.mean() - 1) <= 0.01).all()
    )
    assert (
        sharded_pdf.sort_values(["shard", "slot"])["key"]
        .fillna(0)
        .is_monotonic_increasing
    )
    assert_contiguous_slots(sharded_pdf)


def test_splits_hot_text_across_shards_and_assigns_edge_case_rows(spark):
    rows = [
        (doc_id, "copy é" if doc_id % 2 else f"text {doc_id}")
        for doc_id in range(2_000)
    ]
    rows += [(None, "no id"), (-1, None), (-2, ""), (-3, "twice"), (-3, "twice")]
    sharded_df = shard_documents(
        documents(spark, rows, "shard", "size", "key", "range", "row", "a.b"), 16
    )
    sharded_pdf = sharded_df.toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        sorted(shard_sizes.index) == list(range(16))
        and shard_sizes.max() - shard_sizes.min() <= 2 * 12
    )
    assert sorted(sharded_pdf["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert set(sharded_pdf["key"]) == set(sharded_pdf["a.b"]) == {"extra"}
    assert_contiguous_slots(sharded_pdf)


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    rows = [
        (None, "same") if doc_id % 3 == 0 else (doc_id, f"{doc_id:04}")
        for doc_id in range(960)
    ]
    sharded_pdf = shard_documents(documents(spark, rows), 16).toPandas()
    assert sharded_pdf.groupby("shard").size().tolist() == [60] * 16
    assert_contiguous_slots(sharded_pdf)


def test_handles_oversized_document_and_empty_input(spark):
    sharded_pdf = shard_documents(
        documents(spark, [(1, "a"), (2, "b" * 10**6), (3, "c")]), 16
    ).toPandas()
    assert len(sharded_pdf) == 3 and sharded_pdf["shard"].between(0, 15).all()
    assert_contiguous_slots(sharded_pdf)
    assert collect_sorted(shard_documents(documents(spark, []), 16)) == []


def test_query_shuffles_once_and_is_independent_of_partition_count(spark, dataset):
    manifest_df = queries.shard_manifest(spark, dataset)
    assert get_executed_plan(manifest_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(manifest_df)
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in sql(dataset, "FROM documents ORDER BY doc_id").to_pylist()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert (
        collect_sorted(manifest_df, "doc_id", "size", "text_crc32", "law") == expected
    )

    many_partitions_session = spark.newSession()
    many_partitions_session.conf.set("spark.sql.shuffle.partitions", "50")
    assert collect_sorted(
        queries.shard_manifest(many_partitions_session, dataset)
    ) == collect_sorted(manifest_df)
