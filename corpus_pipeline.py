"""Preprocess a corpus: drop toxic documents, repeated lines, near duplicates and benchmark leaks, then tokenise.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, which also contains
``labels`` and ``benchmark``. All but the last return the columns of ``documents``; other input columns are dropped.
Null and empty texts pass through every stage and produce no tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, toxicity
from tickloom.llm.decontamination import flag_contamination
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.line_dedup import FuzzyLineDeduplicator
from tickloom.llm.tables import select_table_columns, read_table
from tickloom.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus' training labels and keep the documents that score below 0.5."""
    train_labels = read_table(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), train_labels)
    return _select_document_columns(
        model.score(_select_document_columns(docs)).where(F.col("score") < 0.5)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Update ``n_chars`` and drop documents that become blank."""
    deduped_df = FuzzyLineDeduplicator().deduplicate(_select_document_columns(docs))
    is_changed = F.size("removed_lines") > 0
    filtered_df = deduped_df.where(~is_changed | F.col("text").rlike(r"\S"))
    if "n_chars" in filtered_df.columns:
        filtered_df = filtered_df.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return _select_document_columns(filtered_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one(
        _select_document_columns(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _select_document_columns(
        flag_contamination(
            _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
        ).where(~F.col("contaminated"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``n_tokens``, the packed ``tokens`` and the decoded ``text``."""
    return bpe.encode(
        _select_document_columns(docs), bpe.Tokenizer.from_file(), with_decoded=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return select_table_columns(df, "documents")
