"""Queries that apply each operator to a full corpus table. Each takes a SparkSession and the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, chat, toxicity
from tickloom.llm.decontamination import flag_contamination
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.line_dedup import FuzzyLineDeduplicator
from tickloom.llm.passage_dedup import deduplicate_passages
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.sharding import shard_documents
from tickloom.llm.tables import read_table
from tickloom.llm.vector_search import quantise, top_inner_products

SECRET_SETTING = "spark.tickloom.pseudonym.secret"
# For demos only: this secret is public, so anyone can reverse the pseudonyms it produces.
TRIAL_SECRET = "tickloom trial"


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 64)
    )
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, sf_dir)
    model = toxicity.fit(
        docs, read_table(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return (
        FuzzyLineDeduplicator()
        .deduplicate(_read_texts(spark, sf_dir))
        .withColumn("n_removed", F.size("removed_lines"))
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long passages that duplicate earlier text in the corpus."""
    return deduplicate_passages(_read_texts(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        _read_texts(spark, sf_dir)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    flagged = flag_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"),
        bpe.Tokenizer.from_file(),
        with_decoded=True,
    )
    digests = F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's location across 16 size-balanced shards, with a checksum of its text after the shuffle."""
    return shard_documents(_read_texts(spark, sf_dir), shards=16).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the session's ``SECRET_SETTING`` config."""
    return pseudonymise(
        _read_texts(spark, sf_dir), spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    )


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with its loss mask."""
    return chat.build_prefix_examples(read_table(spark, sf_dir, "conversations"))


def example_audit(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then hash the turns and trainable text parsed back from them."""
    examples = chat.build_prefix_examples(turns, keep_unanswered=True)
    is_last = F.col("example") == F.col("n_examples") - 1
    parsed = examples.select(
        "conv_id",
        F.when(is_last, chat.parse_turns(F.col("text"))).alias("turns"),
        F.struct("example", chat.trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_cols = F.length("loss").cast("long").alias("loss_chars"), F.sha2(
        "loss", 256
    ).alias("loss_sha256")
    return totals.select(
        "conv_id", "n_turns", "turns_sha256", *loss_cols, "formatted_chars"
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
