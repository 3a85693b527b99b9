"""Corpus preprocessing pipeline: language filtering, near-duplicate removal, secret masking, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    min_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from flowgravity.llm.batches import configure_arrow_batch_size
from flowgravity.llm.copies import content_digest
from flowgravity.llm.jaccard_join import jaccard_join
from flowgravity.llm.language_id import identify_languages, train_language_model
from flowgravity.llm.mixing import with_shard_positions
from flowgravity.llm.queries import load_codec, read_table, plan_default_mixture
from flowgravity.llm.secret_samples import generate_labelled_samples
from flowgravity.llm.secret_scan import SecretScanner
from flowgravity.runtime import broadcast_if_small, checkpoint

# Low enough to accept a text that mixes four known languages, or a short text whose words occur in two of them.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter to languages present in the labelled documents and set ``lang`` to the detected language.

    Null texts, texts without letters and texts in unknown scripts are dropped. A null ``lang`` is filled in. If there
    are no labelled documents to train on, the input is returned unchanged. Long texts are not truncated. Duplicate
    rows each count in training and get the same prediction. Ties are broken by language name, ascending.
    """
    configure_arrow_batch_size(spark)
    model = train_language_model(docs)
    if model.table.isEmpty():
        return docs
    scored_df = identify_languages(
        docs.select(struct("*").alias("doc")), model, text_col="doc.text"
    )
    known_df = scored_df.where(col("language.score") >= MIN_LANGUAGE_SCORE)
    return known_df.select(
        col("doc").withField("lang", col("language.lang")).alias("doc")
    ).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (5-word shingles, Jaccard threshold 0.8).

    Null texts and texts without words never match and are retained. Long texts are compared on all their shingles.
    Rows with a null id are dropped, and rows that share an id are deduplicated deterministically.
    """
    configure_arrow_batch_size(spark)
    components_df = jaccard_join(docs, width=5, threshold=0.8, count_links=False)
    near_duplicate_ids = components_df.where("doc_id != component_id").select("doc_id")
    non_unique_ids = (
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    flagged_ids = near_duplicate_ids.withColumn("goes", lit(True)).union(
        non_unique_ids.withColumn("goes", lit(False))
    )
    drop_flags_df = checkpoint(
        flagged_ids.groupBy("doc_id").agg(F.max("goes").alias("goes"))
    )

    keyed_df = docs.where("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("doc")
    )
    result_df = keyed_df.join(broadcast_if_small(drop_flags_df), "doc_id", "left_anti")
    if not (ids_to_dedupe := drop_flags_df.where("NOT goes")).isEmpty():
        tiebreaker = struct(content_digest("doc.text"), xxhash64(to_json("doc")))
        deduped_df = (
            keyed_df.join(ids_to_dedupe, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_by("doc", tiebreaker))
        )
        result_df = result_df.union(deduped_df)
    return result_df.select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars``.

    All rows are retained, including duplicates. Null and empty texts are unchanged, and long texts are scanned in
    full.
    """
    configure_arrow_batch_size(spark)
    masked_df = docs.withColumn(
        "text", SecretScanner.train(generate_labelled_samples(docs)).redact("text")
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights, and shuffle the result into shards.

    Each shard is one partition, and therefore one output file. A null source is treated as a separate source. Null
    texts and texts without words are excluded, and long texts are never truncated. Rows that share an id, including
    exact duplicates, are treated as separate documents.
    """
    return plan_default_mixture(docs).rows()


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each input row, including duplicates, into (doc_id, lang, source, shard, position, token_ids, n_tokens).

    Sorting by shard and position restores the order of the mixture. Null and empty texts have no tokens, and long
    texts are not truncated.
    """
    configure_arrow_batch_size(spark)
    token_ids = load_codec(spark).encode("text").alias("token_ids")
    encoded_df = with_shard_positions(docs).select(
        "doc_id", "lang", "source", "shard", "position", token_ids
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
