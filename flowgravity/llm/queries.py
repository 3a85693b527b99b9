"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    left,
    length,
    lit,
    lower,
    sha2,
    shiftright,
    size,
    transform,
)

from flowgravity.llm.batches import map_texts, configure_arrow_batch_size, sanitize_text
from flowgravity.llm.bpe import BytePairCodec
from flowgravity.llm.chat_formatting import format_conversations
from flowgravity.llm.embedding_dedup import CollisionIndex, deduplicate_embeddings
from flowgravity.llm.html_extraction import extract_main_text
from flowgravity.llm.jaccard_join import jaccard_join
from flowgravity.llm.language_id import identify_languages, train_language_model
from flowgravity.llm.lm_scoring import TextScorer
from flowgravity.llm.mixing import Mixture, plan_mixture
from flowgravity.llm.neighbours import with_next_value
from flowgravity.llm.secret_samples import generate_labelled_samples
from flowgravity.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from flowgravity.llm.sharding import plan_shards
from flowgravity.llm.source_divergence import TermCounts
from flowgravity.llm.spot_signatures import (
    compare_versions,
    length_partition,
    match_fingerprints,
)
from flowgravity.llm.vector_codes import ProductQuantiser, with_group_errors
from flowgravity.runtime import broadcast_if_small, checkpoint, scratch_scope

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 16
MATCH_THRESHOLD = 0.8
# Weights are assigned to sources in name order, cycling as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read the Parquet table ``name`` from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    vocab_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return BytePairCodec.load(spark, f"{vocab_dir}/{VOCABULARY_FILE}")


def plan_default_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5 times the corpus size using ``SOURCE_WEIGHTS``, with at most two epochs per source."""
    weight = lit(list(SOURCE_WEIGHTS))[col("source_no") % len(SOURCE_WEIGHTS)]
    return plan_mixture(docs, weight, total_share=1.5, max_epochs=2)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at cosine similarity 0.98, its cluster, and whether it is kept."""
    return deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings"),
        CollisionIndex(0.98),
        group_col="label",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, score and language count. 20% of documents are held out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.mixture").alias("n_languages"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length in code points, and the words removed as repeats or based on markup."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "repeated_words", "framing_words"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those matches, and all findings as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id",
        SecretScanner.train(generate_labelled_samples(docs))
        .spans("text")
        .alias("found"),
    )

    def filter_spans(*kinds: str):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans):
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count, and its cluster and matches at a Jaccard similarity of 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, its cluster, and two similarity scores for evaluating the match threshold.

    ``near_next`` is the similarity to the next document, which is usually unrelated. ``near_edited`` is the similarity
    to a copy whose second half is replaced by the start of the next document. It should fall well between
    ``near_next`` and the score of a match.
    """
    docs = read_table(spark, data_dir, "documents")
    with scratch_scope() as scratch:
        duplicates = match_fingerprints(docs, threshold=MATCH_THRESHOLD).where(
            "doc_id != component_id"
        )
        scratch.remove(
            matched := checkpoint(duplicates.select("doc_id", "component_id"))
        )
    paired = with_next_value(
        docs.select("doc_id", sanitize_text("text").alias("text")), "doc_id", "text"
    )
    n_chars = length("text")
    half_length = shiftright(n_chars, 1)
    edited = paired.withColumn(
        "edited", concat(left("text", n_chars - half_length), left("next", half_length))
    )
    return (
        compare_versions(edited, ["edited", "next"])
        .join(broadcast_if_small(matched), "doc_id", "left")
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            "near_edited",
            "near_next",
            length_partition(col("n_signatures"), MATCH_THRESHOLD).alias(
                "length_partition"
            ),
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``NUM_SHARDS`` byte-balanced shards, keeping identical texts adjacent."""
    plan = plan_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, copies_together=True
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, tools: Mapping | None = None
) -> DataFrame:
    """Format each full conversation as one canonical document and report its issues, checking calls against ``tools``."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), tools or {}
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and of their decoded bytes."""
    codec = load_codec(spark, tokenizer_dir)

    def compute_token_stats(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode_batch(texts)
        packed_ids = (
            row.values.to_numpy().astype("<u4").tobytes() for row in token_ids
        )
        digests = (
            pa.array(
                [hashlib.sha256(payload).hexdigest() for payload in payloads],
                pa.string(),
            )
            for payloads in (packed_ids, codec.decode_batch(token_ids).to_pylist())
        )
        counts = token_ids.value_lengths().cast(pa.int64())
        return pa.StructArray.from_arrays(
            [counts, *digests], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    stats = map_texts(
        "text",
        compute_token_stats,
        "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>",
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", stats.alias("trip"))
        .select("doc_id", "trip.*")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words ``plan_default_mixture`` samples.

    Also includes the shard and position of the document's first and second occurrences, or null where there is none.
    """
    stats = plan_default_mixture(read_table(spark, data_dir, "documents")).ledger()
    prefixes = enumerate(("", "second_"))
    cols = (
        get("places", i)[name].alias(prefix + name)
        for i, prefix in prefixes
        for name in ("shard", "position")
    )
    return stats.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", *cols
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log-probability under a unigram and a neural model. 10% are held out."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    scorer, scores = TextScorer.train_and_score(
        docs, ~col("held_out"), keep=["doc_id", "held_out"]
    )
    train_tokens = lit(scorer.lexicon.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences (``pair``) and distinctive terms (``term``) for each language and source."""
    counts = TermCounts.of(read_table(spark, data_dir, "documents"), least_documents=3)
    pairs = counts.source_divergences()
    terms = counts.distinctive_terms(200)
    combined = pairs.withColumn("part", lit("pair")).union(
        terms.withColumn("part", lit("term"))
    )
    return combined.select("lang", "source", "part", "item", "value", "rank")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 4-byte code, its own and its label's quantisation error, and a codebook hash."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    quantiser = ProductQuantiser.train(
        vectors, parts=4, entries=256, rounds=4, scale=1_024
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantiser.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return with_group_errors(quantiser.encode(vectors), "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
