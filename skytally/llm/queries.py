"""Corpus queries that run each operator on a data directory and return one row of metrics per document.

Large outputs, such as texts and token ids, are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import bpe
from skytally.llm.documents import read_documents, read_quality_labels, text
from skytally.llm.exact_dedup import find_exact_duplicates, normalise_text
from skytally.llm.jaccard_join import find_near_duplicates
from skytally.llm.licenses import scan_licenses
from skytally.llm.mixing import plan_mix
from skytally.llm.personal_data import DETECTORS
from skytally.llm.quality_classifier import score_quality
from skytally.llm.quality_rules import (
    STATISTICS,
    apply_rules,
    learn_rules,
    with_text_statistics,
)
from skytally.llm.recipe import SOURCE_MIX, is_held_out, train_quality_model
from skytally.llm.suffix_dedup import remove_repeated_substrings
from skytally.llm.token_counts import count_tokens, sentence_sections
from skytally.llm.vocabulary import Vocabulary
from skytally.sources.shared import keep_as_table


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing every 200-byte substring that occurs more than once in the corpus."""
    n_bytes = F.octet_length(text()).cast("long")
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member of the group is kept."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", _sha256(normalise_text(text()))
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its results under the fixed rules and those learned from labels."""
    stats_df = keep_as_table(
        with_text_statistics(read_documents(spark, data_dir)).select(
            "doc_id", *STATISTICS
        )
    )
    rules = learn_rules(stats_df.join(read_quality_labels(spark, data_dir), "doc_id"))
    return apply_rules(stats_df, rules).drop("n_lines", "n_capitals")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence notices: positions of the three base phrases, all labels and the top score."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices = F.col("licenses")
    base_notices = F.filter(notices, lambda notice: notice["base"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the words it contributes to the standard mix."""
    plan_df = plan_mix(read_documents(spark, data_dir), **SOURCE_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens in total, in its first, middle and last sentences, and in its longest sentence."""

    def sum_section_tokens(name: str) -> Column:
        counts = F.filter("sections", lambda section: section["name"] == name)[
            "n_tokens"
        ]
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    return count_tokens(
        read_documents(spark, data_dir), Vocabulary.load(), sentence_sections(text())
    ).select(
        "doc_id",
        "n_tokens",
        *(
            sum_section_tokens(name).alias(f"{name}_tokens")
            for name in ("lead", "body", "closing")
        ),
        F.size("sections").cast("long").alias("n_sentences"),
        F.coalesce(F.array_max("sections.n_tokens"), F.lit(0)).alias(
            "longest_sentence_tokens"
        ),
        "n_crossing",
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
