"""Tests for text statistics and learned decision lists. The low-quality texts are synthetic."""

import random

from pyspark.sql import functions as F

from skytally.llm.quality_rules import (
    STATISTICS,
    Condition,
    apply_rules,
    learn_rules,
    with_text_statistics,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose


def make_training_examples(spark, start: int, stop: int):
    """Generate labeled statistics. Bad rows have many symbols, or both many capitals and many duplicate lines."""
    random_cols = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(100)) for name in STATISTICS
    }
    constant_cols = {
        "n_words": F.lit(200),
        "word_chars": F.lit(1000),
        "n_lines": F.lit(100),
    }
    is_bad = (F.col("n_symbols") >= 83) | (
        (F.col("n_capitals") >= 64) & (F.col("n_dup_lines") >= 64)
    )
    return (
        spark.range(start, stop)
        .withColumns(random_cols | constant_cols)
        .withColumn("good", ~is_bad)
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", " ", "|", "é\t"], k=size))
        for size in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "a b c",
        f"{prose(1, 40_000)} {prose(1, 20_000)}",
    ]
    rows = by_id(with_text_statistics(documents(spark, texts)))
    assert [tuple(row[name] for name in STATISTICS[:5]) for row in rows] == list(
        map(brute_force.statistics, texts)
    )


def test_base_rules_at_threshold_boundaries(spark):
    counts = [(49, 0), (50, 0), (50, 25), (50, 26), (0, 0)]
    stats_df = spark.createDataFrame(counts, "n_words long, n_repeat_words long")
    rows = apply_rules(stats_df, []).collect()
    assert (
        [row.kept for row in rows]
        == [not row.base_failed for row in rows]
        == [0, 1, 1, 0, 0]
    )


def test_recovers_rules_from_noisy_labels(spark):
    noisy_df = make_training_examples(spark, 0, 4000).withColumn(
        "good", F.col("good") != (F.col("id") % 40 == 0)
    )
    rules = learn_rules(noisy_df)
    assert {condition.feature for condition in rules[0]} == {"symbols_per_word"}
    assert {condition.feature for condition in rules[1]} == {
        "capital_share",
        "repeated_line_share",
    }
    assert (
        apply_rules(make_training_examples(spark, 4000, 6000), rules)
        .filter("kept != good")
        .count()
        < 20
    )


def test_learns_no_rules_from_single_class_or_one_duplicated_example(spark):
    assert learn_rules(make_training_examples(spark, 0, 200).filter("good")) == []
    assert learn_rules(make_training_examples(spark, 0, 200).filter("NOT good")) == []
    duplicated_df = (
        make_training_examples(spark, 0, 200)
        .filter("n_symbols >= 83")
        .limit(1)
        .withColumn("id", F.explode(F.lit([1, 2, 3])))
    )
    assert (
        learn_rules(
            make_training_examples(spark, 0, 200).filter("good").union(duplicated_df)
        )
        == []
    )


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("symbols_per_word", True, 0.5),),
        (Condition("capital_share", True, 0.5),),
    ]
    texts = [prose(1), prose(1).upper(), prose(1).upper().replace(" ", "## ")]
    rows = by_id(apply_rules(with_text_statistics(documents(spark, texts)), rules))
    assert [row["failed_rule"] for row in rows] == [
        None,
        "capital_share > 0.5",
        "symbols_per_word > 0.5",
    ]
    assert [row["kept"] for row in rows] == [True, False, False]
