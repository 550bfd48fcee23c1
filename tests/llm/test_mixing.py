"""Tests for data mixing: per-source targets and pivotal sampling."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.mixing import _pivotal_sample, mix, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import by_id, table

SOURCES = [
    "hot",
    "hot",
    "b",
    "hot",
    None,
    "Z",
    "hot",
    "é",
    "\U0001f600",
    "\uffff",
    "b",
    "",
]
ROWS = [
    (doc_id, "w " * (doc_id * 7 % 31), SOURCES[doc_id % 12]) for doc_id in range(1200)
] + [(2000, None, "void")]


def test_each_source_meets_target_within_half_max_document_size(spark, no_broadcasts):
    plan_rows = by_id(plan_mix(table(spark, ROWS), (3, 1, 2), budget=1.5, fan_in=8))
    sizes = [len(brute_force.words(text)) for _, text, _ in ROWS]
    assert [row["size"] for row in plan_rows] == sizes
    for source, target in brute_force.allocate_budget(
        [source for *_, source in ROWS], sizes, (3, 1, 2), 1.5
    ).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(sizes) / 2
        )
        assert all(
            abs(row["copies"] - target / row["source_size"]) < 1
            for row in source_rows
            if row["size"]
        )


def test_sample_depends_on_seed_but_not_row_order(spark):
    def count_copies(rows, seed: int) -> Counter:
        return Counter(
            row["doc_id"] for row in by_id(mix(table(spark, rows), (1,), seed=seed))
        )

    assert count_copies(ROWS, 1) == count_copies(ROWS[::-1], 1) != count_copies(ROWS, 2)


def test_accepts_weights_dataframe_and_caps_oversampling_at_two_copies(spark):
    weights_df = spark.createDataFrame(
        [("b", 1.0), (None, 9.0), ("absent", 5.0)], "source string, weight double"
    )
    plan_df = (
        plan_mix(table(spark, ROWS), weights_df, budget=3)
        .select("source", "copies")
        .distinct()
    )
    assert dict(plan_df.collect()) == dict.fromkeys([*SOURCES, "void"], 0) | {
        "b": 2,
        None: 2,
    }


def test_pivotal_sampling_preserves_total_mass_and_inclusion_probabilities():
    word_counts = np.array([1, 5, 20, 8, 3])
    mass = np.array([0.9, 1.0, 6.0, 4.0, 0.3])
    outcomes = []
    for seed in range(4000):
        units = pa.table(
            {
                "draw": np.arange(5) + 5 * seed,
                "id": word_counts,
                "tag": word_counts,
                "words": word_counts,
                "mass": mass,
            }
        )
        outcomes.append(_pivotal_sample(units).sort_by("draw")["mass"].to_numpy())
        assert outcomes[-1].sum() == pytest.approx(mass.sum())
        assert np.count_nonzero((outcomes[-1] > 0) & (outcomes[-1] < word_counts)) <= 1
    assert np.mean(outcomes, axis=0) / word_counts == pytest.approx(
        mass / word_counts, abs=0.03
    )


def test_pivotal_sampling_leaves_residual_only_on_short_documents():
    word_counts = np.array([10, 1000] * 20)
    residual_sizes = []
    for seed in range(200):
        draws = np.random.default_rng(seed).integers(1 << 62, size=len(word_counts))
        sampled_units = _pivotal_sample(
            pa.table(
                {
                    "draw": draws,
                    "id": draws,
                    "tag": draws,
                    "words": word_counts,
                    "mass": word_counts / 2,
                }
            )
        )
        residual_sizes += [
            unit["words"]
            for unit in sampled_units.to_pylist()
            if 0 < unit["mass"] < unit["words"]
        ]
    assert 1000 not in residual_sizes
