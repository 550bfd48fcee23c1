"""Tests for the grouped prefix-filter Jaccard join, checked against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from skytally.llm import jaccard_join
from skytally.llm.components import merge_components
from skytally.llm.jaccard_join import (
    drop_near_duplicates,
    build_similarity_graph,
    find_near_duplicates,
)
from skytally.llm.steps import workspace
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose, table
from tests.support.compare import assert_rows_equal


def assert_matches_brute_force(
    spark, texts, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[int]:
    rows = by_id(find_near_duplicates(documents(spark, texts), width, float(threshold)))
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == brute_force.find_connected_components(texts, width, threshold)
    return [row["component_id"] for row in rows]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_threshold_is_exact_and_components_are_transitive(spark):
    boundary_texts = [
        make_numbered_words("a", 0, 84),
        make_numbered_words("a", 0, 104),
        make_numbered_words("b", 0, 83),
        make_numbered_words("b", 0, 104),
    ]
    chained_texts = [
        make_numbered_words("c", shift, shift + 100) for shift in (40, 0, 20, 10, 30)
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    labels = assert_matches_brute_force(
        spark,
        [
            *boundary_texts,
            *chained_texts,
            *short_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert labels[:14] == [0, 0, 2, 3, 4, 4, 4, 4, 4, 9, 9, 11, 12, 13]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5)])
def test_matches_brute_force_on_heavily_overlapping_sets(
    spark, no_broadcasts, threshold
):
    rng = random.Random(threshold.numerator)
    vocabulary = list("abcdefghijklmnopqrstuvwxyz")
    zipf_weights = [1 / rank ** float(2 * threshold - 0.5) for rank in range(1, 27)]
    texts = [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randint(6, 22)))
        for _ in range(250)
    ]
    assert 10 < len(set(assert_matches_brute_force(spark, texts, 1, threshold))) < 240


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Spy on `_verify` and record the number of candidate pairs in each pass."""
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return pair_counts


def test_excerpts_as_poor_pivots_do_not_cause_all_pairs_verification(spark, verified):
    near_duplicates = [
        f"{make_numbered_words('w', 0, 100)} own{i}" for i in range(1500)
    ]
    rows = by_id(
        find_near_duplicates(
            documents(
                spark,
                [
                    *near_duplicates,
                    make_numbered_words("w", 0, 52),
                    make_numbered_words("w", 48, 100),
                ],
            )
        )
    )
    assert [row["component_id"] for row in rows] == [0] * 1500 + [1500, 1501]
    assert sum(verified) < 30 * len(near_duplicates)


def test_templated_pages_just_below_threshold_produce_no_candidate_pairs(
    spark, verified
):
    pages = [
        f"{make_numbered_words('w', 0, 89)} {make_numbered_words(f'p{i}-', 0, 15)}"
        for i in range(500)
    ]
    assert [
        row["component_id"]
        for row in by_id(find_near_duplicates(documents(spark, pages)))
    ] == list(range(500))
    assert verified == []


def test_candidate_pairs_scale_linearly_for_large_near_duplicate_cluster(
    spark, verified
):
    words = make_numbered_words("w", 0, 150).split()
    near_duplicates = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(1500)
    ]
    partial_overlaps = [
        f"{prose(i, 60)} {make_numbered_words('w', 0, 70)}" for i in range(300)
    ]
    rows = by_id(
        find_near_duplicates(documents(spark, [*near_duplicates, *partial_overlaps]))
    )
    assert [row["component_id"] for row in rows] == [0] * 1500 + list(range(1500, 1800))
    assert sum(verified) < 10 * len(near_duplicates)


def test_keeps_one_row_per_component(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected_rows = [
        (4, text, "a"),
        (4, prose(3), "a"),
        (None, other_text, "b"),
        (8, "", None),
        (8, "", None),
        (9, None, None),
    ]
    duplicate_rows = [
        (4, text, "a"),
        (7, f"{text} more", "c"),
        (None, text, "d"),
        (None, other_text, "b"),
    ]
    assert_rows_equal(
        drop_near_duplicates(table(spark, expected_rows + duplicate_rows)),
        expected_rows,
    )


def test_similarity_graph_lists_class_edges_once_and_counts_degree_per_row(spark):
    rng = random.Random(5)
    zipf_weights = [1 / rank for rank in range(1, 15)]
    texts = [
        " ".join(rng.choices("abcdefghijklmn", zipf_weights, k=rng.randint(6, 22)))
        for _ in range(150)
    ]
    texts += [*texts[:20], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets = [brute_force.shingles(text, 1) for text in texts]
    edges = {
        (i, j): (len(left & right), len(left | right))
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 5 * len(left & right) >= 4 * len(left | right)
    }
    representative_ids = set(map(shingle_sets.index, shingle_sets))
    expected_class_edges = [
        (*pair, *sizes)
        for pair, sizes in edges.items()
        if representative_ids.issuperset(pair)
    ]
    assert 50 < len(expected_class_edges) < len(edges)

    pairs, members = map(
        by_id, build_similarity_graph(documents(spark, texts), width=1)
    )
    assert [row["n_links"] for row in members] == [
        sum(doc_id in pair for pair in edges) for doc_id in range(len(texts))
    ]
    assert [row["n_shingles"] for row in members] == list(map(len, shingle_sets))
    actual_class_edges = [
        (*sorted((row["doc_id"], row["other_doc_id"])), row["n_common"], row["n_union"])
        for row in pairs
    ]
    assert sorted(actual_class_edges) == expected_class_edges
    for prefix in ("", "other_"):
        assert all(
            row[f"{prefix}class_id"] == members[row[f"{prefix}doc_id"]]["class_id"]
            for row in pairs
        )


def test_similarity_graph_handles_duplicate_rows_null_ids_and_column_name_collision(
    spark,
):
    rows = [
        (1, prose(1), "a"),
        (1, prose(1), "a"),
        (2, None, "b"),
        (None, f"{prose(1)} more", None),
    ]
    pairs, members = map(
        by_id,
        build_similarity_graph(table(spark, rows).selectExpr("*", "'x' AS n_links")),
    )
    assert [row["n_links"] for row in members] == [2, 2, 0, 2]
    assert [{row["doc_id"], row["other_doc_id"]} for row in pairs] == [{1, None}]


def test_empty_input_produces_empty_graph(spark):
    assert list(map(by_id, build_similarity_graph(table(spark, [])))) == [[], []]


def test_merges_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((130, leaf) for leaf in range(100, 130)),
    ]
    nodes_df = spark.range(140).selectExpr("id", "id AS component")
    with workspace(spark) as materialize:
        merged_df = merge_components(
            nodes_df, spark.createDataFrame(edges, "left long, right long"), materialize
        )
        labels = dict(merged_df.select("id", "component").collect())
    assert (
        len({labels[node] for node in range(60)})
        == len({labels[node] for node in range(100, 131)})
        == 1
    )
    assert len(set(labels.values())) == 140 - 59 - 30
