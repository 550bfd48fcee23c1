"""Tests for license notice detection. All texts are synthetic."""

import random

import pytest

from skytally.llm.license_templates import TEMPLATES, LicenseTemplate
from skytally.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose


@pytest.mark.parametrize("rare_words", [1, 3])
def test_finds_all_base_phrase_occurrences(spark, rare_words):
    rng = random.Random(5)
    fragments = "under the |MIT |license |mit_LICENSE, |Apache License |version 2.|cc-|by |nc\n|é".split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc",
        "cc by ncé, écc by nc, cc by\xa0nc, under the mİt license, apache license version 20",
        f"{prose(1, 30_000)} CC BY-NC",
        *("".join(rng.choices(fragments, k=200)) for _ in range(100)),
    ]
    rows = by_id(scan_licenses(documents(spark, texts), rare_words=rare_words))
    actual = [
        (
            row["n_words"],
            [
                (notice["word"], notice["label"])
                for notice in row["licenses"]
                if notice["base"]
            ],
        )
        for row in rows
    ]
    assert actual == list(map(brute_force.license_places, texts))
    assert {label for _, matches in actual[-100:] for _, label in matches} == {
        "mit",
        "apache-2",
        "cc-by-nc",
    }


def test_templates_match_their_own_wording_but_not_unrelated_text(spark):
    texts = [
        f"{prose(1, 9)} {template.wording} {prose(2, 9)}" for template in TEMPLATES
    ]
    *rows, unlicensed_row = by_id(
        scan_licenses(
            documents(spark, [*texts, f"{prose(3)} a general public license"])
        )
    )
    for template, row in zip(TEMPLATES, rows, strict=True):
        assert (template.label, 1.0) in {
            (notice["label"], notice["score"]) for notice in row["licenses"]
        }
    assert unlicensed_row["licenses"] == []


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template = LicenseTemplate(
        "own", "hereby {share this freely} among friends {but never sell}"
    )
    texts = [
        "hereby share this freely among friends but never sell",
        "share this freely among all your good friends but never sell",
        "hereby share this freely among friends",
        "share this freely, said the one who came by yesterday evening, but never sell",
        "freely this share among friends but never sell",
    ]
    rows = by_id(scan_licenses(documents(spark, texts), [template]))
    scores = [[notice["score"] for notice in row["licenses"]] for row in rows]
    assert scores[0] == [1.0] and 0 < scores[1][0] < 1
    assert scores[2:] == [[], [], []]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            documents(spark, ["text"]), [LicenseTemplate("own", "nothing is {} marked")]
        )
