"""Detect licence notices using a positional inverted index of rare words.

The inverse document frequency (IDF) of each template word is computed over the corpus. The rarest
words of each template's first key phrase are indexed with their offsets in the template. Looking up
a document's words returns postings, each of which implies a start position for its template. When
all postings of a template agree on a start position, its key phrases are verified there. Only
required words are indexed, so there are no false negatives regardless of which words are rare.

The scan is a single per-row expression. Only the document frequency counts are shuffled, and their
number is bounded by the template vocabulary.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import indices, let
from skytally.llm.documents import with_derived_columns, find_all, lower_ascii, text
from skytally.llm.license_templates import TEMPLATES, LicenseTemplate

# Applied to lower-cased text: matches runs of digits, a-z and non-ASCII characters.
LICENSE_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int, needed: int>>>"
_ENTRIES_SCHEMA = """array<struct<
    label: string, base: boolean, size: int,
    phrases: array<struct<offset: int, size: int, slack: int, words: string>>,
    weights: array<struct<word: string, weight: double>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 3,
    slack: int = 4,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all notices in the text, ordered by position.

    Each notice has the fields `word`, `label`, `base` and `score`. `word` is the zero-based word index
    of its first key phrase. Later key phrases may be up to `slack` words from their expected position.
    `score`, in (0, 1], is the IDF-weighted fraction of the template's words found at the match.
    `rare_words` is the number of words indexed per template.

    A null or empty text has no words and no notices. `doc_id` is not read.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    words = find_all(lower_ascii(text()), LICENSE_WORD_PATTERN)
    idf = _inverse_document_frequencies(docs.select(words.alias("words")), vocabulary)
    entries = [_entry(template, idf, slack) for template in templates]
    postings = _build_inverted_index(entries, idf, rare_words)

    def scan_document(doc_words: Column) -> Column:
        notices = F.transform(
            _find_candidate_matches(doc_words, postings),
            lambda candidate: _verify_candidate(
                doc_words, candidate, _nested_literal(entries, _ENTRIES_SCHEMA)
            ),
        )
        return F.struct(
            F.size(doc_words).cast("long").alias("n_words"),
            F.sort_array(F.array_compact(notices)).alias("all"),
        )

    return with_derived_columns(
        docs,
        let(words, scan_document),
        lambda result: {"n_words": result["n_words"], "licenses": result["all"]},
    )


def _tokenize(template_text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, template_text.encode().lower().decode())


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal column from JSON. Spark parses it once, during query planning."""
    return F.from_json(F.lit(dumps(value)), schema)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Return the IDF of each vocabulary word, smoothed so that all values are positive.

    An empty-string sentinel is appended to every document, so its count is the number of documents.
    """
    distinct_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    doc_counts = dict(
        docs.select(F.explode(F.array_append(distinct_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_counts.get("", 0) + 2) / (doc_counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _entry(template: LicenseTemplate, idf: Mapping[str, float], slack: int) -> dict:
    """Build the template metadata used to verify and score candidate matches."""
    phrases: list[dict] = []
    for match in re.finditer(r"\{(.*?)\}", template.wording):
        if phrase := _tokenize(match[1]):
            offset = len(_tokenize(template.wording[: match.start()]))
            phrase_slack = slack if phrases else 0
            phrases.append(
                {
                    "offset": offset,
                    "size": len(phrase),
                    "slack": phrase_slack,
                    "words": " ".join(phrase),
                }
            )
    if not phrases:
        raise ValueError(
            f"the template for {template.label} has no key phrase in braces"
        )
    words = _tokenize(template.wording)
    weights = [{"word": word, "weight": idf[word]} for word in dict.fromkeys(words)]
    return {
        "label": template.label,
        "base": template.base,
        "size": len(words),
        "phrases": phrases,
        "weights": weights,
    }


def _build_inverted_index(
    entries: Sequence[dict], idf: Mapping[str, float], rare_words: int
) -> dict[str, list[dict]]:
    """Map each indexed word to its postings: the template index, word offset and template's posting count."""
    postings = defaultdict(list)
    for template_index, entry in enumerate(entries):
        phrase = entry["phrases"][0]
        words_with_offsets = enumerate(
            phrase["words"].split(" "), start=phrase["offset"]
        )
        rarest = sorted(words_with_offsets, key=lambda pair: -idf[pair[1]])[:rare_words]
        for offset, word in rarest:
            postings[word].append(
                {"template": template_index, "offset": offset, "needed": len(rarest)}
            )
    return postings


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list[dict]]
) -> Column:
    """Return the (`template`, `start`) candidates on which all of the template's postings agree."""

    def collect_votes(position: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            start = (position - posting["offset"]).alias("start")
            return F.struct(
                posting["template"].alias("template"),
                start,
                posting["needed"].alias("needed"),
            )

        return F.transform(
            _nested_literal(postings, _POSTINGS_SCHEMA)[words[position]], to_vote
        )

    def filter_unanimous(votes: Column) -> Column:
        return F.filter(
            votes, lambda vote, i: F.get(votes, i + vote["needed"] - 1) == vote
        )

    hit_positions = F.filter(
        indices(F.size(words)), lambda position: words[position].isin(list(postings))
    )
    return let(
        F.sort_array(F.flatten(F.transform(hit_positions, collect_votes))),
        filter_unanimous,
    )


def _verify_candidate(words: Column, candidate: Column, entries: Column) -> Column:
    """Return the scored notice for a candidate match, or null if a key phrase is missing."""
    entry = entries[candidate["template"]]
    start = candidate["start"]

    def slice_words(offset: Column, size: Column, slack: Column) -> Column:
        return F.transform(
            indices(size + 2 * slack),
            lambda i: F.get(words, start + offset - slack + i),
        )

    def pad_with_spaces(phrase: Column) -> Column:
        return F.concat(F.lit(" "), phrase, F.lit(" "))

    def contains_phrase(phrase: Column) -> Column:
        window_text = F.array_join(
            slice_words(phrase["offset"], phrase["size"], phrase["slack"]), " "
        )
        return F.contains(
            pad_with_spaces(window_text), pad_with_spaces(phrase["words"])
        )

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, item: acc + item["weight"])

    def compute_score(window_words: Column) -> Column:
        matched_weights = F.filter(
            entry["weights"], lambda item: F.array_contains(window_words, item["word"])
        )
        return sum_weights(matched_weights) / sum_weights(entry["weights"])

    notice = F.struct(
        (start + entry["phrases"][0]["offset"]).cast("long").alias("word"),
        entry["label"].alias("label"),
        entry["base"].alias("base"),
        let(
            slice_words(
                F.lit(0), entry["size"], F.array_max(entry["phrases"]["slack"])
            ),
            compute_score,
        ).alias("score"),
    )
    return F.when(F.forall(entry["phrases"], contains_phrase), notice)
