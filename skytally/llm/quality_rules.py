"""Learn human-readable quality rules from labelled documents.

Uses sequential covering with reduced-error pruning (Cohen, "Fast Effective Rule Induction", 1995): a
conjunction of thresholds on text statistics is grown on two thirds of the examples and pruned on the
remaining third, and the examples it covers are removed before the next rule is grown. Each step is a
single aggregation over all examples, and the result is a single ordered CASE expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skytally.llm.arrays import indices, let
from skytally.llm.documents import WORD_PATTERN, with_derived_columns, find_all, text
from skytally.llm.steps import workspace

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

SYMBOL_PATTERN = "[#*$%&|<>]"

# Candidate thresholds lie between log-scale bins, which bounds the size of each histogram.
_BINS_PER_DOUBLING = 64


@dataclass(frozen=True)
class Condition:
    """A threshold test: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the whole text, as longs. All are 0 for a null or blank text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    the lines containing a word, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any word trigram that occurs more than once in the text.
    """

    def compute_statistics(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text(), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.regexp_count(text(), F.lit(r"\p{Lu}")).alias("n_capitals"),
        )

    non_blank_lines = F.filter(
        F.split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = let(
        find_all(text(), WORD_PATTERN),
        lambda words: let(
            non_blank_lines, lambda lines: compute_statistics(words, lines)
        ),
    )
    return with_derived_columns(
        docs,
        counts,
        lambda stats: {name: stats[name].cast("long") for name in STATISTICS},
    )


def features() -> dict[str, Column]:
    """Return the features available to rules, as expressions over the `STATISTICS` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": F.col("n_words").cast("double"),
    }


def learn_rules(
    labelled: DataFrame, min_precision: float = 0.8, min_examples: int = 2
) -> list[Rule]:
    """Learn rules that reject bad documents, given rows with the `STATISTICS` columns and a boolean `good` label.

    Learning stops at the first rule that covers fewer than `min_examples` distinct bad examples, has a
    precision below `min_precision`, or covers more good than bad examples in the pruning set. Rows are
    deduplicated on their statistics and label so that a heavily duplicated page cannot produce its own
    rule. Rows with a null label are ignored. No rules are returned unless both classes are present.
    """
    rules: list[Rule] = []
    with workspace(labelled.sparkSession) as materialize:
        deduplicated = (
            labelled.filter(F.col("good").isNotNull())
            .select(*STATISTICS, "good")
            .distinct()
        )
        examples = materialize(
            deduplicated.withColumn(
                "prunes", F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0
            )
        )
        while unpruned_rule := _grow_rule(examples.filter(~F.col("prunes"))):
            rule, coverage = _prune_rule(unpruned_rule, examples)
            meets_precision = coverage.bad >= min_precision * (
                coverage.bad + coverage.good
            )
            if (
                coverage.bad < min_examples
                or not meets_precision
                or coverage.unseen_good > coverage.unseen_bad
            ):
                break
            rules.append(rule)
            examples = examples.filter(~_matches_rule(rule))
    return rules


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the description of the first matching rule, or null if none match."""
    decision = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        decision = decision.when(_matches_rule(rule), " and ".join(map(str, rule)))
    return decision


def apply_rules(
    docs_with_stats: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add `base_failed`, `failed_rule` and `kept` to rows that have the `STATISTICS` columns.

    Two fixed rules apply before the learned ones: a document must have at least `min_words` words, so a
    null or empty text is never kept, and at most `max_repeat_percent` percent of its words may be repeated.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rule = first_matching_rule(rules)
    return docs_with_stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & failed_rule.isNull(),
            "failed_rule": failed_rule,
        }
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(position: Column) -> Column:
        return F.struct(
            F.concat_ws(
                " ", words[position], words[position + 1], words[position + 2]
            ).alias("words"),
            position.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def covered_positions(rank: Column) -> Column:
            return F.array(
                *(
                    trigrams[rank + pair_offset]["at"] + word_offset
                    for pair_offset in range(2)
                    for word_offset in range(3)
                )
            )

        ranks = indices(F.size(trigrams) - 1)
        duplicate_ranks = F.filter(
            ranks, lambda rank: trigrams[rank]["words"] == trigrams[rank + 1]["words"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_ranks, covered_positions)))
        )

    return let(
        F.sort_array(F.transform(indices(F.size(words) - 2), build_trigram)),
        count_covered_words,
    )


def _matches_rule(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), F.lit(True))


def _grow_rule(examples: DataFrame) -> Rule:
    """Greedily add the highest-gain condition until no gain is positive. Ties go to the first candidate."""
    rule: Rule = ()
    while True:
        gains = _information_gains(
            _compute_histograms(examples.filter(_matches_rule(rule)))
        )
        gain, condition = max(
            gains, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            return rule
        rule += (condition,)


def _compute_histograms(examples: DataFrame) -> list[Row]:
    """Return one row per feature and bin, in sorted order, with the min and max value and the bad and total counts."""
    values = examples.select(
        "good", F.posexplode(F.array(*features().values())).alias("feature", "value")
    )
    bins = values.groupBy("feature", F.floor(F.log2("value") * _BINS_PER_DOUBLING)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if(~F.col("good")).alias("bad"),
        F.count("*").alias("total"),
    )
    return sorted(bins.collect(), key=attrgetter("feature", "low"))


def _information_gains(histograms: list[Row]) -> Iterator[tuple[float, Condition]]:
    """Yield the FOIL information gain of the `>` and `<=` conditions at each midpoint between adjacent bins."""
    feature_names = list(features())
    for feature_index, rows in groupby(histograms, attrgetter("feature")):
        bins = list(rows)
        n_bad = sum(row.bad for row in bins)
        n_total = sum(row.total for row in bins)
        bad_below = total_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            total_below = total_below + lower.total
            for above, bad, total in (
                (True, n_bad - bad_below, n_total - total_below),
                (False, bad_below, total_below),
            ):
                if bad:
                    gain = bad * math.log2(bad * n_total / (total * n_bad))
                    yield gain, Condition(
                        feature_names[feature_index],
                        above,
                        (lower.high + upper.low) / 2,
                    )


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, Row]:
    """Return the shortest rule prefix that performs best on the held-out pruning set, with its coverage counts."""
    is_good = F.col("good")
    is_holdout = F.col("prunes")
    predicates = {
        "bad": ~is_good,
        "good": is_good,
        "unseen_bad": is_holdout & ~is_good,
        "unseen_good": is_holdout & is_good,
    }

    def count_coverage(prefix: Rule) -> Column:
        return F.struct(
            *(
                F.count_if(_matches_rule(prefix) & predicate).alias(name)
                for name, predicate in predicates.items()
            )
        )

    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    coverage = examples.agg(*map(count_coverage, prefixes)).first()
    return max(
        zip(prefixes, coverage, strict=True),
        key=lambda pair: pair[1].unseen_bad - pair[1].unseen_good,
    )
