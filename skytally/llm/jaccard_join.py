"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix pass or fail every filter together, so they are collapsed into one
group. Pairs of groups are filtered, and only the remaining pairs are expanded to their members and
verified (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

`build_similarity_graph` verifies every candidate pair. When only connected components are needed,
pairs that are already connected can be skipped. The groups in each prefix shingle's posting list are
then compared with a single pivot first and with more pivots in later passes, which connects a cluster
of near duplicates in linear work. The final pass verifies every candidate pair that is still unconnected.

Shingles are compared by 64-bit hash, and identical sets are detected by their size and a hash of the set.
"""

import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.components import merge_components
from skytally.llm.documents import (
    KEY,
    join_document_attributes,
    doc_id,
    key_columns,
    deduplicate_by,
    unused_column_name,
    text,
)
from skytally.llm.shingles import shingle_set
from skytally.llm.steps import Materializer, with_join_hint, workspace
from skytally.sources.shared import keep_as_table

_SET = ["digest", "size"]

# Factor by which the number of pivots per shingle grows with each pass.
_PIVOT_GROWTH = 8


class SimilarityGraph(NamedTuple):
    """Similar `pairs` of equivalence classes of identical shingle sets, and the documents that are their `members`."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the document's connected component.

    Each document is represented by its set of `width`-word shingles, with A-Z lowercased; a shorter
    text yields a single shingle. Two documents are linked if their Jaccard similarity is at least
    `threshold`, using exact arithmetic. A null or blank text has an empty set and is never linked.
    Rows with a null `doc_id` are linked normally; a component containing only such rows has a null
    id. Sharing a `doc_id` does not by itself link two rows.
    """

    def build_columns(attributes: Column) -> dict[str, Column]:
        return {
            "n_shingles": attributes["size"].cast("long"),
            "component_id": attributes["first"]["doc_id"],
        }

    return join_document_attributes(
        docs, with_join_hint(_cluster_documents(docs, width, threshold)), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the smallest id, per `find_near_duplicates` component. Rows without words are all kept."""
    is_representative = (F.col("first.id") == F.col("id")) & (
        F.col("first.tag") == F.col("tag")
    )
    duplicates = _cluster_documents(docs, width, threshold).filter(
        ~is_representative | ((F.col("rows") > 1) & (F.col("size") > 0))
    )
    duplicates = duplicates.select(*KEY, is_representative.alias("tied"))
    tied_col = unused_column_name(docs, "_tied")
    annotated = join_document_attributes(
        docs,
        with_join_hint(duplicates),
        lambda attributes: {tied_col: attributes["tied"]},
    )
    retained_docs = annotated.filter(F.col(tied_col).isNull())
    if not duplicates.filter("tied").isEmpty():
        retained_docs = retained_docs.union(
            deduplicate_by(annotated.filter(F.col(tied_col)), F.struct(*key_columns()))
        )
    return retained_docs.drop(tied_col)


def build_similarity_graph(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityGraph:
    """Return every `find_near_duplicates` link, listed once per pair of classes of documents with identical sets.

    `members` is `docs` plus `class_id`, `n_shingles` and `n_links`, the number of other rows a row is
    linked to, including its own duplicates. `pairs` has `class_id` and `other_class_id`, the smallest id
    in each class as `doc_id` and `other_doc_id`, and the intersection and union sizes `n_common` and
    `n_union`. Rows without words form one class with no links, and a class with only null ids has a
    null `doc_id`.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n (n - 1) / 2 links.
    To cluster or deduplicate such texts, use `find_near_duplicates`, which does not enumerate the links.
    """
    texts, min_similarity = _prepare_inputs(docs, width, threshold)
    with workspace(docs.sparkSession) as keep:
        documents, candidate_sets = _prefilter_sets(texts, width, min_similarity, keep)
        sets = _find_shared_shingles(texts, candidate_sets, width, keep)
        similar_pairs = _verify_candidates(
            _generate_candidate_pairs(sets, min_similarity, keep),
            sets,
            min_similarity,
            keep,
        )

        documents = documents.withColumn("class_id", F.xxhash64(*_SET))
        classes = documents.groupBy("class_id", *_SET).agg(
            F.min("doc_id").alias("doc_id"), F.sum("rows").alias("rows")
        )
        class_lookup = with_join_hint(
            keep(
                classes.join(candidate_sets, _SET).select(
                    "set", "class_id", "doc_id", "rows"
                )
            )
        )
        pairs = keep(
            similar_pairs.select("set", "other_set", "n_common", "n_union")
        ).join(class_lookup, "set")
        pairs = keep_as_table(
            pairs.join(
                class_lookup.select(*_alias_as_other(*class_lookup.columns)),
                "other_set",
            )
        )

        endpoints = F.stack(
            F.lit(2), "class_id", "other_rows", "other_class_id", "rows"
        ).alias("class_id", "rows")
        neighbour_counts = pairs.select(endpoints).union(
            classes.filter("size > 0").select("class_id", F.col("rows") - 1)
        )
        link_counts = neighbour_counts.groupBy("class_id").agg(
            F.sum("rows").alias("n_links")
        )
        doc_attributes = documents.join(
            with_join_hint(keep(link_counts)), "class_id", "left"
        ).fillna({"n_links": 0})
        doc_attributes = keep_as_table(
            doc_attributes.select(
                *KEY,
                "class_id",
                F.col("size").cast("long").alias("n_shingles"),
                "n_links",
            )
        )
    return SimilarityGraph(
        pairs.select(
            "class_id",
            "other_class_id",
            "doc_id",
            "other_doc_id",
            "n_common",
            "n_union",
        ),
        join_document_attributes(
            docs,
            with_join_hint(doc_attributes),
            lambda attributes: {
                name: attributes[name] for name in ("class_id", "n_shingles", "n_links")
            },
        ),
    )


def _prepare_inputs(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, Fraction]:
    """Validate the arguments, and return the keyed texts and the threshold as an exact fraction."""
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    texts = docs.select(*key_columns(), doc_id().alias("doc_id"), text().alias("text"))
    return texts, Fraction(threshold).limit_denominator(1_000_000)


def _cluster_documents(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each distinct document's row count (`rows`), set `size` and component representative (`first`)."""
    texts, min_similarity = _prepare_inputs(docs, width, threshold)
    with workspace(docs.sparkSession) as keep:
        documents, candidate_sets = _prefilter_sets(texts, width, min_similarity, keep)
        sets = _find_shared_shingles(texts, candidate_sets, width, keep)
        components = (
            _find_components(sets, min_similarity, keep)
            .join(candidate_sets.select("set", *_SET), "set")
            .select(*_SET, "component")
        )

        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)
        cluster_key = (
            F.when(F.col("size") == 0, F.array(F.lit(0), *KEY))
            .when(F.col("component").isNull(), F.array(*_SET))
            .otherwise(F.array("component"))
        )
        members = keep(
            documents.join(with_join_hint(keep(components)), _SET, "left").withColumn(
                "family", cluster_key
            )
        )
        representatives = keep(
            members.groupBy("family")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        clustered = members.join(with_join_hint(representatives), "family", "left")
        return keep_as_table(
            clustered.select(
                *KEY, "rows", "size", F.coalesce("first", sort_key).alias("first")
            )
        )


def _meets_threshold(numerator: Column, denominator: Column, least: Fraction) -> Column:
    return (
        numerator.cast("long") * least.denominator
        >= denominator.cast("long") * least.numerator
    )


def _prefilter_sets(
    texts: DataFrame, width: int, least: Fraction, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their set key, and one document for each numbered candidate `set`.

    A set cannot reach the threshold if too many of its shingles are unique to it. For a typical text,
    the shingles in one slice of the hash space are enough to prove this, so only that slice is counted
    across the corpus. Sets that are not pruned continue with all of their shingles, so the choice of
    slice does not affect the result.
    """
    slice_end = min(math.ceil(1.5 * (1 - least) * 1024), 1024)
    shingled = texts.select(
        *KEY, "doc_id", shingle_set(F.col("text"), width).alias("shingles")
    )
    with workspace(texts.sparkSession) as keep_temp:
        sliced = keep_temp(
            shingled.select(
                *KEY,
                "doc_id",
                F.xxhash64("shingles").alias("digest"),
                F.size("shingles").alias("size"),
                F.filter(
                    "shingles", lambda shingle: shingle.bitwiseAND(1023) < slice_end
                ).alias("slice"),
            )
        )
        documents = keep(
            sliced.groupBy(*KEY, "doc_id", *_SET).agg(F.count("*").alias("rows"))
        )
        by_shingle = sliced.select(
            "digest", F.explode("slice").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("digest").alias("digest"), F.max("digest").alias("last")
        ).filter("digest = last")
        unique_counts = unique_shingles.groupBy("digest").agg(
            F.count("*").alias("unique")
        )
        sets = (
            documents.filter("size > 0")
            .groupBy(_SET)
            .agg(F.min(F.struct(*KEY)).alias("key"))
        )
        sets = sets.join(unique_counts, "digest", "left").fillna({"unique": 0})
        candidate_sets = sets.filter(
            _meets_threshold(F.col("size") - F.col("unique"), F.col("size"), least)
        )
        return documents, keep(
            candidate_sets.select(
                F.monotonically_increasing_id().alias("set"), *_SET, "key.*"
            )
        )


def _find_shared_shingles(
    texts: DataFrame, candidate_sets: DataFrame, width: int, keep: Materializer
) -> DataFrame:
    """Return each `set` with its `size` and the shingles `shared` with other sets, sorted by ascending frequency."""
    candidate_texts = (
        texts.join(with_join_hint(candidate_sets), list(KEY))
        .select("set", "size", "text")
        .distinct()
    )
    with workspace(texts.sparkSession) as keep_temp:
        shingled = keep_temp(
            candidate_texts.select(
                "set", "size", shingle_set(F.col("text"), width).alias("shingles")
            )
        )
        postings = shingled.select(
            "set", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = keep_temp(postings.groupBy("shingle").count().filter("count > 1"))
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))
        shared_postings = postings.join(frequencies.hint("merge"), "shingle")
        return keep(
            shared_postings.groupBy("set", "size").agg(sorted_shingles.alias("shared"))
        )


def _find_components(sets: DataFrame, least: Fraction, keep: Materializer) -> DataFrame:
    """Return the connected `component` of every `set` whose prefix contains a shared shingle."""
    members, postings = _group_by_prefix(sets, least, keep)
    for n_pivots in (_PIVOT_GROWTH**iteration for iteration in count()):
        members = _split_into_units(members, keep)
        entries = _find_unresolved_entries(postings, members, keep)
        # Once the average number of outside candidates per set is close to the pivot count, probe them all.
        (avg_outside_count,) = entries.selectExpr(
            "sum(double(outsiders) * members) / sum(members)"
        ).first()
        if avg_outside_count is None:
            break
        is_final_pass = avg_outside_count <= 2 * n_pivots
        probes = (
            entries.filter("outside")
            if is_final_pass
            else _select_pivots(entries, n_pivots)
        )
        candidates = _expand_unit_pairs(
            _filter_pairs(probes, entries, least, keep), members, is_final_pass, keep
        )
        members = merge_components(
            members, _verify(candidates, sets, least, keep), keep
        )
        if is_final_pass:
            break
    return members.select("set", "component")


def _generate_candidate_pairs(
    sets: DataFrame, least: Fraction, keep: Materializer
) -> DataFrame:
    """Return the pairs of sets whose groups pass the filters, treating each group as one unit of unconnected sets."""
    members, postings = _group_by_prefix(sets, least, keep)
    entries = postings.withColumns({"label": F.lit(-1), "speaker": F.col("group")})
    return _expand_unit_pairs(
        _filter_pairs(entries, entries, least, keep),
        members.withColumn("label", F.lit(-1)),
        True,
        keep,
    )


def _group_by_prefix(
    sets: DataFrame, least: Fraction, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each set's `group`, and the group postings: `shingle`, `size` and the remaining shingle count `rest`.

    Shingles unique to one set sort first in its prefix and never match, so only their count matters.
    Among shingles with identical posting lists only the first is indexed, since it yields every pair
    that the others would. A posting is `early` if enough shingles remain to match a set of the same
    size. The smaller set of a similar pair always has an early posting, so two late postings never
    need to be joined.
    """
    min_overlap = F.floor(
        (F.col("size").cast("long") * least.numerator + least.denominator - 1)
        / least.denominator
    )
    eligible_sets = sets.withColumn("rest", F.size("shared")).filter(
        F.col("rest") >= min_overlap
    )
    prefixes = eligible_sets.withColumn(
        "prefix", F.slice("shared", 1, (F.col("rest") - min_overlap + 1).cast("int"))
    )
    prefixes = prefixes.select("set", "size", "rest", "prefix")
    groups = keep(
        prefixes.groupBy("size", "rest", "prefix").agg(F.min("set").alias("group"))
    )
    members = prefixes.join(groups, ["size", "rest", "prefix"]).select(
        "set", "group", F.col("set").alias("component")
    )

    prefix_tokens = groups.select(
        "group", "size", "rest", F.posexplode("prefix").alias("place", "token")
    )
    prefix_tokens = prefix_tokens.withColumn("rest", F.col("rest") - F.col("place"))
    prefix_tokens = prefix_tokens.withColumn(
        "early",
        _meets_threshold(F.col("rest"), 2 * F.col("size") - F.col("rest"), least),
    )
    list_signature = F.min("group").alias("head"), F.bit_xor(F.xxhash64("group")).alias(
        "all"
    )
    posting_lists = (
        prefix_tokens.groupBy("token")
        .agg(*list_signature, F.bool_or("early").alias("early"))
        .filter("early")
    )
    indexed_shingles = keep(
        posting_lists.groupBy("head", "all")
        .agg(F.min("token")["shingle"].alias("shingle"))
        .select("shingle")
    )
    postings = prefix_tokens.select("token.shingle", "group", "size", "rest", "early")
    return keep(members), keep(
        postings.join(with_join_hint(indexed_shingles), "shingle", "semi")
    )


def _split_into_units(members: DataFrame, keep: Materializer) -> DataFrame:
    """Split each group into two units: its largest component (`label` is the component id) and the rest (label -1)."""
    component_sizes = members.groupBy("group", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    mixed_groups = keep(
        component_sizes.groupBy("group")
        .agg(largest_component.alias("largest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    label = F.when(F.col("component") != F.col("largest"), -1).otherwise(
        F.col("component")
    )
    return keep(
        members.join(with_join_hint(mixed_groups), "group", "left").select(
            "set", "group", "component", label.alias("label")
        )
    )


def _find_unresolved_entries(
    postings: DataFrame, members: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the units of each shingle that has sets `outside` its largest component; `outsiders` counts those sets."""
    units = keep(
        members.groupBy("group", "label").agg(
            F.count("*").alias("members"), F.min("set").alias("speaker")
        )
    )
    entries = postings.join(with_join_hint(units), "group")
    label_counts = entries.groupBy("shingle", "label").agg(
        F.sum("members").alias("members")
    )
    largest_component = F.max(F.when(F.col("label") >= 0, F.struct("members", "label")))
    shingle_stats = label_counts.groupBy("shingle").agg(
        largest_component.alias("largest"), F.sum("members").alias("total")
    )
    outside_count = (F.col("total") - F.col("largest.members")).alias("outsiders")
    shingle_stats = shingle_stats.select(
        "shingle", F.col("largest.label").alias("largest"), outside_count
    )
    unresolved_shingles = keep(shingle_stats.filter("outsiders > 0"))
    is_outside = F.col("label") != F.col("largest")
    return keep(
        entries.join(with_join_hint(unresolved_shingles), "shingle")
        .withColumn("outside", is_outside)
        .drop("largest")
    )


def _select_pivots(entries: DataFrame, n_pivots: int) -> DataFrame:
    """Per shingle, pick the unit with the highest `rest` / `size`; in later passes, sample about `n_pivots` outside units."""
    if n_pivots > 1:
        uniform_hash = F.pmod(
            F.xxhash64("speaker", F.lit(n_pivots)), F.lit(1 << 52)
        ) / (1 << 52)
        return entries.filter(
            F.col("outside")
            & (uniform_hash * F.col("outsiders") < n_pivots * F.col("members"))
        )
    sort_key = F.struct(F.col("rest") / F.col("size"), "speaker")
    return (
        entries.groupBy("shingle")
        .agg(F.max_by(F.struct("*"), sort_key).alias("pivot"))
        .select("pivot.*")
    )


def _filter_pairs(
    probes: DataFrame, entries: DataFrame, least: Fraction, keep: Materializer
) -> DataFrame:
    """Return the pairs of units that share a shingle, may be unconnected, and pass the positional filter."""
    other_entries = entries.select(
        "shingle", *_alias_as_other("early", "group", "label", "size", "rest")
    )
    allowed_early_flags = F.when(F.col("early"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probes = keep(probes.withColumn("other_early", F.explode(allowed_early_flags)))
    max_overlap = F.least("rest", "other_rest")
    maybe_unconnected = (F.col("label") != F.col("other_label")) | (F.col("label") < 0)
    pairs = other_entries.join(with_join_hint(probes), ["shingle", "other_early"])
    pairs = pairs.filter(
        maybe_unconnected
        & _meets_threshold(
            max_overlap, F.col("size") + F.col("other_size") - max_overlap, least
        )
    )
    return keep(
        pairs.select(
            "group", "label", "speaker", "other_group", "other_label"
        ).distinct()
    )


def _expand_unit_pairs(
    unit_pairs: DataFrame, members: DataFrame, expand_all: bool, keep: Materializer
) -> DataFrame:
    """Expand unit pairs to set pairs in different components. Unless `expand_all`, one set represents the probing unit."""
    probe_members = with_join_hint(members)
    other_members = probe_members.select(*_alias_as_other(*members.columns))
    probes = (
        unit_pairs if expand_all else unit_pairs.withColumnRenamed("speaker", "set")
    )
    pairs = probes.join(
        probe_members, ["group", "label"] if expand_all else "set"
    ).join(other_members, ["other_group", "other_label"])
    endpoints = F.sort_array(
        F.array(F.array("set", "component"), F.array("other_set", "other_component"))
    )
    unconnected_pairs = pairs.filter(F.col("component") != F.col("other_component"))
    ordered_pairs = unconnected_pairs.select(
        endpoints[0][0], endpoints[1][0], endpoints[0][1], endpoints[1][1]
    ).toDF("set", "other_set", "left", "right")
    return keep(ordered_pairs.distinct())


def _verify(
    candidates: DataFrame, sets: DataFrame, least: Fraction, keep: Materializer
) -> DataFrame:
    """Return the (`left`, `right`) component edges of the candidate pairs that meet the similarity threshold."""
    return keep(
        _verify_candidates(candidates, sets, least, keep).select("left", "right")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, least: Fraction, keep: Materializer
) -> DataFrame:
    """Return the candidate pairs whose Jaccard similarity meets the threshold `least`, with `n_common` and `n_union`."""
    candidate_set_ids = keep(
        candidates.select(F.explode(F.array("set", "other_set")).alias("set"))
    )
    candidate_sets = sets.join(with_join_hint(candidate_set_ids), "set", "semi")
    set_shingles = keep(
        candidate_sets.select("set", "size", F.col("shared.shingle").alias("shingles"))
    ).hint("merge")
    pairs = candidates.join(set_shingles, "set").join(
        set_shingles.select(*_alias_as_other(*set_shingles.columns)), "other_set"
    )
    n_common = F.size(F.array_intersect("shingles", "other_shingles"))
    total_size = F.col("size").cast("long") + F.col("other_size")
    similar_pairs = pairs.filter(
        _meets_threshold(n_common, total_size, least / (1 + least))
    )
    return similar_pairs.withColumns(
        {"n_common": n_common.cast("long"), "n_union": total_size - n_common}
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]
