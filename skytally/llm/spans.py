"""Column expressions to find, merge and replace half-open [`start`, `end`) text spans."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.llm.arrays import indices, let, prefix_scan
from skytally.llm.documents import find_all


def find_match_spans(text_col: Column, pattern: str) -> Column:
    """Find all matches of a regex, which must not match the empty string.

    Each result holds its span in code points, the `match`, and the text `before` and `after` it up to the adjacent match.
    """

    def build_spans(gaps: Column, matches: Column) -> Column:
        def make_span(match: Column, i: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = prefix_scan(strides, lambda acc, stride: acc + stride)
        return let(
            ends,
            lambda offsets: F.transform(
                matches, lambda match, i: make_span(match, i, offsets[i + 1])
            ),
        )

    return let(
        F.split(text_col, pattern),
        lambda gaps: let(
            find_all(text_col, pattern), lambda matches: build_spans(gaps, matches)
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def merge_group(group_starts: Column, first: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(group_starts, i + 1), F.size(sorted_spans))
            return F.struct(
                sorted_spans[first]["start"].alias("start"), max_ends[stop].alias("end")
            )

        group_starts = F.filter(
            indices(F.size(sorted_spans)),
            lambda i: (i == 0) | (sorted_spans[i]["start"] > max_ends[i]),
        )
        return let(
            group_starts,
            lambda starts: F.transform(
                starts, lambda first, i: merge_group(starts, first, i)
            ),
        )

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: merge_sorted(ordered, ends),
        ),
    )


def replace_spans(text_col: Column, spans: Column) -> Column:
    """Replace the text from each span's `start` to its `end` with the span's `replacement`.

    Spans must be sorted by start. Overlapping spans are replaced as one, using the first span's replacement.
    """

    def apply_replacements(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(gap, span["replacement"])
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text_col))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    # UTF-32 is fixed-width, so slicing does not need to scan the preceding characters.
    max_ends = prefix_scan(spans["end"], F.greatest)
    replaced = let(
        F.encode(text_col, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: apply_replacements(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text_col)
