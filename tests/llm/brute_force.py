"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, cycle

Text = str | None


def words(text: Text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: Text) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def find_pii(text: Text) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII match, grouped by kind and ordered by start offset."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(digits: list[int]) -> bool:
        return (
            sum(digits[::-2] + [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]])
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_repeated_spans(
    texts: Sequence[Text], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def statistics(text: Text) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: Text, width: int) -> set[str]:
    tokens = words(lower(text))
    return {
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(
    texts: Sequence[Text], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the smallest index in its component, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (n_common := len(left & right)) and n_common >= threshold * (
            len(left) + len(right) - n_common
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = (
                [low if label == high else label for label in labels]
                if low != high
                else labels
            )
    return list(zip(map(len, shingle_sets), labels, strict=True))


def license_places(text: Text) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the (word offset, label) of each base license phrase match."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    phrase_tokens = {label: phrase.split() for label, phrase in phrases.items()}
    return len(tokens), [
        (i, label)
        for i in range(len(tokens))
        for label, phrase in phrase_tokens.items()
        if tokens[i : i + len(phrase)] == phrase
    ]


def allocate_budget(
    sources: Sequence[Text], sizes: Sequence[int], weights: Sequence[int], budget: float
) -> dict[Text, float]:
    """Allocate the budget across sources by weight, capping each source at twice its size."""
    source_sizes: dict[Text, int] = defaultdict(int)
    for source, size in zip(sources, sizes, strict=True):
        source_sizes[source] += size
    source_weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(weights),
        )
    )
    allocations, remaining = {}, budget * sum(sizes)
    while over_cap := [
        source
        for source in source_weights
        if remaining * source_weights[source] / sum(source_weights.values())
        > 2 * source_sizes[source]
    ]:
        for source in over_cap:
            allocations[source] = 2.0 * source_sizes[source]
            remaining -= allocations[source]
            del source_weights[source]
    return allocations | {
        source: remaining * weight / sum(source_weights.values())
        for source, weight in source_weights.items()
    }
