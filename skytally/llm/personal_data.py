"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.llm.arrays import let
from skytally.llm.documents import find_all


class Detector(NamedTuple):
    """Detects one kind of PII as the leftmost matches of `pattern` that pass the `valid` check.

    `clue` is a cheaper prefilter regex: a text that does not match it cannot match `pattern`.
    """

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(digits), luhn_term),
            F.lit(0),
            lambda acc, term: acc + term,
        )
        return F.size(digits).between(13, 19) & (checksum % 10 == 0)

    return let(find_all(match, "[0-9]"), has_valid_length_and_checksum)


def _is_phone_number(match: Column) -> Column:
    return F.regexp_count(match, F.lit("[0-9]")).between(9, 15)


# Repeated groups are possessive, and an address can only start at the beginning of a character run or at the end of
# the previous match. Neither changes the results, but long runs then take linear time and cannot overflow the stack.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    Detector("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
