"""Strict PII rules whose matches are always redacted, and loose patterns that generate candidates.

Quantifiers are possessive or bounded, and a match can only begin at the start of a run of its
characters. Each pattern therefore runs in linear time and constant stack space on any input.
"""

from collections.abc import Callable, Iterable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.expressions import find_matches, exclusive_scan, total

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "bank_account", "birth_date", "secret")
CONTEXT_CHARS = 40


class DetectionRule(NamedTuple):
    """A regex pattern and the validator that each of its matches must pass."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check that the value has the 13 to 19 digits of a card number and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(value)
    checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def has_valid_octets(value: Column) -> Column:
    """Check that every number in the value is at most 255."""
    return F.forall(
        find_matches(value, "[0-9]+"), lambda octet: octet.cast("double") <= 255
    )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r" ?[\[(](?:at|AT)[\])] ?| @ "
_OBFUSCATED_DOT = r" ?[\[(](?:dot|DOT)[\])] ?| dot |\."
_SECRET_NAME = "(?i:password|passwd|pwd|passphrase|secret|token|key|credential)"

DETECTION_RULES = (
    DetectionRule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    DetectionRule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", has_valid_octets
    ),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn),
    DetectionRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)

CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_OBFUSCATED_AT})[A-Za-z0-9-]++(?:(?:{_OBFUSCATED_DOT})[A-Za-z0-9-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?![\w:])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"),
    (
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
        r"(?:[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|(?:[ .][0-9]{2}){4})(?![0-9])",
    ),
    ("national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    (
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    ("birth_date", r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])"),
    ("secret", rf"""(?<=[:="' ])(?<={_SECRET_NAME}["']? ?[:=] ?["']?)[^\s"']{{4,}}+"""),
    ("secret", r"(?<![\w+-])(?=[\w+-]{16})(?=[\w+-]{0,64}(?:[0-9]|A[KS]IA))[\w+-]++"),
)

# Text that does not match this prefilter cannot match any rule or candidate pattern.
PREFILTER_PATTERN = r"[0-9@:=(\[]|A[KS]IA"


def find_occurrences(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Return all matches in pattern order, as structs with ``kind``, ``start``, ``end`` and ``value``.

    Offsets are in code points, computed from the cumulative lengths of the matches and the gaps
    between them. The ``before`` and ``after`` context stops at the same pattern's adjacent match.
    """

    def split_on_pattern(kind: str, pattern: str) -> Column:
        fields = F.lit(kind).alias("kind"), find_matches(text, pattern).alias("found")
        return F.when(
            text.rlike(pattern), F.struct(*fields, F.split(text, pattern).alias("gaps"))
        )

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts.found, parts.gaps

        def build_occurrence(offset: Column, index: Column) -> Column:
            start = offset + F.length(gaps[index])
            return F.struct(
                parts.kind.alias("kind"),
                start.alias("start"),
                (start + F.length(matches[index])).alias("end"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            exclusive_scan(lengths, lambda acc, x: acc + x), build_occurrence
        )

    return F.flatten(
        F.transform(
            F.array_compact(F.array(*starmap(split_on_pattern, patterns))),
            locate_matches,
        )
    )


def find_rule_matches(text: Column) -> Column:
    """Return the rule matches that pass validation, ordered by kind and then by position."""

    def is_valid(match: Column) -> Column:
        return F.coalesce(
            *(
                F.when(match.kind == r.kind, r.accepts(match.value))
                for r in DETECTION_RULES
            )
        )

    return F.filter(
        find_occurrences(text, ((rule.kind, rule.pattern) for rule in DETECTION_RULES)),
        is_valid,
    )


def find_candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns. They may overlap each other and rule matches."""
    return find_occurrences(text, CANDIDATE_PATTERNS)
