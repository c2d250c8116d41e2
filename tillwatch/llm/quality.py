"""Line-level quality filtering: remove non-prose lines, then flag documents that lose too much text.

All logic uses per-row column expressions, so the job is a single scan without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    find_matches,
    null_to_empty,
    join_words,
    total,
    word_ngrams,
)
from tillwatch.llm.tables import wrap_in_row_struct
from tillwatch.operators.fences import with_column_evaluated_once

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>{}~^!?]{2,}+"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
_THROUGH_LAST_SENTENCE_PATTERN = (
    r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]{0,3}(?!\S)|[。！？])"""
)

# Link and button labels, matched only when they make up the whole line.
_NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is *navigation* if it is a bare link label, or a menu of three or more items that average
    at most ``max_menu_item_chars``. It is *boilerplate* if it contains a boilerplate phrase and has
    at most ``max_boilerplate_chars``. It fails the *punctuation* rule if most of it lies outside
    complete sentences, or if it has two or more symbol runs and fewer than ``chars_per_noise``
    characters per run.
    """

    max_menu_item_chars: int = 25
    max_boilerplate_chars: int = 200
    chars_per_noise: int = 30
    max_lost_percent: int = 40
    min_words: int = 10
    max_repeat_percent: int = 20


def first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of :data:`LINE_RULES` that a line violates, or null for prose and blank lines."""

    def classify_line(length: Column) -> Column:
        is_short = length <= rules.max_boilerplate_chars
        is_label = is_short & line.rlike(
            rf"(?iU)^\W*(?:{'|'.join(_NAVIGATION_LABELS)})\W*$"
        )
        is_menu = let(
            count_matches(line, _MENU_SEPARATOR_PATTERN),
            lambda n: (n >= 2) & (length <= (n + 1) * rules.max_menu_item_chars),
        )
        is_noisy = let(
            count_matches(line, _NOISE_PATTERN),
            lambda n: (n >= 2) & (length < n * rules.chars_per_noise),
        )
        is_incomplete = (
            2 * F.length(F.regexp_extract(line, _THROUGH_LAST_SENTENCE_PATTERN, 0))
            < length
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when(is_label | is_menu, "navigation")
            .when(
                is_short & F.lower(line).rlike("|".join(_BOILERPLATE_PHRASES)),
                "boilerplate",
            )
            .when(is_incomplete | is_noisy, "punctuation")
        )

    return let(F.length(F.rtrim(line)), classify_line)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in ``words``.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, index - 1).words,
                F.get(sorted_ngrams, index + 1).words,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            word_ngrams(words, REPEAT_WINDOW, join_words),
            lambda text, index: F.struct(
                hashes[index], text.alias("words"), index.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    return let(word_ngrams(words, REPEAT_WINDOW, F.xxhash64), count_from_hashes)


def _text_counts(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return let(
        find_matches(text, WORD_PATTERN),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that violate a rule, and flag each document based on how much text was removed.

    Adds these columns, replacing any of the same name:

    - metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (see
      :func:`count_repeated_words`);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``lost_share``: the fraction of characters that are in removed lines;
    - ``kept``: ``base_failed`` is false and ``lost_share`` is within the allowed limit;
    - ``n_<rule>_lines``: the number of lines removed by each rule;
    - ``clean_text``: the remaining lines.

    Each result depends only on the row's text, regardless of length, so duplicate rows get
    identical results and other columns may be null. Null text is treated as empty: all counts are
    0 and ``kept`` is false. Empty input produces an empty DataFrame.
    """
    text = null_to_empty("row.text")
    counts = F.col("counts")
    lines = F.col("lines")

    def count_chars(line_structs: Column) -> Column:
        return F.length(F.concat_ws("", line_structs.text)).cast("long")

    def count_violations(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.broken == rule)).cast("long")

    removed_chars = count_chars(F.filter(lines, lambda line: line.broken.isNotNull()))
    base_failed = (counts.n_words < rules.min_words) | (
        100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_columns = {
        **{name: counts[name] for name in count_fields},
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_lost_percent * count_chars(lines)),
        "lost_share": removed_chars / F.greatest(count_chars(lines), F.lit(1)),
        **{f"n_{rule}_lines": count_violations(rule) for rule in LINE_RULES},
        "clean_text": F.concat_ws(
            "\n", F.filter(lines, lambda line: line.broken.isNull()).text
        ),
    }
    classified_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), first_violated_rule(line, rules).alias("broken")
        ),
    )
    df = with_column_evaluated_once(
        wrap_in_row_struct(docs, output_columns), "counts", _text_counts(text)
    )
    df = with_column_evaluated_once(df, "lines", classified_lines)
    return df.select(
        "row.*", *(column.alias(name) for name, column in output_columns.items())
    )
