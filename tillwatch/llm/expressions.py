"""String and array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches only the space and the characters 0x09 to 0x0D.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regex."""
    return F.size(find_matches(text, pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array; ``sequence`` alone would count down if empty."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def word_ngrams(words: Column, size: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``size`` words. ``words`` must be cheap to evaluate."""
    return F.transform(
        index_range(F.size(words) - (size - 1)),
        lambda start: combine(*(words[start + offset] for offset in range(size))),
    )


def join_words(*words: Column) -> Column:
    """Join the words with single spaces."""
    return F.concat_ws(" ", *words)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix sum or maximum of non-negative integers, starting at 0.

    Appending to an array copies it, so long arrays are scanned in blocks of about sqrt(n) elements.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            index_range(F.size(values), block_size),
            lambda i: scan(F.slice(values, i + 1, block_size)),
        )

    def merge_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(block_prefixes, 1, F.size(blocks)),
                lambda block, prefix: F.transform(
                    F.slice(block, 1, F.size(block) - 1), lambda x: combine(prefix, x)
                ),
            )
        )

    return let(let(numbers, scan_blocks), merge_blocks)
