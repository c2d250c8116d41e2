"""Find candidate notices with MinHash LSH over sliding windows, then verify shingle containment."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import TillwatchError
from tillwatch.llm.expressions import (
    index_range,
    let,
    find_matches,
    null_to_empty,
    join_words,
    word_ngrams,
)
from tillwatch.llm.licenses.templates import STANDARD_NOTICES
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.runtime import create_local_dataframe

MAX_INDEX_ROWS = 5_000_000

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class Retrieval:
    """MinHash LSH settings for candidate retrieval.

    Texts are split into overlapping windows of ``2 * stride`` shingles and templates into segments
    of ``stride`` shingles, so every quoted segment is fully contained in some window. A segment of
    ``s`` shingles has a Jaccard similarity of at least ``s / window`` with that window, which is
    also its collision probability in a single-hash band. Each band uses one hash because a notice
    can be as short as one shingle.
    """

    shingle_words: int = 3
    stride: int = 4
    miss_probability: float = 1e-4

    @property
    def window(self) -> int:
        return 2 * self.stride

    def n_bands(self, min_shingles: int) -> int:
        """Return the bands needed to miss the shortest template at most ``miss_probability``."""
        similarity = min(min_shingles, self.stride) / self.window
        return math.ceil(math.log(self.miss_probability, 1 - similarity))


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = STANDARD_NOTICES,
    min_containment: float = 0.9,
    retrieval: Retrieval = Retrieval(),
) -> DataFrame:
    """Scan documents for ``notices`` and return one row per document and detected license.

    Texts are tokenised into lowercase runs of letters and digits. A template matches when a span of
    about the same length contains at least ``min_containment`` of its shingles. When matches
    overlap, e.g. for two versions of a license, only the best is kept. Returns ``doc_id``,
    ``license``, and the best match's ``containment``, ``start_word``, ``end_word`` and ``excerpt``.

    Texts are never truncated, and only candidate spans are shuffled. Null texts, empty texts and
    empty input produce no rows. Rows with the same id, including null, are reported as one
    document. Other columns are ignored.
    """
    templates = _build_templates(docs.sparkSession, notices, retrieval)
    min_shingles, n_hashes = templates.agg(
        F.min(F.size("shingles")), F.sum(F.size("hashes"))
    ).first()
    if not min_shingles:
        raise ValueError(
            f"Give some notices, each of {retrieval.shingle_words} words or more."
        )
    n_bands = retrieval.n_bands(min_shingles)
    if n_hashes * n_bands > MAX_INDEX_ROWS:
        raise TillwatchError(
            "The notices are too long for one scan; look for them in several."
        )

    # Overlap the last segment with the previous one so that it stays full length.
    last_start = F.greatest(F.size("hashes") - retrieval.stride, F.lit(0))
    segments = templates.withColumn(
        "at", F.explode(index_range(F.size("hashes"), retrieval.stride))
    )
    segments = segments.withColumn("at", F.least("at", last_start))
    lsh_index = _with_lsh_buckets(segments, retrieval.stride, n_bands).select(
        "bucket",
        "template",
        F.col("at").alias("in_template"),
        F.size("words").alias("n_words"),
    )

    hashed_df = _with_shingle_hashes(docs.select("doc_id", "text"), retrieval).drop(
        "text"
    )
    windows = hashed_df.withColumn(
        "at", F.explode(index_range(F.size("hashes"), retrieval.stride))
    )
    padding = retrieval.window + F.ceil(F.col("n_words") * (1 - min_containment)).cast(
        "int"
    )
    offset = F.greatest(F.col("at") - F.col("in_template") - padding, F.lit(0))
    candidates = (
        _with_lsh_buckets(windows, retrieval.window, n_bands)
        .join(F.broadcast(lsh_index), "bucket")
        .select(
            "doc_id",
            "template",
            offset.alias("offset"),
            F.slice("words", offset + 1, F.col("n_words") + 3 * padding).alias("words"),
        )
        .distinct()
        .join(
            F.broadcast(templates.select("template", "license", "shingles")), "template"
        )
    )
    return _select_best_matches(
        _verify_candidates(candidates, min_containment, retrieval)
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], retrieval: Retrieval
) -> DataFrame:
    entries = [(name, text) for name, texts in notices.items() for text in texts]
    templates = create_local_dataframe(
        spark,
        ((template_id, *entry) for template_id, entry in enumerate(entries)),
        "template int, license string, text string",
    )
    shingles = F.array_distinct(
        word_ngrams(F.col("words"), retrieval.shingle_words, join_words)
    )
    return _with_shingle_hashes(templates, retrieval).withColumn("shingles", shingles)


def _with_shingle_hashes(df: DataFrame, retrieval: Retrieval) -> DataFrame:
    """Add ``words`` and ``hashes``, the 31-bit hash of the shingle starting at each word."""
    hashes = word_ngrams(
        F.col("words"),
        retrieval.shingle_words,
        lambda *words: F.shiftrightunsigned(F.xxhash64(*words), 33),
    )
    tokenised_df = with_column_evaluated_once(
        df, "words", find_matches(F.lower(null_to_empty("text")), _TOKEN_PATTERN)
    )
    return with_column_evaluated_once(tokenised_df, "hashes", hashes)


def _with_lsh_buckets(df: DataFrame, width: int, n_bands: int) -> DataFrame:
    """Explode to one row per band, with the LSH bucket of the ``width`` shingles from ``at``.

    Each band is identified by its odd hash multiplier. The exploded rows are never materialised:
    they stay in one whole-stage codegen loop until the join filters out nearly all of them.
    """
    multipliers = [2 * k + 1 for k in Random(0).sample(range(2**29, 2**30), n_bands)]
    # Non-nullable inputs avoid a null check on the join key that would compute every bucket twice.
    band = F.zeroifnull("band")
    last_index = F.size("hashes") - 1
    hashes = {
        f"hash_{shift}": F.zeroifnull(
            F.col("hashes")[F.least(F.col("at") + shift, last_index)]
        )
        for shift in range(width)
    }
    hash_columns = F.inline(
        F.array(F.struct(*(col.alias(name) for name, col in hashes.items())))
    )
    minhash = F.least(
        F.lit(0xFFFFFFFF), *((F.col(h) * band).bitwiseAND(0xFFFFFFFF) for h in hashes)
    )
    return (
        df.select("*", hash_columns)
        .withColumn("band", F.explode(F.lit(multipliers).cast("array<long>")))
        .withColumn("bucket", F.shiftleft(band, 32).bitwiseOR(minhash))
    )


def _verify_candidates(
    candidates: DataFrame, min_containment: float, retrieval: Retrieval
) -> DataFrame:
    """Return the best ``match`` per document and template that meets ``min_containment``."""
    words = F.col("words")

    def score_candidate(doc_shingles: Column) -> Column:
        def build_match(shared: Column) -> Column:
            is_shared = F.transform(
                doc_shingles, lambda shingle: F.array_contains(shared, shingle)
            )
            start = F.array_position(is_shared, True).cast("int") - 1
            end = (
                F.size(words)
                - F.array_position(F.reverse(is_shared), True).cast("int")
                + 1
            )
            return F.struct(
                (F.size(shared) / F.size("shingles")).alias("containment"),
                F.size(shared).alias("n_shared"),
                F.col("license"),
                (F.col("offset") + start).cast("long").alias("start_word"),
                (F.col("offset") + end).cast("long").alias("end_word"),
                join_words(F.slice(words, start + 1, end - start)).alias("excerpt"),
            )

        return let(
            F.array_intersect("shingles", doc_shingles),
            lambda shared: F.when(F.size(shared) > 0, build_match(shared)),
        )

    match = let(
        word_ngrams(words, retrieval.shingle_words, join_words), score_candidate
    )
    return (
        with_column_evaluated_once(candidates, "match", match)
        .where(F.col("match.containment") >= min_containment)
        .groupBy("doc_id", "template")
        .agg(F.max("match").alias("match"))
    )


def _select_best_matches(verified_df: DataFrame) -> DataFrame:
    """Drop any match that overlaps, or has the same license as, a better match in its document."""

    def is_superseded(match: Column) -> Column:
        def supersedes(other: Column) -> Column:
            overlaps = (other.start_word < match.end_word) & (
                match.start_word < other.end_word
            )
            return (other > match) & (overlaps | (other.license == match.license))

        return F.exists("matches", supersedes)

    return (
        verified_df.groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
        .select(
            "doc_id", F.inline(F.filter("matches", lambda match: ~is_superseded(match)))
        )
        .select("doc_id", "license", "containment", "start_word", "end_word", "excerpt")
    )
