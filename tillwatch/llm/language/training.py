"""Fit the support vector machines of the hierarchy, each in a task of its own."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.errors import TrainingDataError
from tillwatch.llm.batches import Words, lengths_to_offsets, ranges, slices
from tillwatch.llm.language.features import N_BUCKETS, has_letter, profiles
from tillwatch.llm.language.model import LanguageModel, OneVsOneClassifier
from tillwatch.llm.workers import prepare_workers
from tillwatch.operators.ordering import sampling_upper_bound, hash_to_uniform
from tillwatch.runtime import checkpoint, collect_bounded, create_local_dataframe

# ISO 639-1 codes by language family. Labels that are not listed form one more family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "ms", "tl"),
}
OTHER_FAMILY = "other"
MAX_LANGUAGES = 1000

# The model goes to every executor; this many machines are about 160 MB.
MAX_BINARY_CLASSIFIERS = 5000

_SVM_COST = 4.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 30
_EXCERPT_WORDS = 4
_SLICE_BYTES = 1 << 20

# The languages on the two sides of a machine.
ClassPair = tuple[tuple[str, ...], tuple[str, ...]]


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_side: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of the rows that have a label and a letter.

    Each machine learns from a uniform sample of at most ``texts_per_side`` whole texts for either
    of its sides, shared equally by the side's languages. That bounds its task and balances its
    classes. Without usable rows the model knows no language.
    """
    sample = checkpoint(_sample_per_language(labelled, texts_per_side, seed))
    family_of = {
        language: name for name, languages in families.items() for language in languages
    }
    members = defaultdict(tuple)
    for language in sorted(
        row.lang for row in sample.select("lang").distinct().collect()
    ):
        members[family_of.get(language, OTHER_FAMILY)] += (language,)

    within = {
        name: {one: (one,) for one in languages} for name, languages in members.items()
    }
    levels = [members, *within.values()]
    contests = [pair for sides in levels for pair in combinations(sides.values(), 2)]
    if len(contests) > MAX_BINARY_CLASSIFIERS:
        raise TrainingDataError(
            f"These labels need {len(contests):,} machines; group them into more even families."
        )
    machines = _fit_pairwise_svms(sample, contests, texts_per_side)

    def tournament(sides: Mapping[str, tuple[str, ...]]) -> OneVsOneClassifier:
        weights = [machines[pair] for pair in combinations(sides.values(), 2)]
        return OneVsOneClassifier(
            tuple(sides), np.array(weights, np.float32).reshape(-1, N_BUCKETS)
        )

    return LanguageModel(
        tournament(members), {name: tournament(within[name]) for name in within}
    )


def _sample_per_language(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Up to ``size`` texts per language, ranked at random. Few more than that are shuffled."""
    usable = labelled.where(F.col("lang").isNotNull() & has_letter("text"))
    counts = collect_bounded(
        usable.groupBy("lang").count(), MAX_LANGUAGES, "The set of languages"
    )
    ceilings = create_local_dataframe(
        labelled.sparkSession,
        (
            (row["lang"], sampling_upper_bound(size, row["count"]))
            for row in counts.to_pylist()
        ),
        "lang string, ceiling double",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        usable.select(
            "lang", "text", hash_to_uniform(seed, "doc_id", "text").alias("draw")
        )
        .join(F.broadcast(ceilings), "lang")
        .where("draw <= ceiling")
        .select("lang", F.make_valid_utf8("text").alias("text"), rank.alias("rank"))
        .where(F.col("rank") <= size)
    )


def _fit_pairwise_svms(
    sample: DataFrame, contests: Sequence[ClassPair], texts_per_side: int
) -> dict[ClassPair, np.ndarray]:
    prepare_workers(sample.sparkSession)
    roles = create_local_dataframe(
        sample.sparkSession,
        (
            (number, language, sign, max(texts_per_side // len(side), 1))
            for number, contest in enumerate(contests)
            for sign, side in zip((1, -1), contest, strict=True)
            for language in side
        ),
        "contest long, lang string, sign long, quota long",
    )
    fitted = (
        sample.join(F.broadcast(roles), "lang")
        .where("rank <= quota")
        .groupBy("contest")
        .applyInArrow(_fit_class_pair, "contest long, weights binary")
    )
    return {
        contests[row.contest]: np.frombuffer(row.weights, np.float32)
        for row in fitted.collect()
    }


def _fit_class_pair(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
    texts = rows["text"].combine_chunks()
    random = np.random.default_rng(0)
    examples = [
        (np.flatnonzero(profile).astype(np.int16), profile[profile > 0])
        for some_texts in (texts, _sample_excerpts(texts, random))
        for matrix in profiles(some_texts)
        for profile in matrix
    ]
    weights = fit_linear_svm(examples, np.tile(rows["sign"].to_numpy(), 2), random)
    return pa.table({"contest": rows["contest"][:1], "weights": [weights.tobytes()]})


def _sample_excerpts(texts: pa.Array, random: np.random.Generator) -> pa.Array:
    """A few words of each text. Learning from these too teaches a machine very short texts."""
    found = []
    for part in slices(texts, _SLICE_BYTES):
        words = Words.of(texts[part])
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, _EXCERPT_WORDS)
        starts = words.bounds[:-1] + random.integers(n_words - lengths + 1)
        found.append(words.joined(ranges(starts, lengths), lengths_to_offsets(lengths)))
    return pa.concat_arrays(found)


def fit_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al. 2008).

    An example is the buckets and the values of a sparse unit vector.
    """
    ridge = 1 / (2 * _SVM_COST)
    weights = np.zeros(N_BUCKETS, np.float32)
    duals = [0.0] * len(examples)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for at in random.permutation(len(examples)):
            (buckets, values), sign = examples[at], float(signs[at])
            gradient = (
                sign * float(weights.take(buckets) @ values) - 1 + ridge * duals[at]
            )
            if step := max(-gradient / (1 + ridge), -duals[at]):
                duals[at] += step
                weights[buckets] += step * sign * values
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights
