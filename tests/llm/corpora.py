"""Small test corpora. All texts are synthetic, generated from random syllables."""

import re
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tillwatch.runtime import create_local_dataframe

SYLLABLES = {
    "en": "th ing ly wh ea ou sh ed".split(),
    "de": "sch ung keit ei ä pf tz ü".split(),
    "fr": "eau oi é ç aux è ment ê".split(),
    "es": "ción ñ ado rr ez ja í os".split(),
}

# Edge cases for word and line splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "a b  c\x1cd \U0001f600 É\x00",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng, syllables = Random(seed), SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame; ``lang`` and ``source`` default to null."""
    nulls = [None] * len(texts)
    rows = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        [None if text is None else len(text) for text in texts],
        strict=True,
    )
    return create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return docs.withColumns(
        dict.fromkeys(("row", "count", "_salt", "a.b", *names), F.lit("mine"))
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
