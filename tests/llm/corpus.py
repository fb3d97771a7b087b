"""Small test corpora. All words and texts, including the malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from hearthline.operators.distribution import create_small_df

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren sta vu ther on ing ä de pra sol ni quo ex".split()
_RNG = random.Random(0)
WORDS = list(
    {"".join(_RNG.choices(_SYLLABLES, k=1 + i % 4)): None for i in range(6000)}
)
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(WORDS))]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(random.Random(seed).choices(WORDS, _ZIPF_WEIGHTS, k=n_words))


def replace_random_words(text: str, seed: int, n_words: int = 1) -> str:
    """Return the text with ``n_words`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


# Null and duplicate ids; null, empty, whitespace-only, multibyte and very long texts; a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "Ü\u00a0😀 \x00\x1c\x85 <#> \u2028é"),
    (None, generate_text(904)),
    (None, None),
    (905, generate_text(905)),
    (905, generate_text(905)),
    (905, generate_text(906)),
    (-3, generate_text(907, 150_000)),
]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add map-typed columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in column_names}
    )


def make_documents_df(spark, rows, *conflicting_columns: str) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, DOCS_SCHEMA), *conflicting_columns
    )


def sort_records(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``collect_records``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
