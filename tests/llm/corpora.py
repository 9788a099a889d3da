"""Small synthetic test corpora and helpers for checking results by brute force."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "group",
    "count",
    "spans",
    "body",
    "size",
    "copies",
    "score",
    "kept",
    "id",
    "label",
    "findings",
    "removed_spans",
    "start",
    "col",
    "odd.name",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of random words, some containing multibyte characters."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return rows with null and duplicate ids; null, empty, blank, periodic and very long texts; and a duplicate row."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c "),
        (1003, "one"),
        (1004, "😀 \x00 𝔘nicode words"),
        (1005, generate_text("long", 40_000)),
        (1006, "ab " * 900),
        (1007, generate_text("repeated", 90)),
        (1007, generate_text("repeated", 90)),
        (1008, generate_text("one id", 80)),
        (1008, generate_text("two texts", 80)),
        (None, generate_text("no id", 85)),
        (None, generate_text("two texts", 80)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    local_df = df.sparkSession.createDataFrame(df.toArrow())
    return local_df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each extra column appears once and is unchanged, unless an output column overwrote it."""
    assert len(set(result.columns)) == len(result.columns)
    first_row = result.first().asDict()
    assert all(
        first_row[name] == f"extra {name}"
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.compare.to_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, testing every pair of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
