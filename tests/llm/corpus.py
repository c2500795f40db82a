"""Helpers for small test corpora. All words, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for temporary columns, plus some that need quoting or escaping.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "result",
    "rank",
    "group",
    "range",
    "count",
    "words",
    "lines",
    "hash",
    "node",
    "keeper",
    "place",
    "block",
    "fraction",
    "copies",
    "found",
    "a.b",
    "with space",
    "back`tick",
)


def random_text(
    rng: random.Random, num_words: int, letters: str = "abcdefghijklmnop"
) -> str:
    """Generate `num_words` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. Ids default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **string_columns}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `COLLIDING_COLUMNS`, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that the columns added by `with_colliding_columns` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def numeric_gradient(loss_fn, params, index, step: float = 1e-6) -> float:
    """Estimate the gradient of `loss_fn()` with respect to `params[index]` by central difference."""
    original, losses = params[index], []
    for delta in (step, -step):
        params[index] = original + delta
        losses.append(loss_fn())
    params[index] = original
    return (losses[0] - losses[1]) / (2 * step)
