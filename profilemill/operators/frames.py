"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply :func:`union_all`, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def semi_join_on_keys(
    table: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose ``join_keys`` appear in ``batch``.

    This lets Spark broadcast the keys of a small batch. An outer or anti join of the batch with the
    whole table would shuffle the table instead.
    """
    return table.join(batch.select(*join_keys).distinct(), list(join_keys), "left_semi")


def estimated_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a regular column's expression into every filter that references it, which would parse or
    decrypt the same value repeatedly. A generator blocks this predicate pushdown.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
