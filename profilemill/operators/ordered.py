"""Skew-aware window functions that avoid sending all rows of a heavy key to a single task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from profilemill.operators.skew import HEAVY_KEY_ROWS, build_heavy_key_predicate

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class SkewAwareWindow:
    """A window partitioned by ``key`` and sorted by ``order_col`` in ascending order.

    Heavy keys are split into slices by ``slice_expr``, which must be non-decreasing in ``order_col``.
    Each window function runs within a slice and gets cross-slice state from a summary with one row
    per slice. Every other key forms a single slice, and all windows share one shuffle.

    Methods accept ``self.rows`` or any DataFrame derived from it through filters and other methods of this class.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order_col: str,
        slice_expr: Column,
        heavy_rows: int = HEAVY_KEY_ROWS,
    ):
        self._key = key
        self._order = order_col
        self._heavy = build_heavy_key_predicate(df, [key], heavy_rows)
        # A null slice does not change the key's hash, so these rows are partitioned as if bucketed by key alone.
        self.rows = df.withColumn(
            _SLICE_COLUMN,
            when(lit(False) if self._heavy is None else self._heavy, slice_expr),
        )
        self._slice = Window.partitionBy(key, _SLICE_COLUMN).orderBy(order_col)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` as ``output_col``. ``value`` must be non-null."""
        local = lag(value).over(self._slice)
        last_value = max_by(value, self._order)
        return self._stitch(
            df,
            output_col,
            local,
            last_value,
            lambda summary, window: lag(summary).over(window),
            coalesce,
        )

    def runs(self, value: Column) -> DataFrame:
        """Return the first row of each run of consecutive rows with the same ``value``, which must be non-null.

        Adds ``run_length`` and ``next_run``, the ``order_col`` value at which the key's next run starts. Each slice
        gets its cross-slice state from a single summary row, so the input is scanned at most twice.
        """
        full_slice_window = self._slice.rowsBetween(*_UNBOUNDED_FRAME)
        annotated = self.rows.withColumns(
            {
                "_changed": ~value.eqNullSafe(lag(value).over(self._slice)),
                "_start": struct(
                    col(self._order).alias("at"),
                    F.row_number().over(self._slice).cast("long").alias("number"),
                ),
                "_total": count("*").over(full_slice_window),
                "_last": F.last(value).over(full_slice_window),
            }
        )
        run_starts = annotated.where("_changed").withColumn(
            "_next", lead("_start").over(self._slice)
        )
        if self._heavy is not None:
            run_starts = self._across_slices(run_starts, value)
        run_length = coalesce("_next.number", col("_total") + 1) - col("_start.number")
        return run_starts.select(
            *self.rows.drop(_SLICE_COLUMN).columns,
            run_length.alias("run_length"),
            col("_next.at").alias("next_run"),
        )

    def _across_slices(self, run_starts: DataFrame, value: Column) -> DataFrame:
        """Merge runs that span slice boundaries and convert per-slice row numbers to per-key row numbers."""
        summary_window = Window.partitionBy(self._key).orderBy(_SLICE_COLUMN)
        is_first = col("_start.number") == 1

        def add_row_offset(col_name: str) -> Column:
            return col(col_name).withField(
                "number", col(f"{col_name}.number") + coalesce("_before", lit(0))
            )

        summary = run_starts.where(self._heavy & is_first).withColumns(
            {
                "_continues": value.eqNullSafe(lag("_last").over(summary_window)),
                "_before": F.sum("_total").over(
                    summary_window.rowsBetween(*_PRECEDING_FRAME)
                ),
                "_key_total": F.sum("_total").over(
                    summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )
        first_new_run = when(col("_continues"), add_row_offset("_next")).otherwise(
            add_row_offset("_start")
        )
        next_run = F.last(first_new_run, True).over(
            Window.partitionBy(self._key)
            .orderBy(desc(_SLICE_COLUMN))
            .rowsBetween(*_PRECEDING_FRAME)
        )
        slice_state = summary.select(
            self._key,
            _SLICE_COLUMN,
            "_continues",
            "_before",
            "_key_total",
            next_run.alias("_later"),
        )

        joined = run_starts.join(slice_state, [self._key, _SLICE_COLUMN], "left").where(
            ~(is_first & col("_continues").eqNullSafe(True))
        )
        return joined.withColumns(
            {
                "_start": add_row_offset("_start"),
                "_next": coalesce(add_row_offset("_next"), "_later"),
                "_total": coalesce("_key_total", "_total"),
            }
        )

    def with_surrounding(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add a struct of ``value`` forward-filled (``before``) and backward-filled (``after``).

        Both include the current row and ignore nulls. Non-null values must increase with ``order_col``.
        """

        def nearest_values(
            first: Column,
            last: Column,
            window: WindowSpec,
            order_col: str,
            frame: tuple,
        ) -> Column:
            before = F.max(last).over(window.rowsBetween(*frame))
            after = F.min(first).over(
                window.orderBy(desc(order_col)).rowsBetween(*frame)
            )
            return struct(before.alias("before"), after.alias("after"))

        def compute_cross_slice(bounds: Column, window: WindowSpec) -> Column:
            return nearest_values(
                bounds["first"], bounds["last"], window, _SLICE_COLUMN, _PRECEDING_FRAME
            )

        def combine(local: Column, cross_slice: Column) -> Column:
            return struct(
                *(
                    coalesce(local[side], cross_slice[side]).alias(side)
                    for side in ("before", "after")
                )
            )

        local = nearest_values(
            value,
            value,
            self._slice,
            self._order,
            (Window.unboundedPreceding, Window.currentRow),
        )
        bounds = struct(F.min(value).alias("first"), F.max(value).alias("last"))
        return self._stitch(df, output_col, local, bounds, compute_cross_slice, combine)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of the 1-based row number within the key (``number``) and the key's row count (``total``)."""

        def compute_cross_slice(size: Column, window: WindowSpec) -> Column:
            offset = F.sum(size).over(window.rowsBetween(*_PRECEDING_FRAME))
            return struct(
                offset.alias("before"),
                F.sum(size).over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("total"),
            )

        def combine(local: Column, cross_slice: Column) -> Column:
            row_number = local["number"] + coalesce(cross_slice["before"], lit(0))
            return struct(
                row_number.alias("number"),
                coalesce(cross_slice["total"], local["total"]).alias("total"),
            )

        local = struct(
            F.row_number().over(self._slice).cast("long").alias("number"),
            count("*").over(self._slice.rowsBetween(*_UNBOUNDED_FRAME)).alias("total"),
        )
        return self._stitch(
            df, output_col, local, count("*"), compute_cross_slice, combine
        )

    def _stitch(
        self,
        df: DataFrame,
        output_col: str,
        local: Column,
        summary: Column,
        cross_slice_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine the slice-local window result with ``cross_slice_fn`` applied to the per-slice summaries."""
        local_df = df.withColumn(output_col, local)
        if self._heavy is None:
            return local_df
        summary_window = Window.partitionBy(self._key).orderBy(_SLICE_COLUMN)
        summaries = (
            df.where(self._heavy)
            .groupBy(self._key, _SLICE_COLUMN)
            .agg(summary.alias("_summary"))
        )
        slice_state = summaries.select(
            self._key,
            _SLICE_COLUMN,
            cross_slice_fn(col("_summary"), summary_window).alias("_carried"),
        )
        joined = local_df.join(slice_state, [self._key, _SLICE_COLUMN], "left")
        return joined.withColumn(
            output_col, combine_fn(col(output_col), col("_carried"))
        ).drop("_carried")
