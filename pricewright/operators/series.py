"""Skew-tolerant ordered window operations over price series.

A monthly series normally has a few hundred rows, so all downstream windows can reuse one shuffle
by series. However, duplicate and conflicting bars are unbounded, and one faulty feed can make a
series too large for a single task. :class:`SeriesFrame` counts rows per series first and isolates
these long (skewed) series: they are numbered across range partitions and windowed in overlapping
blocks. The short and long code paths produce identical rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricewright.operators.ranking import rank_by_bucket, rank_by_range_partition
from pricewright.runtime import SERIES_ROWS, with_join_hint, materialize, task_count

_BLOCKS_PER_LIMIT = 50
# Conservative size estimate for one series' settings or aggregates, in narrow lookup rows.
_LOOKUP_ROWS_PER_SERIES = 100

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SeriesSizes:
    """Row count statistics for skew detection. ``long_ids`` is ``None`` if no series is long."""

    counts: DataFrame
    total_rows: int
    longest: int
    n_long: int
    long_ids: DataFrame | None

    @classmethod
    def count(
        cls, rows: DataFrame, include_ids: DataFrame | None = None
    ) -> SeriesSizes:
        """Count rows per ``grain_id``, optionally restricted to the series in ``include_ids``."""
        counts = rows.groupBy("grain_id").count()
        if include_ids is not None:
            counts = counts.join(include_ids, "grain_id", "left_semi")
        is_long = f"count > {SERIES_ROWS.of(rows.sparkSession)}"
        summary = counts.selectExpr("sum(count)", "max(count)", f"count_if({is_long})")
        total_rows, max_rows, n_long = (value or 0 for value in summary.first())
        if not n_long:
            return cls(counts, total_rows, max_rows, 0, None)
        long_ids = materialize(counts.where(is_long).drop("count"))
        return cls(
            counts, total_rows, max_rows, n_long, with_join_hint(long_ids, n_long)
        )


@dataclass(frozen=True)
class SeriesFrame:
    """Rows grouped into one sequence per ``key``, with long series in a separate DataFrame.

    After :meth:`numbered`, ``number`` names the row number column and ``order`` holds the sort
    columns. Windows reuse that ordering to avoid another sort.
    """

    short: DataFrame
    long: DataFrame | None
    sizes: SeriesSizes
    tasks: int
    key: tuple[str, ...] = ("grain_id",)
    order: tuple[str, ...] = ()
    number: str = "seq"

    @classmethod
    def split(cls, rows: DataFrame, sizes: SeriesSizes | None = None) -> SeriesFrame:
        """Split ``rows`` into short and long series, computing ``sizes`` if not provided."""
        sizes = sizes or SeriesSizes.count(rows)
        short_df, long_df = rows, None
        if sizes.long_ids is not None:
            short_df = rows.join(sizes.long_ids, "grain_id", "left_anti")
            long_df = rows.join(sizes.long_ids, "grain_id", "left_semi")
        return cls(
            short_df, long_df, sizes, task_count(rows.sparkSession, sizes.total_rows)
        )

    @property
    def spark(self) -> SparkSession:
        return self.short.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long series as one DataFrame."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def transform(self, func: Transform) -> SeriesFrame:
        """Apply an order-independent transform: projection, filter, aggregate or broadcast join."""
        return self._each(func, func)

    def where(self, condition: Column | str) -> SeriesFrame:
        return self.transform(lambda rows: rows.where(condition))

    def join(self, settings: DataFrame, n_rows: int | None = None) -> SeriesFrame:
        """Inner join a lookup table with a few rows per series on the shared key columns.

        ``n_rows`` is the lookup's row count, if known. For long series, the matching lookup rows
        are broadcast so that the series stay distributed across partitions.
        """
        join_keys = [name for name in self.key if name in settings.columns]

        def join_long(rows: DataFrame) -> DataFrame:
            long_settings = settings.join(self.sizes.long_ids, "grain_id", "left_semi")
            return rows.join(self._lookup_for_long(long_settings), join_keys)

        return self._each(
            lambda rows: rows.join(with_join_hint(settings, n_rows), join_keys),
            join_long,
        )

    def union(self, other: SeriesFrame) -> SeriesFrame:
        """Return the union with ``other``, which must derive from the same split frame."""
        return self._each(
            lambda rows: rows.union(other.short), lambda rows: rows.union(other.long)
        )

    def keyed_by(self, *key: str) -> SeriesFrame:
        """Return the same rows with a new sequence ``key``, such as series and horizon."""
        return replace(self, key=key)

    def colocated(self, cost: float = 1.0, fan_out: int = 1) -> SeriesFrame:
        """Repartition short sequences by key so that later keyed operations reuse the shuffle.

        ``fan_out`` is the number of rows produced per counted row. ``cost`` is the downstream
        work for each of those rows, relative to one window pass.
        """
        tasks = task_count(self.spark, self.sizes.total_rows * fan_out, cost)
        return replace(
            self, short=self.short.repartition(tasks, *self.key), tasks=tasks
        )

    def distinct(self, fan_out: int = 1) -> SeriesFrame:
        """Deduplicate rows, leaving short sequences :meth:`colocated`.

        Long series are shuffled on all columns after map-side deduplication.
        """
        return self.colocated(fan_out=fan_out).transform(lambda rows: rows.distinct())

    def numbered(self, order: Sequence[str], name: str = "seq") -> SeriesFrame:
        """Add a column ``name`` with the 1-based row number per sequence, sorted by ``order``.

        To close gaps or account for inserted rows, renumber with an ordering consistent with the
        previous one. Long series then derive their blocks from the previous row numbers.
        """

        def number_long(rows: DataFrame) -> DataFrame:
            if self.order:
                block = expr(f"{self.number} div {self._block_rows()}")
                ranked = rank_by_bucket(rows, self.key, order, block)
            else:
                ranked = rank_by_range_partition(rows, self.key, order)
            return ranked.selectExpr(*rows.columns, f"int(rank) AS {name}")

        ordered = replace(self, order=tuple(order), number=name)
        row_number = F.row_number().over(ordered._window())
        return ordered._each(
            lambda rows: rows.withColumn(name, row_number), number_long
        )

    def windowed(
        self,
        reach: int,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        ahead: int = 0,
    ) -> SeriesFrame:
        """Apply window functions over at most ``reach`` preceding and ``ahead`` following rows.

        Row numbers must be contiguous. Each block of a long series is padded with that many
        overlapping rows from adjacent blocks, which are dropped once the windows are computed.
        """

        def apply_in_blocks(rows: DataFrame) -> DataFrame:
            block_size = max(reach, ahead, self._block_rows())
            first_block, primary_block, last_block = (
                f"({self.number} + {k}L) div {block_size}" for k in (-ahead, 0, reach)
            )
            replicated = rows.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS _block"
            )
            blocks = replicated.repartition(self.tasks, *self.key, "_block")
            window = Window.partitionBy(*self.key, "_block").orderBy(self.number)
            return (
                func(blocks, window).where(f"_block = {primary_block}").drop("_block")
            )

        return self._each(lambda rows: func(rows, self._window()), apply_in_blocks)

    def with_totals(self, **aggregates: Column) -> SeriesFrame:
        """Add per-sequence aggregates as columns on every row."""

        def join_totals(rows: DataFrame) -> DataFrame:
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            totals = rows.groupBy(*self.key).agg(*agg_exprs)
            return rows.join(self._lookup_for_long(totals), list(self.key))

        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs = {
            name: aggregate.over(full_window) for name, aggregate in aggregates.items()
        }
        return self._each(lambda rows: rows.withColumns(window_exprs), join_totals)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*self.order)

    def _block_rows(self) -> int:
        return max(1, SERIES_ROWS.of(self.spark) // _BLOCKS_PER_LIMIT)

    def _lookup_for_long(self, lookup: DataFrame) -> DataFrame:
        return with_join_hint(lookup, self.sizes.n_long * _LOOKUP_ROWS_PER_SERIES)

    def _each(self, short_func: Transform, long_func: Transform) -> SeriesFrame:
        long_df = None if self.long is None else long_func(self.long)
        return replace(self, short=short_func(self.short), long=long_df)
