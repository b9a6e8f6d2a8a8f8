"""Rolling means over gameweek windows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

FORM_PERIOD = 5


@dataclass(frozen=True)
class RollingMeans:
    """Rolling means of ``statistics`` over the last ``period`` gameweeks, partitioned by ``groups``.

    The window is a range frame over gameweeks, not a row frame: gaps leave fewer rows in it, and all matches
    in a gameweek share the same frame. Nulls are ignored, and one non-null value is enough to produce a mean.
    """

    groups: Sequence[str]
    statistics: Sequence[str]
    period: int = FORM_PERIOD
    suffix: str = ""

    def __post_init__(self):
        if self.period < 1:
            raise ValueError(
                f"The period must be at least one gameweek, not {self.period}."
            )

    @property
    def names(self) -> list[str]:
        """The output column names, one per statistic."""
        return [
            f"{statistic}_rolling_previous_{self.period}i_{self.suffix}"
            for statistic in self.statistics
        ]

    def add_to(self, df: DataFrame, point_in_time: bool = False) -> DataFrame:
        """Add the rolling mean columns to every row.

        The window ends at the row's own gameweek. With ``point_in_time`` it ends one gameweek
        earlier, so it includes only data available before the match.
        """
        lag = int(point_in_time)
        frame = f"RANGE BETWEEN {lag + self.period - 1} PRECEDING AND {lag} PRECEDING"
        window = f"PARTITION BY {', '.join(self.groups)} ORDER BY gameweek {frame}"
        mean_exprs = [
            expr(f"avg({statistic}) OVER ({window})") for statistic in self.statistics
        ]
        return df.withColumns(dict(zip(self.names, mean_exprs)))

    def by_gameweek(self, df: DataFrame, point_in_time: bool = False) -> DataFrame:
        """Return one row of rolling means per group and gameweek."""
        key_cols = [*self.groups, "gameweek"]
        return (
            self.add_to(df, point_in_time)
            .select(*key_cols, *self.names)
            .dropDuplicates(key_cols)
        )

    def at_present(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return each group's latest ``gameweek``, with the ``matches`` count and means for the window ending there.

        ``carry`` lists additional pass-through columns, which must be constant within a group.
        """
        latest_gameweek = F.max("gameweek").over(Window.partitionBy(*self.groups))
        mean_exprs = [
            expr(f"avg({statistic}) AS {name}")
            for statistic, name in zip(self.statistics, self.names)
        ]
        return (
            df.withColumn("_last", latest_gameweek)
            .filter(col("gameweek") > col("_last") - self.period)
            .groupBy(*self.groups, *carry)
            .agg(
                F.max("gameweek").alias("gameweek"),
                count("*").alias("matches"),
                *mean_exprs,
            )
        )


def compute_means_by_period(
    df: DataFrame,
    groups: Sequence[str],
    statistics: Sequence[str],
    periods: Sequence[int],
) -> DataFrame:
    """Return one row per input row and ``period``, with a ``mean_<statistic>`` column for each statistic.

    All periods share one shuffle and one sort; the rows are exploded only afterwards.
    """
    input_cols, period_structs = df.columns, []
    for period in periods:
        rolling_means = RollingMeans(groups, statistics, period)
        df = rolling_means.add_to(df)
        mean_exprs = [
            col(name).alias(f"mean_{statistic}")
            for name, statistic in zip(rolling_means.names, statistics)
        ]
        period_structs.append(
            struct(lit(period).cast("bigint").alias("period"), *mean_exprs)
        )
    return df.select(*input_cols, inline(array(*period_structs)))
