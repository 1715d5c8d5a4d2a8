"""Infer each file's date format (the order of year, month and day) when none is configured.

Every timestamp value is parsed with all candidate formats while its file is read, and the results are stored. For
each file and column, the format that parses the most values is then applied to all of them. A single `13/04/2024`
therefore resolves `03/04/2024` in the same column to April, regardless of where the two appear in the file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.functions.csv_text import null_if_missing
from basketlift.functions.frames import broadcast_if_small, collect_small
from basketlift.functions.time_layouts import ISO_TIME, TimeLayout, parse_time

# Common date formats in tie-break order: month-first takes precedence over day-first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")


class FormatCandidates:
    """Named candidate formats in tie-break order. Each candidate may have several pattern variants."""

    def __init__(self, layouts: Mapping[str, Sequence[TimeLayout]]) -> None:
        self._layouts = dict(layouts)
        self._fields = {name: f"as_{index}" for index, name in enumerate(layouts)}

    def readings(self, raw_col: Column) -> Column:
        """Parse a value with every candidate into a struct for `vote` and `settle`; null if the value is missing."""
        parsed = (
            parse_time(raw_col, self._layouts[name]).alias(field)
            for name, field in self._fields.items()
        )
        return F.when(null_if_missing(raw_col).isNotNull(), F.struct(*parsed))

    def vote(
        self, df: DataFrame, time_cols: Sequence[str], file_col: str = "file_name"
    ) -> DataFrame:
        """Select the best format per `file_col` and `column_name`. `time_cols` must hold `readings` structs.

        `layout` is the format that parses the most values, or null if none parses any. `ambiguous` is true if
        another format ties with it and gives a different result for some value. `cells` counts the non-missing
        values, `unreadable` counts those that fail to parse, and the rest range from `earliest` to `latest`.
        Counts are partially aggregated within each task, so individual values are never shuffled.
        """
        unpivoted_df = df.unpivot(
            file_col, list(map(column, time_cols)), "column_name", "readings"
        )
        parsed = {field: F.col("readings")[field] for field in self._fields.values()}
        pairs = list(combinations(parsed, 2))

        def aggregate_parse_stats(name: str, time: Column) -> Column:
            stats = {
                "n_read": F.count(time),
                "earliest": F.min(time),
                "latest": F.max(time),
                "name": F.lit(name),
            }
            return F.struct(*(stat.alias(label) for label, stat in stats.items()))

        stats_df = unpivoted_df.groupBy(file_col, "column_name").agg(
            F.count("readings").alias("cells"),
            *(
                aggregate_parse_stats(name, parsed[field]).alias(field)
                for name, field in self._fields.items()
            ),
            *(
                F.bool_or(~parsed[a].eqNullSafe(parsed[b])).alias(f"{a}_unlike_{b}")
                for a, b in pairs
            ),
        )
        max_parsed = F.array_max(F.array(*(f"{field}.n_read" for field in parsed)))
        is_best = {field: F.col(f"{field}.n_read") == max_parsed for field in parsed}
        winner = F.coalesce(*(F.when(is_best[field], F.col(field)) for field in parsed))
        conflicts = (
            is_best[a] & is_best[b] & F.col(f"{a}_unlike_{b}") for a, b in pairs
        )
        return stats_df.withColumns(
            {"winner": winner, "ambiguous": reduce(or_, conflicts, F.lit(False))}
        ).select(
            file_col,
            "column_name",
            F.when(F.col("winner.n_read") > 0, F.col("winner.name")).alias("layout"),
            "ambiguous",
            "cells",
            (F.col("cells") - F.col("winner.n_read")).alias("unreadable"),
            "winner.earliest",
            "winner.latest",
        )

    def settle(
        self,
        df: DataFrame,
        time_cols: Sequence[str],
        votes_df: DataFrame,
        file_col: str = "file_name",
    ) -> DataFrame:
        """Resolve the `readings` structs in `time_cols` to timestamps, using the formats stored in `votes_df`.

        A column with the same format in every file is a plain projection, so predicate pushdown still applies.
        """
        layouts_by_col = defaultdict(list)
        for name, layout in collect_small(
            votes_df.select("column_name", "layout").dropna().distinct(), "layouts"
        ):
            layouts_by_col[name].append(layout)
        mixed_cols = {
            name: f"_layout_{i}"
            for i, name in enumerate(time_cols)
            if len(layouts_by_col[name]) > 1
        }

        def resolve_timestamp(name: str) -> Column:
            options = {
                layout: column(name)[self._fields[layout]]
                for layout in layouts_by_col[name] or self._fields
            }
            if name not in mixed_cols:
                return next(iter(options.values()))
            return F.coalesce(
                *(
                    F.when(F.col(mixed_cols[name]) == layout, ts)
                    for layout, ts in options.items()
                )
            )

        columns = [
            resolve_timestamp(name).alias(name) if name in time_cols else column(name)
            for name in df.columns
        ]
        if mixed_cols:
            layout_aggs = (
                F.max(F.when(F.col("column_name") == name, F.col("layout"))).alias(
                    mixed_cols[name]
                )
                for name in mixed_cols
            )
            df = df.join(
                broadcast_if_small(votes_df.groupBy(file_col).agg(*layout_aggs)),
                file_col,
                "left",
            )
        return df.select(*columns)


def _variable_width_format(date_format: str) -> TimeLayout:
    return TimeLayout(
        date_format,
        date_format.replace("MM", "M").replace("dd", "d") + "[ H:mm[:ss[.S]]]",
    )


# For deliveries, which require zero-padded fields and minute or second precision for any time of day.
FIXED_WIDTH_FORMATS = FormatCandidates(
    {fmt: [TimeLayout(fmt, f"{fmt}[ HH:mm[:ss]]")] for fmt in DATE_FORMATS}
)

# For raw tables, which may also omit leading zeros, have fractional seconds, or use the ISO 8601 `T` separator.
VARIABLE_WIDTH_FORMATS = FormatCandidates(
    {DATE_FORMATS[0]: ISO_TIME}
    | {fmt: [_variable_width_format(fmt)] for fmt in DATE_FORMATS[1:]}
)
