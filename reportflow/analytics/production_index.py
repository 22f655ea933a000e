"""A like-for-like production index that controls for series that start, stop or pause.

The fixed-effects model is ``ln(rate) = series effect + year effect``, fitted by least squares.
Demeaning each series removes its effect and leaves normal equations in the year effects alone.
These are additive across series, so tasks aggregate them in parallel. Regardless of data size,
the final system has at most 201 unknowns per source.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from reportflow.analytics.series import SERIES_KEY, filter_producing


def like_for_like(points: DataFrame, base_year: int) -> DataFrame:
    """Compute the index for each year connected to ``base_year`` (index 1) by shared series."""

    def build_partial_equations(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source_name, series in batch.groupby("source_name"):
                years, year_idx = np.unique(
                    np.concatenate(series.years.values), return_inverse=True
                )
                lengths = series.years.map(len).to_numpy()
                series_idx = np.repeat(np.arange(len(series)), lengths)
                log_rates = np.concatenate(series.log_rates.values)
                demeaned = (
                    log_rates
                    - (np.bincount(series_idx, log_rates) / lengths)[series_idx]
                )
                incidence = np.zeros((len(series), len(years)))
                incidence[series_idx, year_idx] = 1
                overlap = incidence.T @ (incidence / lengths[:, None])
                i, j = np.nonzero(overlap)
                yield pd.DataFrame(
                    {
                        "source_name": source_name,
                        "year": years[i],
                        "other_year": years[j],
                        "overlap": overlap[i, j],
                        "point_count": np.bincount(year_idx)[i] * (i == j),
                        "deviation": np.bincount(year_idx, demeaned)[i] * (i == j),
                    }
                )

    def solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
        overlap = equations.pivot(
            index="year", columns="other_year", values="overlap"
        ).fillna(0)
        years = equations.groupby("year")[["point_count", "deviation"]].sum()
        is_connected = is_base = years.index.to_numpy() == base_year
        for _ in range(len(years)):
            is_connected = overlap.to_numpy() @ is_connected > 0
        is_free = is_connected & ~is_base
        gram = np.diag(years.point_count) - overlap.to_numpy()
        effects = np.zeros(len(years))
        effects[is_free] = np.linalg.solve(
            gram[np.ix_(is_free, is_free)], years.deviation[is_free]
        )
        return pd.DataFrame(
            {
                "source_name": equations.source_name.iloc[0],
                "production_year": years.index,
                "point_count": years.point_count.to_numpy(),
                "production_index": np.exp(effects),
            }
        )[is_connected]

    return (
        filter_producing(points)
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("production_year", "log_rate")).alias("points"))
        .select(
            "source_name",
            col("points.production_year").alias("years"),
            col("points.log_rate").alias("log_rates"),
        )
        .mapInPandas(
            build_partial_equations,
            "source_name string, year int, other_year int, "
            "overlap double, point_count bigint, deviation double",
        )
        .groupBy("source_name", "year", "other_year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "point_count", "deviation")
            )
        )
        .groupBy("source_name")
        .applyInPandas(
            solve_normal_equations,
            "source_name string, production_year int, point_count bigint, production_index double",
        )
    )
