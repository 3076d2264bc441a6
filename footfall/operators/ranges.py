"""Low and high values around forecasts, from the errors of past forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.importance import numbered
from footfall.operators.modeling import PREDICTION
from footfall.schemas import LABEL, WEEK_KEY
from footfall.session import cut_lineage


def quantiles(values: DataFrame, column: str, shares: list[float]) -> list[float]:
    """Exact quantiles of a column without NULLs, interpolated between neighbouring values.

    Values are sorted in ranges over all tasks; only the neighbours of each
    quantile are fetched.
    """
    places = [share * (values.count() - 1) for share in shares]
    wanted = sorted({near(place) for place in places for near in (math.floor, math.ceil)})
    found = {r["place"]: r[column] for r in numbered(values.select(column), column).where(F.col("place").isin(wanted)).collect()}
    lows = [(found[math.floor(place)], found[math.ceil(place)], place % 1) for place in places]
    return [low + (high - low) * part for low, high, part in lows]


def forecast_ranges(past: DataFrame, latest: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Forecasts with the range in which past labels lay around theirs.

    ``past`` has scored feature rows that the model was not fitted on, and
    ``latest`` scored rows without a label yet. Every forecast is multiplied by
    the ``low`` and ``high`` quantiles of label / forecast over all past rows, so
    ranges grow with the forecast.
    """
    columns = [*WEEK_KEY, F.date_add("week_start", 7).alias("forecast_week"), LABEL, F.col(PREDICTION).alias("predicted")]
    past = cut_lineage(past.select(*columns))
    below, above = quantiles(past.select((F.col(LABEL) / F.col("predicted")).alias("ratio")), "ratio", [low, high])
    rows = past.unionByName(latest.select(*columns))
    return rows.withColumns({"low": F.col("predicted") * below, "high": F.col("predicted") * above})
