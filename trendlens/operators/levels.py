"""The day on which a daily series changed its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE = "cut int, before double, after double, strength double"


def level_change(series: Column, least_days: int = 7) -> Column:
    """Where to cut an array of doubles so that both parts deviate least from their own mean.

    ``cut`` is the place of the second part's first value; both parts have ``least_days`` or more, and ties take the
    earliest cut. ``strength`` is the share of the squared deviations from the overall mean that the cut explains,
    0 if all values are equal. All series must be equally long.
    """

    @F.pandas_udf(CHANGE)
    def change(values: pd.Series) -> pd.DataFrame:
        if not len(values):
            return pd.DataFrame({"cut": [], "before": [], "after": [], "strength": []})
        x = np.stack(values.to_numpy())
        days = x.shape[1]
        cuts = np.arange(least_days, days - least_days + 1)
        # Sums of deviations from the overall mean lose less to rounding than sums of the values themselves.
        mean = x.mean(axis=1, keepdims=True)
        first = np.cumsum(x - mean, axis=1)[:, cuts - 1]
        explained = first**2 / cuts + first**2 / (days - cuts)
        total = ((x - mean) ** 2).sum(axis=1)
        most = explained.max(axis=1)
        best = (explained >= (most - 1e-9 * total)[:, None]).argmax(axis=1)
        cut, sums = cuts[best], first[np.arange(len(x)), best]
        equal = x.max(axis=1) == x.min(axis=1)
        strength = np.where(equal, 0.0, np.clip(most / np.where(equal, 1.0, total), 0.0, 1.0))
        return pd.DataFrame({"cut": np.where(equal, cuts[0], cut), "before": mean[:, 0] + sums / cut, "after": mean[:, 0] - sums / (days - cut), "strength": strength})

    return change(series)
