"""Robust scaling of model inputs: centre on the median, divide by the IQR.

The quartiles are exact at every size and no task holds all values of an input
(``functions/percentiles.py``).  A zero IQR divides by 1, keeping rare counts visible to the anomaly detector.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cvelens.functions.percentiles import exact_percentiles


@dataclass
class RobustScaler:
    features: list[str]
    medians: list[float]
    iqrs: list[float]

    @property
    def scales(self) -> list[float]:
        return [q if q != 0 else 1.0 for q in self.iqrs]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace (or add, with ``suffix``) each input by its scaled value."""
        for name, med, scale in zip(self.features, self.medians, self.scales):
            df = df.withColumn(name + suffix, (F.col(name).cast("double") - F.lit(med)) / F.lit(scale))
        return df

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame({"feature": self.features, "position": range(1, len(self.features) + 1),
                             "median": self.medians, "iqr": self.iqrs})

    @classmethod
    def from_pandas(cls, pdf: pd.DataFrame) -> "RobustScaler":
        pdf = pdf.sort_values("position")
        return cls(list(pdf["feature"]), [float(x) for x in pdf["median"]], [float(x) for x in pdf["iqr"]])


def fit_robust_scaler(df: DataFrame, features: list[str]) -> RobustScaler:
    """Median and interquartile range of each input (linear interpolation)."""
    quartiles = exact_percentiles(df, features, [0.25, 0.5, 0.75])
    return RobustScaler(list(features), [quartiles[c][1] for c in features],
                        [quartiles[c][2] - quartiles[c][0] for c in features])


def variance_importance(scaled: DataFrame, features: list[str]) -> list[float]:
    """Population variance of each scaled input as a share of their sum."""
    row = scaled.agg(*[F.var_pop(c).alias(c) for c in features]).first()
    var = [float(row[c] or 0.0) for c in features]
    total = sum(var)
    return [v / total if total > 0 else 0.0 for v in var]
