"""Min-max scaling of latitude and longitude."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Scaler:
    """Maps each coordinate's training range to 0..1. Values are not clipped, and a constant coordinate maps to 0."""

    lat_min: float = 0.0
    lat_max: float = 1.0
    lng_min: float = 0.0
    lng_max: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler | None":
        """Fit a scaler to the ``latitude`` and ``longitude`` bounds, or return None if the DataFrame is empty."""
        bounds = df.agg(*bound_aggregates()).first()
        return None if bounds.lat_min is None else cls(*bounds)

    def columns(self) -> list[Column]:
        """Return column expressions for the scaled latitude and longitude."""
        names = ("latitude", "longitude")
        return [
            (col(name) - low) / span
            for name, low, span in zip(names, self._lows, self._spans)
        ]

    def apply(self, coordinates: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (coordinates - self._lows) / self._spans

    @property
    def _lows(self) -> tuple[float, float]:
        return self.lat_min, self.lng_min

    @property
    def _spans(self) -> tuple[float, float]:
        return self.lat_max - self.lat_min or 1.0, self.lng_max - self.lng_min or 1.0


def bound_aggregates() -> list[Column]:
    """Return the min and max aggregates that define a :class:`Scaler`, in field order."""
    return [
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lng_min"),
        F.max("longitude").alias("lng_max"),
    ]
