"""Shuffle-free scoring: the model is serialized with the tasks, and only the two coordinates are sent to Python."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit

from roadband.functions.bands import SEVERITIES, RiskPolicy, likeliest_severity
from roadband.model import network
from roadband.model.bundle import SeverityModel
from roadband.model.scaler import Scaler


def probabilities(model: SeverityModel, raw_degrees: bool = False) -> Column:
    """Return an array column of the four severity probabilities for each row's ``latitude`` and ``longitude``.

    The result is null if a coordinate or probability is not finite; such rows never fail the job. With ``raw_degrees``,
    the model's scaler is skipped.
    """
    return probabilities_by_model({0: model}, lit(0), raw_degrees)


def probabilities_by_model(
    models: Mapping[int, SeverityModel], model_key: Column, raw_degrees: bool = False
) -> Column:
    """Like :func:`probabilities`, but score each row with the model selected by ``model_key``; null if none matches."""
    networks = {
        key: (Scaler() if raw_degrees else model.scaler, model.layers)
        for key, model in models.items()
    }

    @arrow_udf("array<double>")
    def severity_probabilities(
        latitude: pa.Array, longitude: pa.Array, model_keys: pa.Array
    ) -> pa.Array:
        coordinates = np.column_stack(
            [values.to_numpy(zero_copy_only=False) for values in (latitude, longitude)]
        )
        is_scorable = np.isfinite(coordinates).all(
            axis=1
        ) & model_keys.is_valid().to_numpy(zero_copy_only=False)
        keys = model_keys.fill_null(0).to_numpy()
        result = np.full((len(coordinates), len(SEVERITIES)), np.nan)
        for key, (scaler, layers) in networks.items():
            indices = np.flatnonzero(is_scorable & (keys == key))
            result[indices] = _score_distinct_coordinates(
                coordinates[indices], scaler, layers
            )
        return _to_list_array(result)

    coordinate_columns = (
        col(name).cast("double") for name in ("latitude", "longitude")
    )
    return severity_probabilities(*coordinate_columns, model_key.cast("bigint"))


def predict(
    df: DataFrame, scores: Column, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add ``scores`` as ``probabilities`` and derive ``risk_value``, ``predicted_risk`` and ``predicted_severity``."""
    probabilities_column = col("probabilities")
    return df.withColumn("probabilities", scores).withColumns(
        {
            "risk_value": policy.value(probabilities_column),
            "predicted_risk": policy.band(probabilities_column),
            "predicted_severity": likeliest_severity(probabilities_column),
        }
    )


def score_with_each_model(
    df: DataFrame, models: Mapping[int, SeverityModel], key_column: str
) -> DataFrame:
    """Return one scored row per input row and model, with the model key in ``key_column``. One pass, no shuffle."""
    keys = lit(list(models)).cast("array<bigint>")
    return predict(
        df.withColumn(key_column, explode(keys)),
        probabilities_by_model(models, col(key_column)),
    )


def _score_distinct_coordinates(
    coordinates: np.ndarray, scaler: Scaler, layers: network.Layers
) -> np.ndarray:
    """Score each distinct coordinate pair once per batch, since resent records and accident hotspots repeat them."""
    distinct, inverse = np.unique(
        coordinates.view(np.complex128).ravel(), return_inverse=True
    )
    return network.probabilities(
        layers, scaler.apply(distinct.view(np.float64).reshape(-1, 2))
    )[inverse]


def _to_list_array(scores: np.ndarray) -> pa.Array:
    is_finite = np.isfinite(scores).all(axis=1)
    offsets = np.concatenate([[0], np.cumsum(is_finite) * scores.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, scores[is_finite].ravel(), mask=pa.array(~is_finite)
    )
