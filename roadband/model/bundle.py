"""Model releases: the network weights and their scaler, serialized as a single Parquet row.

Weights use the Keras export layout: row-major, with LSTM gates ordered input, forget, candidate, output. The forget
gate and recurrent weights have no effect for a single time step, but are stored so that a release can be loaded back
into a Keras network.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime
from math import prod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, unix_micros

from roadband.functions.bands import SEVERITIES
from roadband.model.network import Layers
from roadband.model.scaler import Scaler
from roadband.sources.folders import Location, PartitionedFolder
from roadband.workspace import create_small_dataframe

# Two recurrent layers and one dense layer. Smaller networks omit recurrent layers.
DEFAULT_HIDDEN_WIDTHS = (64, 32, 16)
NUM_FEATURES = 2

WEIGHT_COLUMNS = (
    "lstm1_kernel",
    "lstm1_recurrent",
    "lstm1_bias",
    "lstm2_kernel",
    "lstm2_recurrent",
    "lstm2_bias",
    "dense_kernel",
    "dense_bias",
    "output_kernel",
    "output_bias",
)
SCALER_COLUMNS = tuple(field.name for field in fields(Scaler))
SCALER_SCHEMA = ", ".join(f"{name} double" for name in SCALER_COLUMNS)
WEIGHT_SCHEMA = ", ".join(f"{name} array<float>" for name in WEIGHT_COLUMNS)
BUNDLE_SCHEMA = f"model_version bigint, released_at timestamp, hidden_widths array<int>, {SCALER_SCHEMA}, {WEIGHT_SCHEMA}"

# Weight initialization scales. Each gated layer attenuates its input, and the features only span 0..1.
FIRST_LAYER_SPREAD = 4.0
HIDDEN_GAIN = 3.0
OUTPUT_GAIN = 0.5


class ModelError(ValueError):
    """Raised when a saved model is missing or invalid."""


@dataclass(frozen=True, eq=False)
class SeverityModel:
    scaler: Scaler
    widths: tuple[int, ...]
    weights: dict[str, np.ndarray]
    version: int = 0
    released_at: datetime | None = None

    @classmethod
    def untrained(
        cls, scaler: Scaler, widths: tuple[int, ...], seed: int
    ) -> "SeverityModel":
        """Initialize random weights, with each first-layer unit's decision boundary inside the scaled feature range."""
        rng = np.random.default_rng(seed)
        model = cls(
            scaler,
            widths,
            {
                name: np.zeros(shape, np.float32)
                for name, shape in _weight_shapes(widths).items()
            },
        )
        first_shape, *other_shapes = (kernel.shape for kernel, _ in model.layers)
        kernel = rng.normal(0, FIRST_LAYER_SPREAD, first_shape)
        layers = [(kernel, -(kernel * rng.random(first_shape)).sum(axis=0))]
        for shape, gain in zip(
            other_shapes, [HIDDEN_GAIN] * (len(other_shapes) - 1) + [OUTPUT_GAIN]
        ):
            layers.append(
                (rng.normal(0, gain / np.sqrt(shape[0]), shape), np.zeros(shape[1]))
            )
        return model.with_layers(layers)

    @classmethod
    def from_arrays(
        cls, arrays: Sequence[np.ndarray], scaler: Scaler
    ) -> "SeverityModel":
        """Build a model from the output of Keras ``get_weights()``, inferring layer widths from the array shapes."""
        recurrent_kernels = arrays[1:-4:3]
        dense_bias = arrays[-3]
        widths = (*map(len, recurrent_kernels), len(dense_bias))
        shapes = _weight_shapes(widths)
        if [np.shape(array) for array in arrays] != list(shapes.values()):
            raise ModelError(
                f"a network of widths {widths} has arrays of shapes {list(shapes.values())}"
            )
        return cls(
            scaler,
            widths,
            {
                name: np.asarray(array, np.float32)
                for name, array in zip(shapes, arrays)
            },
        )

    @property
    def layers(self) -> Layers:
        """The weights used in the forward pass, as float64."""
        return [
            tuple(
                np.ascontiguousarray(self.weights[name][..., indices], np.float64)
                for name in names
            )
            for names, indices in self._effective()
        ]

    @property
    def weight_count(self) -> int:
        return sum(values.size for values in self.weights.values())

    def with_layers(self, layers: Layers) -> "SeverityModel":
        weights = {name: values.copy() for name, values in self.weights.items()}
        for (names, indices), layer in zip(self._effective(), layers, strict=True):
            for name, values in zip(names, layer):
                weights[name][..., indices] = values
        return replace(self, weights=weights)

    def as_release(self, version: int) -> "SeverityModel":
        return replace(self, version=version, released_at=datetime.now(UTC))

    def scores_like(self, other: "SeverityModel") -> bool:
        """Return whether both models have identical scalers, layer widths and weights."""
        same_config = (self.scaler, self.widths) == (other.scaler, other.widths)
        return same_config and all(
            np.array_equal(values, other.weights[name])
            for name, values in self.weights.items()
        )

    def _effective(self) -> list[tuple[tuple[str, str], np.ndarray | slice]]:
        gated = [
            (f"lstm{n}", np.r_[:width, 2 * width : 4 * width])
            for n, width in enumerate(self.widths[:-1], 1)
        ]
        dense = [("dense", slice(None)), ("output", slice(None))]
        return [
            ((f"{layer}_kernel", f"{layer}_bias"), indices)
            for layer, indices in gated + dense
        ]


def model_to_dataframe(spark: SparkSession, model: SeverityModel) -> DataFrame:
    """Serialize the model to a single-row DataFrame."""
    row = {
        "model_version": model.version,
        "released_at": model.released_at,
        "hidden_widths": list(model.widths),
    }
    row |= asdict(model.scaler) | {
        name: values.ravel() for name, values in model.weights.items()
    }
    return create_small_dataframe(spark, [row], BUNDLE_SCHEMA)


def list_saved_versions(spark: SparkSession, folder: str) -> list[int]:
    return _releases(spark, folder).parts()


def save_release(spark: SparkSession, model: SeverityModel, folder: str) -> str:
    """Write a release to its own subfolder of the model folder and return that path. Releases are never overwritten."""
    releases = _releases(spark, folder)
    if not releases.write_part(
        model.version, model_to_dataframe(spark, model).coalesce(1)
    ):
        raise FileExistsError(f"{folder} already holds release {model.version}")
    return releases.part(model.version).path


def save_next_release(
    spark: SparkSession, model: SeverityModel, folder: str, after: int = 0
) -> str:
    """Save the model under the next version, greater than both ``after`` and every version in the folder."""
    while True:
        # Retry if a concurrent trainer claims the version first.
        with suppress(FileExistsError):
            return save_release(
                spark,
                model.as_release(max([after, *list_saved_versions(spark, folder)]) + 1),
                folder,
            )


def load_current(spark: SparkSession, path: str) -> SeverityModel:
    """Load the highest version from a model folder, a single release folder or a table of releases."""
    return _load_models(
        _read_bundles(spark, path).orderBy(desc("model_version")).limit(1), path
    )[0]


def load_version(spark: SparkSession, path: str, version: int) -> SeverityModel:
    return _load_models(
        _read_bundles(spark, path).where(col("model_version") == version).limit(1), path
    )[0]


def load_releases(
    spark: SparkSession, path: str, versions: Sequence[int] | None = None
) -> list[SeverityModel]:
    """Load all releases, or only ``versions``, oldest first. Each takes about 120 KB in every task that uses it."""
    bundles_df = _read_bundles(spark, path)
    selected_df = (
        bundles_df
        if versions is None
        else bundles_df.where(col("model_version").isin(list(versions)))
    )
    return sorted(_load_models(selected_df, path), key=lambda release: release.version)


def get_service_periods(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Return (start time in microseconds, version) for each period in which a version was active.

    The active version is the highest one released so far. Does not read the weights.
    """
    releases_df = (
        _read_bundles(spark, path)
        .select(unix_micros("released_at"), "model_version")
        .dropna()
    )
    periods = []
    for released_at, version in sorted(map(tuple, releases_df.collect())):
        if not periods or version > periods[-1][1]:
            periods.append((released_at, version))
    return periods


def _releases(spark: SparkSession, folder: str) -> PartitionedFolder:
    return PartitionedFolder(spark, folder, BUNDLE_SCHEMA, "release")


def _read_bundles(spark: SparkSession, path: str) -> DataFrame:
    location = Location(spark, path).require("model")
    return (
        spark.read.schema(BUNDLE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(location.path)
    )


def _load_models(bundles_df: DataFrame, path: str) -> list[SeverityModel]:
    rows = bundles_df.toArrow().to_pylist()
    if not rows:
        raise ModelError(f"no such model release at {path}")
    return [_model_from_row(row) for row in rows]


def _model_from_row(row: dict) -> SeverityModel:
    widths = tuple(row["hidden_widths"] or DEFAULT_HIDDEN_WIDTHS)
    arrays = {}
    for name, shape in (
        _weight_shapes(widths) | dict.fromkeys(SCALER_COLUMNS, ())
    ).items():
        values = np.array(row[name], np.float64)
        if values.size != prod(shape) or not np.isfinite(values).all():
            raise ModelError(
                f"release {row['model_version']}: {name} must hold {prod(shape)} finite numbers"
            )
        arrays[name] = values.reshape(shape)
    scaler = Scaler(*(float(arrays.pop(name)) for name in SCALER_COLUMNS))
    weights = {name: values.astype(np.float32) for name, values in arrays.items()}
    return SeverityModel(
        scaler, widths, weights, row["model_version"], row["released_at"]
    )


def _weight_shapes(widths: tuple[int, ...]) -> dict[str, tuple[int, ...]]:
    if not 1 <= len(widths) <= len(DEFAULT_HIDDEN_WIDTHS):
        raise ModelError(
            f"a network has up to two recurrent layers and one dense layer, not widths {widths}"
        )
    *recurrent_widths, dense_width = widths
    shapes, fan_in = {}, NUM_FEATURES
    for n, width in enumerate(recurrent_widths, 1):
        gates = 4 * width
        shapes |= {
            f"lstm{n}_kernel": (fan_in, gates),
            f"lstm{n}_recurrent": (width, gates),
            f"lstm{n}_bias": (gates,),
        }
        fan_in = width
    return shapes | {
        "dense_kernel": (fan_in, dense_width),
        "dense_bias": (dense_width,),
        "output_kernel": (dense_width, len(SEVERITIES)),
        "output_bias": (len(SEVERITIES),),
    }
