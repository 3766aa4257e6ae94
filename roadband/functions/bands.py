"""Map class probabilities to a risk score and a risk band."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, coalesce, lit, when

from roadband.functions.numbers import is_in_range

SEVERITIES = (1, 2, 3, 4)

LOW = "LOW"
MEDIUM = "MEDIUM"
HIGH = "HIGH"
ERROR = "ERROR"
BANDS_ASCENDING = (LOW, MEDIUM, HIGH)


@dataclass(frozen=True)
class RiskPolicy:
    """Defines which severities contribute to the risk score, and the threshold of each band.

    By default the risk score is the probability of severity 1, which matches existing tables.
    Use ``severities=(3, 4)`` for the probability of a severe accident.
    """

    severities: tuple[int, ...] = (1,)
    medium_from: float = 0.3
    high_from: float = 0.7
    unscorable_band: str = ERROR

    def __post_init__(self) -> None:
        if not self.severities or not set(self.severities) <= set(SEVERITIES):
            raise ValueError(
                f"severities must be some of {SEVERITIES}, not {self.severities}"
            )
        if not self.medium_from <= self.high_from:
            raise ValueError("the MEDIUM band cannot begin above the HIGH band")

    def value(self, probabilities: Column) -> Column:
        """Return the risk score, or 0.0 for a row that could not be scored."""
        return coalesce(self._chance(probabilities), lit(0.0))

    def band(self, probabilities: Column) -> Column:
        return self.band_of(self._chance(probabilities))

    def band_of(self, risk_score: Column) -> Column:
        """Map a risk score to its band. The score must be finite, or null for a row that could not be scored."""
        return (
            when(risk_score < self.medium_from, LOW)
            .when(risk_score < self.high_from, MEDIUM)
            .when(risk_score.isNotNull(), HIGH)
            .otherwise(self.unscorable_band)
        )

    def _chance(self, probabilities: Column) -> Column:
        return reduce(
            operator.add,
            (probabilities[severity - 1] for severity in sorted(set(self.severities))),
        )


def is_valid_severity(column: str = "severity") -> Column:
    """Check whether the value is one of the four severity classes. Never returns null."""
    return is_in_range(column, SEVERITIES[0], SEVERITIES[-1])


def likeliest_severity(probabilities: Column) -> Column:
    """Return the severity with the highest probability, breaking ties by lowest severity."""
    return array_position(probabilities, array_max(probabilities)).cast("int")


def probability_columns(probabilities: Column) -> list[Column]:
    """Expand the probability array into columns ``p1`` to ``p4``."""
    return [
        probabilities[severity - 1].alias(f"p{severity}") for severity in SEVERITIES
    ]
