"""Compare approximate and iterative queries with exact or brute-force results."""

from collections import Counter

import numpy as np
import pytest

from roadband.plans import geography, sql
from tests import brute_force
from tests.compare import assert_rows_equal, query, rows

pytestmark = pytest.mark.parametrize("dataset", ["odd_dir", "typical_dir"])


@pytest.fixture
def data_dir(request, dataset):
    return request.getfixturevalue(dataset)


def query_locations(data_dir: str) -> list[tuple]:
    locations_sql = (
        "-- uses: history\nSELECT start_lat, start_lng FROM history WHERE located"
    )
    return rows(query(data_dir, sql.render_sql(locations_sql)))


def test_location_clusters_match_reference_k_means(spark, data_dir):
    expected = brute_force.k_means(
        np.array(query_locations(data_dir)), count=16, iterations=10
    )
    assert_rows_equal(geography.location_clusters(spark, data_dir), expected)


def test_approx_black_spots_match_exact_frequent_locations(spark, data_dir):
    locations = query_locations(data_dir)
    expected = [
        (*location, n, len(locations))
        for location, n in Counter(locations).items()
        if n * 1000 >= len(locations)
    ]
    assert_rows_equal(geography.approx_black_spots(spark, data_dir), expected)
