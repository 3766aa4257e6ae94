import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table that the test writes, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
        plans.append(stdout.getvalue())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    return plans
