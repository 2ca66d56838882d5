from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def read_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def given_rows(realistic_dir):
    """Return a function that reads selected columns of a table in ``realistic_dir`` as tuples."""
    return partial(read_rows, realistic_dir)


@pytest.fixture(scope="session")
def odd_dir(realistic_dir, tmp_path_factory):
    """Copy the realistic documents and pages tables, setting some texts to null or empty."""
    folder = tmp_path_factory.mktemp("odd")
    for name, column in (("documents", "text"), ("pages", "html")):
        rows = pq.read_table(f"{realistic_dir}/{name}.parquet").to_pylist()
        for index, row in enumerate(rows[::23]):
            row[column] = None if index % 2 else ""
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_rows(odd_dir):
    """Return a function that reads selected columns of a table in ``odd_dir`` as tuples."""
    return partial(read_rows, odd_dir)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
