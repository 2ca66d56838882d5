"""Run every query on realistic, edge-case and empty tables, comparing with its reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.awkward import write_empty_tables
from tests.compare import assert_same_rows, run_reference_query
from tests.statements import has_statement
from tracegap.jobs.report import UnknownDriverError
from tracegap.queries.catalog import get_all_queries

QUERIES = get_all_queries()
SCENARIOS = ["realistic", "awkward", "awkward and cramped", "empty"]

# Ties may round up or down, so rounded outputs may differ by one unit in the last decimal place.
ROUNDING_TOLERANCES = {
    "ganho_perda_s": 1e-4,
    "acumulado_s": 1e-4,
    "vel_minima_kph": 0.1,
    "gap_label": 1e-3,
    "change_label": 1e-3,
}


@pytest.fixture(scope="module")
def scenarios(spark, cramped_spark, realistic_dir, awkward_dir, tmp_path_factory):
    """Map each scenario to its Spark session and data directory."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(empty_dir)
    return {
        "realistic": (spark, realistic_dir),
        "awkward": (spark, awkward_dir),
        "awkward and cramped": (cramped_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, scenarios):
    """Yield futures for the selected queries, run concurrently because small jobs mostly wait."""

    def run_query(name, scenario):
        session, data_dir = scenarios[scenario]
        return QUERIES[name](session, str(data_dir)).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["scenario"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def parse_numeric_labels(table: pa.Table) -> pa.Table:
    for name in {"gap_label", "change_label"} & set(table.column_names):
        numbers = pc.utf8_rtrim(table[name], " s").cast("double")
        table = table.set_column(table.column_names.index(name), name, numbers)
    return table


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query(name, scenario, scenarios, results):
    if (name, scenario) == ("driver_gap_report", "empty"):
        assert isinstance(results[name, scenario].exception(), UnknownDriverError)
        return
    result = results[name, scenario].result()
    if has_statement(name):
        expected = run_reference_query(scenarios[scenario][1], name)
        assert_same_rows(
            parse_numeric_labels(result),
            parse_numeric_labels(expected),
            ROUNDING_TOLERANCES,
        )
    elif scenario == "realistic":
        assert result.num_rows > 0
