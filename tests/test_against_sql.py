"""Check each built-in query against its reference SQL, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldsky.cli import QUERIES
from tests.support import assert_matches_sql


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITH_SIZED_JOINS = [
    "observation_gaps",
    "regional_drought_share",
    "extremes_by_era",
    "gdd_since_planting",
    "check_unique",
    "silver_upsert_feed",
    "daily_summary_incremental",
]


@pytest.fixture(scope="module")
def folders(data_root, hostile_tables):
    return {"archive": str(data_root / "sf0.01"), "hostile": hostile_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since no single query saturates the cores at this scale."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["archive", "hostile"])
def test_query_matches_reference_sql(results, folders, tables, name):
    assert_matches_sql(
        results[name, tables].result(), get_reference_sql(name), folders[tables]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SIZED_JOINS)
def test_query_matches_reference_sql_with_broadcast_joins_disabled(
    spark, data_root, no_broadcasts, name
):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
