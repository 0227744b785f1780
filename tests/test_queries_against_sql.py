"""Compare each query with its reference SQL, if it has any. The plan tests repeat this with broadcasts disabled."""

from functools import partial

import pytest

from tallydesk.queries import all_queries
from tallydesk.queries.sql import has_sql
from tallydesk.session import run_in_parallel
from tests.compare import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if has_sql(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(
    spark, name, sample_data, awkward_data, empty_data
):
    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(
                QUERIES_WITH_REFERENCE_SQL[name](spark.newSession(), data_dir),
                name,
                data_dir,
            )
        except Exception as error:
            error.add_note(f"data folder: {data_dir}")
            raise

    run_in_parallel(
        spark,
        [
            partial(check_dataset, data_dir)
            for data_dir in (sample_data, awkward_data, empty_data)
        ],
    )
