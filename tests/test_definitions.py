"""Check that each query with reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import pytest

from searoom.plans.catalogue import all_queries, has_reference_sql
from searoom.plans.stages import PipelineStages
from searoom.sources.scratch import materialize
from tests.background import started_for
from tests.comparison import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = [name for name in all_queries() if has_reference_sql(name)]


@pytest.fixture(scope="module")
def shared_stages():
    """Materialize the upstream stages shared by many queries once per data directory."""

    def make_cached_stage(build_stage):
        return property(cache(lambda stages: materialize(build_stage(stages))))

    with pytest.MonkeyPatch.context() as patch:
        for stage in ("clean", "candidates", "episodes"):
            patch.setattr(
                PipelineStages,
                stage,
                make_cached_stage(getattr(PipelineStages, stage).func),
            )
        yield


@pytest.fixture(scope="module")
def results(spark, request, shared_stages, sample_dir, awkward_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_query_and_reference(name, folder):
        data_dir = data_dirs[folder]
        return all_queries()[name](spark, data_dir).toArrow(), run_reference_query(
            name, data_dir
        )

    with started_for(
        test_query_matches_its_definition, request, run_query_and_reference
    ) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(results, request, name, folder):
    actual, expected = results[request.node.name].result()
    assert expected.num_rows > 0, "the comparison would prove nothing"
    assert_same_rows(actual, expected)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs
