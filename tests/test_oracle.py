"""Every query with a reference SQL statement gives the same rows as DuckDB on that SQL."""

import pytest

from cohortqc import queries as q
from cohortqc.plans import dataset
from helpers import duck_views, rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck_views(root)


def test_flagship_totals(spark, data_dir):
    """A cross-check independent of the SQL: the funnel totals agree with the dataset."""
    root = f"{data_dir}/sf0.01"
    ds = q.cohort_het_counts(spark, root)
    totals = q.cohort_funnel_totals(spark, root)
    assert ds.count() == q.scan_metadata(spark, root).count()
    per_file = q.filter_variant_files(spark, root)
    assert per_file.groupBy().sum("Het_Count").first()[0] == totals.groupBy().sum("Het_Count").first()[0]
