import pandas as pd
import pytest
from compare import assert_same, data_dir, duck

from stayline.plans import explore as J

CASES = [
    (J.describe_columns_job, J.DESCRIBE_COLUMNS_SQL),
    (J.correlation_matrix_job, J.CORRELATION_MATRIX_SQL),
    (J.positive_count_job, J.POSITIVE_COUNT_SQL),
    (J.null_counts_job, J.NULL_COUNTS_SQL),
    (J.entity_coverage_job, J.ENTITY_COVERAGE_SQL),
    (J.select_by_coverage_job, J.SELECT_BY_COVERAGE_SQL),
    (J.entities_by_group_job, J.ENTITIES_BY_GROUP_SQL),
    (J.range_by_population_job, J.RANGE_BY_POPULATION_SQL),
    (J.entity_max_profile_job, J.ENTITY_MAX_PROFILE_SQL),
    (J.entity_observation_counts_job, J.ENTITY_OBSERVATION_COUNTS_SQL),
    (J.histogram_counts_job, J.HISTOGRAM_COUNTS_SQL),
    (J.histogram_density_job, J.HISTOGRAM_DENSITY_SQL),
    (J.kernel_density_job, J.KERNEL_DENSITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_explore_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql), digits=5)


def test_binned_density_close_to_exact(spark, small):
    exact = J.kernel_density_job(spark, small).toPandas()
    binned = J.binned_kernel_density_job(spark, small).toPandas()
    m = binned.merge(exact, on=["variable", "population", "group", "point"], suffixes=("_b", "_e"))
    assert len(m) == len(binned) > 0
    peak = m.groupby(["variable", "group"]).density_e.transform("max")
    assert ((m.density_b - m.density_e).abs() <= 0.01 * peak + 1e-12).all()


def test_approx_quartiles_within_rank_error(spark, small):
    got = J.approx_quartiles_job(spark, small).toPandas().set_index("column_name")
    panel = J.train_panel(spark, small).toPandas()
    for c in got.index:
        v = panel[c].dropna().astype(float).sort_values().to_numpy()
        n = len(v)
        assert got.loc[c, "n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            x = got.loc[c, col]
            assert (v < x).sum() <= (q + 0.01) * n and (v <= x).sum() >= (q - 0.01) * n


def test_approx_coverage_within_five_percent(spark, small):
    exact = J.entity_coverage_job(spark, small).toPandas().set_index("column_name")
    approx = J.approx_entity_coverage_job(spark, small).toPandas().set_index("column_name")
    for c in exact.index:
        e, a = exact.loc[c, "n_stays_with_value"], approx.loc[c, "n_stays_with_value_approx"]
        assert abs(a - e) <= 0.05 * e
