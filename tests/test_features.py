import pytest
from compare import assert_same, data_dir, duck

from stayline.plans import features as J

CASES = [
    (J.cohort_means_job, J.COHORT_MEANS_SQL),
    (J.filled_tail_snapshot_job, J.FILLED_TAIL_SNAPSHOT_SQL),
    (J.prepare_train_panel_job, J.PREPARE_TRAIN_PANEL_SQL),
    (J.prepare_holdout_panel_job, J.PREPARE_HOLDOUT_PANEL_SQL),
    (J.last_n_rows_job, J.LAST_N_ROWS_SQL),
    (J.entity_static_max_job, J.ENTITY_STATIC_MAX_SQL),
    (J.entity_mean_snapshot_job, J.ENTITY_MEAN_SNAPSHOT_SQL),
    (J.entity_weighted_snapshot_job, J.ENTITY_WEIGHTED_SNAPSHOT_SQL),
    (J.zscore_fit_job, J.ZSCORE_FIT_SQL),
    (J.zscore_apply_job, J.ZSCORE_APPLY_SQL),
    (J.feature_matrix_job, J.FEATURE_MATRIX_SQL),
    (J.class_weights_job, J.CLASS_WEIGHTS_SQL),
    (J.stay_band_counts_job, J.STAY_BAND_COUNTS_SQL),
    (J.cohort_sizes_job, J.COHORT_SIZES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_folds_are_balanced_and_stable(spark, small):
    a = J.stratified_folds_job(spark, small).toPandas()
    b = J.stratified_folds_job(spark, small).toPandas()
    assert a.patient_id.is_unique
    sizes = a.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    m = a.merge(b, on="patient_id")
    assert (m.fold_x == m.fold_y).all()


def test_prepared_panel_starts_from_rows_filled_once(spark, small):
    J.fit_preparation(spark, small)
    plan = J.prepared_panel(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "filled_panel" in " ".join(J.prepared_panel(spark, small).inputFiles())
    assert "Window" not in plan
