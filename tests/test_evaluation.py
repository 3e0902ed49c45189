import pytest
from compare import assert_same, data_dir, duck

from stayline.operators import evaluation as E
from stayline.plans import evaluation as J

CASES = [
    (J.binary_metrics_job, J.BINARY_METRICS_SQL),
    (J.confusion_matrix_job, J.CONFUSION_MATRIX_SQL),
    (J.metrics_by_stay_band_job, J.METRICS_BY_STAY_BAND_SQL),
    (J.f1_by_zscore_band_job, J.F1_BY_ZSCORE_BAND_SQL),
    (J.f1_by_group_job, J.F1_BY_GROUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_metrics_hand_cases(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)], "label int, predicted int")
    r = E.binary_metrics(df).collect()[0]
    assert (r.accuracy, r.precision, r.recall) == (0.8, 1.0, 0.5)
    assert abs(r.f1 - 2 / 3) < 1e-9 and abs(r.rmse - 0.4472136) < 1e-6
    r = E.binary_metrics(spark.createDataFrame([(0, 0), (0, 0)], "label int, predicted int")).collect()[0]
    assert (r.accuracy, r.precision, r.recall, r.f1) == (1.0, 0.0, 0.0, 0.0)


def test_stay_bands_are_left_closed(spark):
    df = spark.createDataFrame([(29, 1, 1), (30, 0, 0), (55, 1, 0), (400, 1, 1)], "ICULOS int, label int, predicted int")
    got = {r.band: r.n for r in E.banded_metrics(df, "ICULOS", J.STAY_BANDS).collect()}
    assert got == {"[0,30)": 1, "[30,55)": 1, "[55,400)": 1}
