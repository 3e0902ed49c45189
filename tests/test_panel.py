import pytest
from compare import assert_same, data_dir, duck

from stayline.plans import panel as J

CASES = [
    (J.build_merged_panel_job, J.MERGED_PANEL_SQL),
    (J.label_changes_job, J.LABEL_CHANGES_SQL),
    (J.truncate_at_onset_job, J.TRUNCATE_AT_ONSET_SQL),
    (J.onset_hours_job, J.ONSET_HOURS_SQL),
    (J.forward_backward_fill_job, J.FORWARD_BACKWARD_FILL_SQL),
    (J.age_group_buckets_job, J.AGE_GROUP_BUCKETS_SQL),
    (J.natural_id_order_job, J.NATURAL_ID_ORDER_SQL),
    (J.entity_id_from_file_name_job, J.ENTITY_ID_FROM_FILE_NAME_SQL),
    (J.latest_line_versions_job, J.LATEST_LINE_VERSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql))
