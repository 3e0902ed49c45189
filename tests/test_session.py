import os

import pytest
from stayline.session import stored, temporary_tables, workspace


def stages(spark):
    folder = f"{workspace(spark)}/stages"
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


def test_a_failed_run_leaves_nothing(spark):
    before = stages(spark)
    with pytest.raises(ValueError, match="stop"), temporary_tables(spark):
        stored(spark.range(5), "lost")
        raise ValueError("stop")
    assert stages(spark) == before
