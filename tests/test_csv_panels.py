"""Panels read from CSV files."""

import pytest

from stayline.plans.features import prepare_csv_panels
from stayline.sources.csv import read_panel_csv


def test_fields_follow_the_header(spark, tmp_path):
    # made-up records; ids that need quoting, and two with a wrong number of fields
    (tmp_path / "a.csv").write_text(
        'HR,patient_id,extra,line_no,Gender\n80.5,"a,""b""",x,1,1\n,"two\nlines ",,2,\nERR," c ",,3,0\n70,"short",x,4\n70,"long",x,5,1,9\n')
    rows, rejected = read_panel_csv(spark, str(tmp_path))
    assert rows.columns == ["patient_id", "line_no", "HR", "Gender"]
    assert set(map(tuple, rows.collect())) == {('a,"b"', 1, 80.5, 1), ("two\nlines ", 2, None, None), (" c ", 3, None, 0)}
    assert {r.record.split(",")[1] for r in rejected.collect()} == {'"short"', '"long"'}


def test_no_line_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("patient_id,HR\np1,80\n")
    with pytest.raises(ValueError, match="line_no"):
        read_panel_csv(spark, str(tmp_path))


def test_absent_measures_are_left_out(spark, tmp_path):
    for name, header in (("train", "patient_id,line_no,HR,Temp,Age,Gender,ICULOS,SepsisLabel"), ("test", "patient_id,line_no,HR,WBC,Age,Gender,ICULOS,SepsisLabel")):
        (tmp_path / f"{name}.csv").write_text(f"{header}\np1,1,,37,40,1,1,0\np1,2,90,38,40,1,2,0\np2,1,,37,40,1,1,0\n")
    rows = prepare_csv_panels(spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv")
    assert rows.columns == ["folder", "patient_id", "line_no", "HR", "Age", "Gender", "ICULOS", "SepsisLabel", "age_group"]
    assert {(r.folder, r.patient_id, r.line_no, r.HR) for r in rows.collect()} == {
        (f, p, k, 90.0) for f in ("train", "test") for p, k in (("p1", 1), ("p1", 2), ("p2", 1))}
