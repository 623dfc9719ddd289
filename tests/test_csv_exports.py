"""Reading a folder of made-up CSV exports."""

import pytest

from gridcast.plans.exports import clean_csv_folder
from gridcast.sources.csv_exports import export_files, read_exports

HEADER = '"meter",x_timestamp,t_kwh,z_avg_voltage_volt,z_avg_current_amp,y_freq_hz\n'


@pytest.fixture
def folder(tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "a.csv").write_text(
        HEADER + '" m, ""1""\nx ",2020-01-01 00:00:00,0.123456789012345,230,1,50\n"",2020-01-01 00:03:00,1,230,1,50\n'
        + ",2020-01-01 00:03:00,,230,1,50\n", encoding="utf-8")
    (exports / "b.csv").write_text(
        'note,"y_freq_hz",x_timestamp,note,meter,t_kwh,z_avg_current_amp,z_avg_voltage_volt\n'
        "n,49.9,2020-06-01 00:00:00,n,M,2.5,3,231\nn,49.9,2020-06-01 00:00:00,other,M,2.5,3,231\n")
    (exports / "weather.csv").write_text("Timestamp,Temperature\n2020-01-01T00:00,5\n")
    (exports / "empty.csv").write_text("")
    (exports / "notes.txt").write_text("not an export")
    return str(exports)


def test_values_come_back_unchanged(spark, folder):
    files = export_files(spark, folder)
    assert [f.path.rsplit("/", 1)[1] for f in files] == ["a.csv", "b.csv", "weather.csv"]
    assert {tuple(r) for r in read_exports(files, spark).collect()} == {
        (' m, "1"\nx ', "2020-01-01 00:00:00", 0.123456789012345, 230.0, 1.0, 50.0), ("", "2020-01-01 00:03:00", 1.0, 230.0, 1.0, 50.0),
        (None, "2020-01-01 00:03:00", None, 230.0, 1.0, 50.0), ("M", "2020-06-01 00:00:00", 2.5, 231.0, 3.0, 49.9)}


def test_clean_table_and_reports(spark, folder, tmp_path):
    clean = clean_csv_folder(spark, folder, str(tmp_path / "out"))
    assert sorted((r.meter, r.Month, r.Season) for r in clean.where("meter is not null").collect())[-1][1:] == (6, 0)
    assert spark.read.parquet(str(tmp_path / "out/report")).first()[:] == (3, 2, 5)
    written = spark.read.csv(str(tmp_path / "out/clean"), header=True)
    assert written.columns == clean.columns and written.count() == clean.count()


def test_empty_folder(spark, tmp_path):
    assert clean_csv_folder(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
