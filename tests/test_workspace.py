"""Work folders when the session names no checkpoint folder."""

import os
import subprocess
import sys
import textwrap

from gridcast.sources.sinks import read_table
from gridcast.sources.workspace import lasting_folder


def test_checkpoint_folder_falls_back_to_the_warehouse(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    warehouse = tmp_path / "warehouse"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", {str(warehouse)!r}).getOrCreate())
        from gridcast.operators.sizing import materialize
        from gridcast.sources.workspace import checkpoint_root
        assert not spark.conf.get("spark.checkpoint.dir", None)
        assert materialize(spark.range(5)).count() == 5
        print("ROOT", checkpoint_root(spark))
        spark.stop()
    """)
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    root = [line for line in out.stdout.splitlines() if line.startswith("ROOT")][0].split(" ", 1)[1]
    assert str(warehouse) in root


def test_lasting_folders_follow_the_tables_alone(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a.parquet"))
    first = lasting_folder(spark, "job", str(tmp_path))
    assert first == lasting_folder(spark, "job", f"{tmp_path}/", ["a"]) and spark.sparkContext.applicationId not in first
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "a.parquet"))
    assert lasting_folder(spark, "job", str(tmp_path)) != first


def test_unfinished_tables_are_not_read(spark, tmp_path):
    path = tmp_path / "t"
    spark.range(3).write.parquet(str(path))
    assert read_table(spark, str(path)).count() == 3
    (path / "_SUCCESS").unlink()
    assert read_table(spark, str(path)) is None and read_table(spark, str(tmp_path / "none")) is None
