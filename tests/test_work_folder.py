"""The work folder of a session that names none."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from cohortkit.session import run_folder, work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(3).write.parquet(run_folder(spark, "try"))
print("SAME", work_dir(spark) == work_dir(spark))

class Context:
    master = "spark://host:7077"
    def getCheckpointDir(self):
        return None

class Session:
    conf, sparkContext = {}, Context()

try:
    work_dir(Session())
except ValueError as error:
    print("CLUSTER", error)
"""


def test_local_sessions_get_a_folder_and_clusters_an_error(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert "SAME True" in out.stdout and "CLUSTER Set spark.checkpoint.dir" in out.stdout, out.stderr[-2000:]
