"""Cases that once went wrong: outside settings, odd baskets, cycles and flags."""

import os
import subprocess
import sys
import textwrap
from tradeledger.operators.hierarchy import reparent_groups


def test_local_session_without_a_checkpoint_folder(data_root, tmp_path):
    """A fresh process whose Spark has no settings file runs a job that stages data."""
    code = f"""
        from tradeledger.operators.hierarchy import group_root_job
        from tradeledger.session import build_session
        spark = build_session("local[2]", shuffle_partitions=2)
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        assert group_root_job(spark, "{data_root}/sf0.001").count() > 0
    """
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", textwrap.dedent(code)], env=env, check=True, timeout=300)


def test_moving_a_group_out_of_a_cycle_repairs_it(spark):
    groups = spark.createDataFrame(
        [(1, "a", None, ""), (2, "b", 3, ""), (3, "c", 2, ""), (4, "d", 1, "")],
        "id long, name string, parent_group_id long, description string",
    )
    moved = {r.id: r.parent_group_id for r in reparent_groups(groups, 4, [2, 1]).collect()}
    assert moved == {1: None, 2: 4, 3: 2, 4: 1}
