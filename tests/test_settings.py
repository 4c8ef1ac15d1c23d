"""Cluster settings scale with the input size."""

from tripmart.settings import TARGET_PARTITION_BYTES, cluster_settings, shuffle_partitions


def test_partitions_follow_input_size():
    assert shuffle_partitions(1) == 200
    assert shuffle_partitions(1000 * TARGET_PARTITION_BYTES + 1) == 1001
    assert shuffle_partitions(100 * 1024**4) == 409_600


def test_settings_are_text_and_enable_adaptive_execution():
    conf = cluster_settings(100 * 1024**4)
    assert all(isinstance(v, str) for v in conf.values())
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "409600"


def test_command_line_lists_every_job(capsys):
    from tripmart.__main__ import main
    from tripmart.tasks.registry import JOBS

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS)
