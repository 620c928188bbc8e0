"""Line numbers of uploaded text files, also where files are read in many parts. All lines are made up."""

from __future__ import annotations

import re

import pytest

from meterlens.plans import queries
from meterlens.sources.feed import read_upload_folder

LINE = "1/3/2022;07:{:02d}:00;1;0;230;4;{};1;2"


@pytest.fixture
def small_parts(spark):
    """Files are cut into parts of a few lines."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "250")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"in/home{i}").mkdir(parents=True)
        (tmp_path / f"in/home{i}/a.txt").write_text("x\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "many folders")
    try:
        assert read_upload_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 60
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 4 * context.defaultParallelism
