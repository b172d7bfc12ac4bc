"""Jobs that write: files land where asked, in the asked number and shape,
and read back to the query result."""

import glob
import os

from pyspark.sql import functions as F

from shoplake.plans import weblog
from shoplake.sources.tables import load

from .test_streaming import same


def test_compaction_writes_the_requested_number_of_files(spark, sf_dir, tmp_path):
    small = str(tmp_path / "small")
    load(spark, sf_dir, "access_log").repartition(40).write.parquet(small)
    assert len(glob.glob(os.path.join(small, "part-*"))) == 40
    out = str(tmp_path / "compacted")
    back = weblog.access_compact_files(spark, small, n_files=8, out_dir=out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 8
    same(back, load(spark, sf_dir, "access_log"))


def test_routed_folders_hold_each_route(spark, sf_dir, tmp_path):
    out = str(tmp_path / "routes")
    back = weblog.access_route_to_folders(spark, sf_dir, out_dir=out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "folder=*"))) == ["folder=0", "folder=1"]
    assert back.where((F.col("folder") == 0) != F.col("line").contains("POST")).count() == 0
