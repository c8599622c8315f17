"""Run folders and staged tables under the session's checkpoint folder."""

from __future__ import annotations

import os

from airfall.session import checkpoint_root, new_run_dir, remove_own, stage


def local(uri: str) -> str:
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def test_run_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and not os.path.exists(local(a))


def test_stage_and_remove(spark, scratch):
    df = spark.range(5)
    staged = stage(df, "t", root=scratch)
    assert sorted(r.id for r in staged.collect()) == [0, 1, 2, 3, 4]
    folders = [f for f in os.listdir(scratch) if f.startswith("t-")]
    assert len(folders) == 1
    remove_own(spark, f"{scratch}/{folders[0]}")
    assert not os.listdir(scratch)
