"""The shared folder."""

from __future__ import annotations

from tripmart.workspace import fresh_folder, shared_folder


def test_fresh_folders_live_under_the_shared_folder_and_differ(spark):
    root = shared_folder(spark)
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
