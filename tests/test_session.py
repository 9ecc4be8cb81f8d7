"""Session helpers: partition sizing and work folders under the shared checkpoint folder."""

from __future__ import annotations

from cartwheel.session import checkpoint_root, shuffle_partitions_for, work_dir


def test_shuffle_partitions_follow_shuffled_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(256 * 1024 ** 2 * 100) == 100
    assert shuffle_partitions_for(100 * 1024 ** 4) == 50_000


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "report"), work_dir(spark, "report")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
