from innsight.session import checkpoint_root, run_folder


def test_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
