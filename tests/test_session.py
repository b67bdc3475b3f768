
from tickbook.session import new_work_dir, work_root


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    spark.range(3).write.parquet(a)
    assert spark.read.parquet(a).count() == 3


def test_jobs_run_in_utc(spark):
    from tests.conftest import data_dir
    from tickbook.sources import read_accounts
    read_accounts(spark, data_dir("sf0.001"))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
