from tickertide.session import new_work_dir, prepare, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    got = shared_dir(spark)
    if configured:
        assert got == configured.rstrip("/")
    else:
        assert got == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_work_dirs_are_new_each_time(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_prepare_sets_utc(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
