"""Session helpers: the work folder comes from the session's checkpoint setting; years are UTC."""

from __future__ import annotations

from photoledger.session import ensure_utc, new_run_folder, work_root


def test_work_root_follows_checkpoint_dir(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = work_root(spark)
    assert root.split(":", 1)[-1].startswith(configured)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root)


def test_ensure_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
