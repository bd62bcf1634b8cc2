"""Session helpers: scoped runtime options and the code-generation cap."""

from __future__ import annotations

from pathlib import Path

from lexrel.session import (
    HUGE_METHOD_LIMIT_CONF,
    JIT_METHOD_LIMIT,
    codegen_conf,
    compiles_huge_methods,
    materialize,
    scoped_conf,
)


def test_scoped_conf_restores_set_and_unset_options(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.lexrel.testOption")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "3", "spark.lexrel.testOption": "x"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("spark.lexrel.testOption") == "x"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.lexrel.testOption", None) is None


def test_scoped_conf_restores_after_an_error(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        with scoped_conf(spark, {"spark.sql.shuffle.partitions": "5"}):
            raise RuntimeError("stop")
    except RuntimeError:
        pass
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_codegen_cap_only_without_the_jit_flag(spark):
    settings = codegen_conf(spark)
    if compiles_huge_methods(spark):
        assert settings == {}
    else:
        assert settings == {HUGE_METHOD_LIMIT_CONF: JIT_METHOD_LIMIT}
    # A session that already caps fused methods keeps its own value.
    with scoped_conf(spark, {HUGE_METHOD_LIMIT_CONF: "4000"}):
        assert codegen_conf(spark) == {}


def test_export_parse_leaves_session_options_unchanged(spark, sf0001, scratch):
    from lexrel.plans import jobs
    from lexrel.sources import tables

    before = spark.conf.get(HUGE_METHOD_LIMIT_CONF)
    rt, dump = tables.export_lines(spark, sf0001)
    out = jobs.write_checked_export(rt, dump, f"{scratch}/export")
    assert out.filter("kind = 'edge'").count() > 0
    assert spark.conf.get(HUGE_METHOD_LIMIT_CONF) == before


def test_written_steps_leave_no_shuffle_files(spark, scratch):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(folder)) for folder in manager.localDirsString()]

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in folder.rglob("shuffle_*")}

    before = shuffled()
    kept = materialize(spark.range(1000).repartition(5, "id"), f"{scratch}/numbers")
    assert kept.count() == 1000
    assert not {file for file in shuffled() - before if file.stat().st_size > 1000}
