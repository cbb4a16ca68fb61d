"""Intermediate tables are deleted once a job's result is stored."""

import os

import pytest

from emporium.session import new_run_dir, passing_tables, stored, stored_at


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_only_folders_named_inside_the_block_go(spark):
    kept, result = stored(spark.range(3), "passing-test"), new_run_dir(spark, "passing-test")
    with passing_tables(spark):
        new_run_dir(spark, "never-written")
        between = stored(spark.range(5), "passing-test")
        with passing_tables(spark):
            inner = stored(between, "passing-test")
            got = stored_at(inner.filter("id > 1"), result)
        assert not os.path.exists(os.path.dirname(local(inner.inputFiles()[0]))) and between.count() == 5
    assert not os.path.exists(os.path.dirname(local(between.inputFiles()[0])))
    assert kept.count() == 3 and got.count() == 3


def test_tables_go_after_a_failure_too(spark):
    with pytest.raises(ValueError), passing_tables(spark):
        table = stored(spark.range(2), "passing-test")
        raise ValueError
    assert not os.path.exists(os.path.dirname(local(table.inputFiles()[0])))
    assert stored(spark.range(2), "passing-test").count() == 2
