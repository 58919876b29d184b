"""Statistics through different formats, and inputs that must stop a run before it publishes."""

import os

import pytest

from reelstats.plans import runs
from reelstats.plans.portable import Place, publish_statistics
from reelstats.sources.read import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("tables,fmt", [("sf001", "json"), ("odd", "json"), ("odd", "parquet"), ("odd", "orc")])
def test_figures_do_not_depend_on_the_format(spark, tables, fmt, request):
    folder = request.getfixturevalue(tables)
    assert_same(runs.portable_statistics_job(spark, folder, fmt), folder, runs.PORTABLE_STATISTICS_JOB_SQL)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
@pytest.mark.parametrize("broken", [["uid", "mid", "timestamp"], ["uid", "mid", "'good' AS score", "timestamp"]])
def test_a_bad_column_fails_before_anything_is_published(spark, odd, scratch_dir, fmt, broken):
    source = Place(fmt, path=scratch_dir + "/{table}")
    read_table(spark, odd, "ratings").selectExpr(*broken).write.format(fmt).save(f"{scratch_dir}/ratings")
    read_table(spark, odd, "movies").selectExpr("*", "1 AS other").write.format(fmt).save(f"{scratch_dir}/movies")
    with pytest.raises(Exception, match="(?i)score|malformed|cast"):
        publish_statistics(spark, source, Place(fmt, path=scratch_dir + "/out/{table}"))
    assert not os.path.exists(f"{scratch_dir}/out")
