"""Tables stored as folders of part files, and writers that refuse to half-write."""

import pytest

from linkrank.sources.ranking_file import write_ranks
from linkrank.streaming import catalog
from linkrank.streaming.jobs import latest_published


@pytest.mark.parametrize("job", ["stream_count_pages", "stream_link_graph"])
def test_streams_read_a_file_and_a_folder_alike(spark, data_dir, out_dir, job):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/dump_lines.parquet")
    lines.repartition(3).write.parquet(f"{out_dir}/dump_lines.parquet")
    run = getattr(catalog, job)
    whole, parts = (sorted(map(str, run(spark, d).collect())) for d in (f"{data_dir}/sf0.001", out_dir))
    assert whole and whole == parts


def test_nothing_published_yet(spark, out_dir):
    assert latest_published(spark, out_dir) is None


def test_rankings_are_never_appended_to(spark, out_dir):
    with pytest.raises(ValueError):
        write_ranks(spark.createDataFrame([("A", 1.0)], "title string, rank double"), f"{out_dir}/r", mode="append")
