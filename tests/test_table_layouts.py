"""Tables as one file or as a folder of several, text nodes in parts, and publishing after a stop."""

import os

import pytest

from conftest import data_dir
from transit_dw import jobs
from transit_dw.functions import html_cards
from transit_dw.plans.warehouse import WarehouseStore


@pytest.fixture(scope="module")
def folders_of_files(spark, tmp_path_factory):
    """The smallest tables again, each as a folder of three files."""
    out = tmp_path_factory.mktemp("tables")
    for name in os.listdir(data_dir("sf0.001")):
        if name.split(".")[0] in ("ticket", "event_page", "route"):
            spark.read.parquet(os.path.join(data_dir("sf0.001"), name)).repartition(3).write.parquet(str(out / name))
    return str(out)


@pytest.mark.parametrize("job", ["stream_ticket_dedup", "stream_daily_sales", "stream_pages_to_events"])
def test_streams_read_whole_tables_in_either_layout(spark, folders_of_files, job):
    one = getattr(jobs, job)(spark, data_dir("sf0.001")).collect()
    several = getattr(jobs, job)(spark, folders_of_files).collect()
    assert one and sorted(map(str, one)) == sorted(map(str, several))


@pytest.mark.parametrize("html, text", [
    ("<p>Rock < Jazz</p>", "Rock < Jazz"), ("<p>Rock <!-- x --> Jazz</p>", "RockJazz"), ("<p>Rock <b>and</b> Jazz</p>", "RockandJazz")])
def test_a_text_node_is_stripped_as_a_whole(html, text):
    assert html_cards.parse(html).stripped_text() == text


def test_a_stopped_publish_does_not_block_the_next(spark, scratch):
    store = WarehouseStore(spark, scratch)
    os.makedirs(f"{scratch}/manifest/v000000000001-stopped/_temporary")
    assert store.publish({"dim_calendario": ["a"]}) == 1
