"""The 25 topic tables of one load equal the topic jobs, however the archive is cut."""

import pytest

from geoprofile.plans import topics, zips
from geoprofile.sources.tables import read_table
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def pages(spark, odd):
    return read_table(spark, odd, "zip_pages").where("page_id % 5 = 0")


def test_one_parse_fills_all_tables(spark, pages, tmp_path):
    plan = zips.page_topics(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    whole = topics.load_zip_topics(pages, str(tmp_path / "whole"))
    assert set(whole) == set(zips.TOPICS) and len(whole) == 25
    topics.load_zip_topics(pages.where("page_id % 2 = 0"), str(tmp_path / "parts"))
    parts = topics.load_zip_topics(pages.where("page_id % 3 != 1"), str(tmp_path / "parts"))
    parts = topics.load_zip_topics(pages.where("page_id % 2 = 1"), str(tmp_path / "parts"))
    for name in zips.TOPICS:
        want = getattr(zips, f"zip_{name}")(pages)
        assert whole[name].columns == want.columns
        assert spark_rows(whole[name]) == spark_rows(want) == spark_rows(parts[name]), name
    values = topics.topic_values(whole)
    assert values.columns == ["topic", "page_id", "zip_code", "item", "field", "number", "text"]
    rows = spark_rows(values)
    assert len({(r[0], r[1], r[3], r[4]) for r in rows}) == len(rows)
    taxes = whole["income_taxes"].where("zip_sign is not null").select("page_id", "measure", "zip_sign")
    signs = values.where("topic = 'income_taxes' and field = 'zip_sign'").select("page_id", "item", "text")
    assert spark_rows(taxes) == spark_rows(signs)
