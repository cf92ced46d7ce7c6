"""Jobs of the sales, churn and customer modules against their SQL statements, run by DuckDB."""

import pytest

from marquee.plans import links
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_audit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    audit = links.warehouse_link_audit(spark, data_dir)
    assert_same(audit.where("link <> 'webhook_order'"), data_dir, links.TABLE_LINKS_SQL)
    webhook = audit.where("link = 'webhook_order'").first()
    assert webhook.total_rows == webhook.null_rows + webhook.matched_rows + webhook.orphan_rows > 0


def test_links_of_empty_tables_and_odd_keys(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (2, "b"), (3, "c")], "x int, y string")
    target = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "a")], "p int, q string")
    assert tuple(links.link_counts("k", source, target).first()) == ("k", 6, 1, 2, 3, 2)
    assert tuple(links.link_counts("k", source.limit(0), target).first()) == ("k", 0, 0, 0, 0, 0)
