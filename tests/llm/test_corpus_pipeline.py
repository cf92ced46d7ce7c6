"""The stages one after another over the small tables, and over tables with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/{folder}")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert counts[4] == counts[5]
