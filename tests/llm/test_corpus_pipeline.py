import pytest

import corpus_pipeline
from zoneflow.sinks.interim import saved
from zoneflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_only_drop_rows_until_the_last_packs_them(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = read_table(spark, root, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = saved(stage(spark, docs, root), "stage")
        assert left.columns == columns, name
        assert 0 < left.count() <= docs.count(), name
        assert left.exceptAll(docs).count() == 0, name
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.filter("piece = 0").count() == docs.count()


def test_no_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).collect() == []
