import corpus_pipeline
from fleetlake.sources.tables import read_table


def test_stages_keep_columns_and_drop_rows(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns
        kept = kept.persist()
        assert 0 < kept.count() <= before, name
        docs, before = kept, kept.count()
    packed = corpus_pipeline.run(spark, small_tables)
    assert packed.select("doc_id").distinct().count() == before
