import os

import corpus_pipeline
from conftest import data

from autoledger.llm.common import DOCUMENT_COLUMNS


def test_stages_on_odd_rows(spark):
    base, docs = data("odd"), corpus_pipeline.documents(spark, data("odd"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, base), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("not restored").count() == 0 and os.environ["TOKENIZER_DIR"]
