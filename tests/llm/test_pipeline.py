import os

import corpus_pipeline
from rivulet.llm.rows import read_table, store


def test_each_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), f"test_{name}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == counts[4] and all(len(r.ids) == 4 * r.n_tokens for r in tokens)
