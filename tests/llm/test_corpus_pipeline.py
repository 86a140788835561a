"""The five stages chained, on small tables and on ones with nulls and repeated rows."""

import pytest

import corpus_pipeline
from cohortqc.llm.bpe import MergeReplay
from cohortqc.llm.queries import tokenizer_ranks


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents_become_tokens(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, root).collect()
    assert len(docs) / 2 < len(out) <= len(docs) and {r.doc_id for r in out} <= docs.keys()
    codec = MergeReplay(tokenizer_ranks())
    whole = sum(codec.decode(r.token_ids or []).decode() == (docs[r.doc_id] or "") for r in out)
    assert whole > len(out) / 2, "most documents are kept as they are"
