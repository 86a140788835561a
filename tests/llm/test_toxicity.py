import random
import zlib

from cohortqc.llm.toxicity import drop_toxic, score_documents


def test_held_out_texts(spark, make_docs, prose, odd):
    """Rude words, some only in inflected forms, are learned from labelled texts and found in others."""
    r = random.Random(4)
    rude = ["wretchlump", "blorgface", "snivelworm", *(f"gruntoaf{s}" for s in ("ka", "to", "mi", "ren", "sol", "va"))]
    rows, labels = list(odd), {}
    for i in range(900):
        words = prose(i, r.randint(20, 150)).split()
        labels[i] = int(i % 5 == 0)
        for _ in range(2 + len(words) // 50 if labels[i] else 0):
            words.insert(r.randrange(len(words)), r.choice(rude))
        rows.append((i, " ".join(words)))
    known = spark.createDataFrame([(i, t) for i, t in labels.items() if i % 10 < 8] + [(None, 1), (3, None), (7777, 1)], "doc_id long, toxic int")
    docs = make_docs(rows)
    got = score_documents(docs, known).collect()
    assert len(got) == len(rows)
    for x in got:
        assert 0 <= x.score <= 1 and x.predicted == (x.score >= 0.7)
        assert x.held_out == (x.doc_id is not None and zlib.crc32(str(x.doc_id).encode()) % 3 == 1)
    test = [(labels[x.doc_id], x.predicted) for x in got if x.held_out and x.doc_id in labels]
    assert sum(a == b for a, b in test) / len(test) > 0.95
    assert {x.predicted for x in got if x.doc_id in (900, 901, 902)} == {0}
    kept = drop_toxic(docs, known)
    assert kept.columns == docs.columns and kept.count() == sum(x.predicted == 0 for x in got)


def test_without_labels_or_rows(spark, make_docs, prose):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [x.predicted for x in score_documents(make_docs([(1, prose(1, 9))]), none).collect()] == [0]
    assert score_documents(make_docs([]), none).collect() == []
