import random

from cohortqc.llm.decontamination import aligned_edits, benchmark_leaks, drop_contaminated, words_only


def test_exact_and_edited_passages(spark, make_docs, prose, odd):
    items = {i: prose(i, 20 + 3 * i) for i in range(12)}
    bench = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "tiny"), (None, "no id here at all")], "item_id long, text string")
    r = random.Random(2)
    rows, want = list(odd), set()
    for i, text in items.items():
        rows.append((i, f"{prose(200 + i, 300)} {text} {prose(300 + i, 10)}"))
        edited = list(text.upper().replace(" ", "\n"))
        for at in r.sample(range(len(edited)), len(edited) * 3 // 100):
            edited[at] = "z"
        rows.append((100 + i, f"{prose(400 + i, 5)} {''.join(edited)}"))
        want |= {(i, i), (100 + i, i)}
        rows.append((200 + i, prose(500 + i, 200)))
        rows.append((300 + i, text[:len(text) // 2]))  # half a passage is none
    docs = make_docs(rows)
    assert {(x.doc_id, x.item_id) for x in benchmark_leaks(docs, bench).collect()} == want
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(want)
    assert drop_contaminated(docs, bench.where("false")).count() == len(rows)


def test_alignment_counts_edits():
    text = words_only("the quick brown fox jumps over the lazy dog")
    assert aligned_edits(text, b"xx " + text + b" yy", 3, 6) == 0
    assert aligned_edits(text, b"xx " + text.replace(b"quick", b"quack").replace(b"lazy", b"lzy") + b" yy", 3, 6) == 2
    assert aligned_edits(text, b"something else entirely, of much the same length", 3, 6) is None
