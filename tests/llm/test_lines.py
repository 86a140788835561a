from cohortqc.llm.lines import remove_repeated_lines


def test_later_copies_of_passages_go(make_docs, prose, odd):
    passage = prose(1, 70)
    own = {i: (prose(10 + i, 40), prose(50 + i, 30)) for i in range(1, 8)}
    rows = [(i, f"{a[:-1]} {passage} and then {b}") for i, (a, b) in own.items()]  # in the middle of a line
    rows += [(20, prose(99, 80)), (21, prose(99, 80)), (22, f"{prose(98, 60)}\n{prose(98, 60)}\n{prose(97, 20)}")]
    rows += [(30, "A short text. "), (31, "A short text. ")]
    docs = make_docs(rows + odd)
    cut = remove_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "removed"]
    got = {r.doc_id: r for r in cut.collect()}
    first = rows[0][1]
    assert got[1].text == first and got[1].removed == 0
    for i in range(2, 8):
        a, b = own[i]
        left = got[i].text
        assert left.startswith(a[:-1]) and left.endswith(b)
        assert len(left) < len(a) + len(b) + 40, "little of the passage is left"
    assert got[20].removed == 0 and got[21].text == ""
    assert got[22].text == f"{prose(98, 60)}\n{prose(97, 20)}"
    assert got[30].removed == got[31].removed == 0
    for i, text in odd:
        if i not in (None, 906, 907):
            assert got[i].text == text and got[i].removed == 0
    assert got[907].removed > 50_000, "a text that repeats itself keeps the first time"
    assert cut.count() == len(rows) + len(odd)
    assert remove_repeated_lines(make_docs([])).collect() == []


def test_columns_of_any_name_stay(make_docs, prose):
    names = ("_id", "_bucket", "_bits", "id", "runs", "row", "key", "listed", "first", "hashes")
    docs = make_docs([(1, prose(1, 90)), (2, prose(1, 90)), (3, "other")]).selectExpr("doc_id", "text", *[f"doc_id * 10 {n}" for n in names])
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [got[i].removed > 0 for i in (1, 2, 3)] == [False, True, False]
    assert all(got[i][n] == i * 10 for i in got for n in names)
