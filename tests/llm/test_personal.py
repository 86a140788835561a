import hashlib
import random
import re

from cohortqc.llm.personal import KINDS, estimate, find_personal_data, personal_data_digests

# All personal data here is made up for the test.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, said):
    digits = re.sub("[^0-9]", "", said)
    return {"email": True, "ip": kind == "ip" and max(map(int, said.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text):
    spans = sorted((m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(BASE.items())
                   for m in re.finditer(pattern, text or "") if passes(kind, m[0]))
    said = ",".join(f"{list(BASE)[k]}:{a}:{b}" for a, k, b in spans)
    return (*(sum(k == rank for _, k, _ in spans) for rank in range(4)), hashlib.sha256(said.encode()).hexdigest())


def test_sure_kinds_equal_a_plain_search(make_docs, odd):
    r = random.Random(8)
    parts = ["a@b.com", "_x@y.z", "x@y", "@", ".", "..", "-", " ", " ", "1", "255", "256", "007", "4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1487",
             "+1 (171) 555-2028", "+", "(0)", "1.2.3.4", "10.0.0.1.2", "é😀", "mail", "\n", "000.0.0.0", "79927398713", "%+a.b@c-d.e-f.gh.", "+49 30 1234567", "  ", "12345678901234567890"]
    rows = [(i, "".join(r.choices(parts, k=r.randint(1, 25)))) for i in range(600)]
    rows += odd + [(1_000, "1" * 8_000), (1_001, "1 " * 8_000), (1_002, "a.b" * 20_000 + "@c" + ".d" * 20_000), (1_003, "+1" + " " * 50_000)]
    got = sorted((tuple(x)[:6] for x in personal_data_digests(make_docs(rows)).collect()), key=repr)
    assert got == sorted(((i, *expected(t)) for i, t in rows), key=repr)
    assert personal_data_digests(make_docs([])).collect() == []


def test_other_kinds_are_told_from_lookalikes(make_docs, prose):
    r = random.Random(2)

    def number(form):
        return re.sub("9", lambda _: str(r.randint(1, 8)), form)

    private = [lambda: "Call me, phone " + number("999-999-9999"), lambda: "contact Dr. Anna Keller", lambda: "mail jo (at) example (dot) org",
               lambda: "her SSN " + number("999-99-9999"), lambda: "account GB82 WEST 1234 5698 7654 32", lambda: "he lives at 12 Long Hill Road"]
    other = [lambda: "part " + number("999 999 9999"), lambda: "order number 000-" + number("99-9999"), lambda: "look at example.com",
             lambda: "serial AB12 CDEF 1234 5678 9012 34", lambda: "item " + number("999.999-9999")]
    rows, want = [], {}
    for i in range(400):
        hidden = i % 2 == 0
        said = r.choice(private if hidden else other)()
        rows.append((i, f"{prose(i, 20)} {said} {prose(i + 1_000, 5)}"))
        want[i] = hidden
    found = {x.doc_id: [KINDS[s.rank].name for s in x.spans] for x in find_personal_data(make_docs(rows)).collect()}
    right = sum(bool(found[i]) == hidden for i, hidden in want.items())
    assert right >= 0.95 * len(want)
    assert all(len(found[i]) <= 1 for i in want)


def test_reliable_labelers_are_found():
    # Two labelers agree on the truth, a third votes at random.
    r = random.Random(1)
    patterns = {}
    for i in range(2_000):
        truth = i % 4 == 0
        votes = [2 * (truth if r.random() < 0.9 else not truth) for _ in range(2)] + [r.choice([0, 2])]
        code = sum(v * 3 ** n for n, v in enumerate(votes))
        patterns[code] = patterns.get(code, 0) + 1
    likely = estimate(patterns, 3)
    assert min(likely[2 + 6 + v * 9] for v in (0, 2)) > 0.8 and max(likely[v * 9] for v in (0, 2)) < 0.1
