import hashlib
import os
import random
import time

import pytest
import tiktoken

from cohortqc.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def peer(ranks):
    return tiktoken.Encoding("peer", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_tiktoken_library(ranks, peer):
    r = random.Random(1)
    bits = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "'s", "'S", "²", "é", "é", "!", "12", "the", " and", "\r\n", "😀", "aaaa"]
    texts = ["".join(r.choices(bits, k=r.randint(0, 40))) for _ in range(3_000)] + ["ab" * 3_000, "the" * 2_000, " " * 999 + "x"]
    replay = bpe.MergeReplay(ranks)
    for _ in range(2):  # the second time from the cache
        assert [list(ids) for ids in replay.encode(texts)] == [peer.encode_ordinary(t) for t in texts]


def test_digests_and_ids(spark, make_docs, odd, prose, ranks, peer):
    docs = make_docs(odd + [(1, prose(1, 300)), (2, "Extra  spaces ,\n\n and lines\n")])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = docs.select("doc_id", bpe.token_digests(spark, "text", ranks).alias("t"), bpe.token_ids(spark, "text", ranks).alias("ids")).collect()
    assert len(got) == len(odd) + 2
    for row in got:
        ids, text = peer.encode_ordinary(texts[row.doc_id]), texts[row.doc_id]
        assert row.ids == ids and row.t.n_tokens == len(ids)
        assert row.t.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.t.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert make_docs([]).select(bpe.token_ids(spark, "text", ranks)).collect() == []


def test_short_words_merge_together_in_less_time(ranks):
    r = random.Random(2)
    words = ["".join(r.choices(["th", "e", "on", "ing", "é", ",", "1", "Q"], k=r.randint(1, 9))).encode() for _ in range(30_000)]
    words = [w for w in set(words) if w not in ranks]
    replay = bpe.MergeReplay(ranks)
    started = time.process_time()
    together = replay.merge(words)
    between = time.process_time()
    assert together == [ids.tobytes() for ids in replay._merge_long(words)]
    assert 2 * (between - started) < time.process_time() - between
