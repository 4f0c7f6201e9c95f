import hashlib

import tiktoken
from pyspark.sql import functions as F

from alarmscope.llm import byte_pairs


def test_report_equals_tiktoken(spark, sf001, real_texts, vocabulary):
    entries = byte_pairs.read_ranks(spark, vocabulary)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={e: i for i, e in enumerate(entries)})
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {r[0]: tuple(r[1:]) for r in byte_pairs.token_digests(spark, sf001).collect()}
    ids = {i: plain.encode_ordinary(t) for i, t in real_texts.items()}
    assert got == {i: (len(x), digest(",".join(map(str, x))), digest(real_texts[i])) for i, x in ids.items()}


def test_odd_texts_go_round(spark, make_docs, vocabulary):
    entries = byte_pairs.read_ranks(spark, vocabulary)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={e: i for i, e in enumerate(entries)})
    texts = [None, "", " ", "   ", "a  b", " a\n b \n", "\t\tx", "it's  we'll 'S", "\x00\x1f a", "x\u00a0y\u2003 z", "½ ²3 Ⅷ", "😀 😀\u200d",
             "a" * 3000, " " * 500 + "end", "<|endoftext|> ▁▁ Ġ", "\u0301 \u0301", "日本語 テキスト", "a\x1c b", "trailing \u3000 "]
    rows = byte_pairs.encode_documents(make_docs(texts + texts), vocabulary).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id % len(texts)] or ""
        assert r.ids == plain.encode_ordinary(text), repr(text)
        assert bytes(r.decoded) == text.encode()
    assert byte_pairs.encode_documents(make_docs([]), vocabulary).count() == 0
    empty = spark.createDataFrame([(None,), ([],), ([64],)], "ids array<int>").select(byte_pairs.decode(F.col("ids"), entries))
    assert [bytes(r[0]) for r in empty.collect()] == [b"", b"", entries[64]]
