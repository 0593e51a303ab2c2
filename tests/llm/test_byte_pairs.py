"""Byte-pair ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

from tokenizers import Tokenizer

from playmetrics.llm import byte_pairs


def odd_texts() -> list[str | None]:
    """Made-up texts with all kinds of white space, letters and special tokens."""
    rng = random.Random(8)
    signs = ["a", "b", "Re", "the", " ", " ", "  ", "\n", "\t", "　", "\x1c", "é", "Ω", "漢字", "١", "½", "'s", "'", "…", "<|endoftext|>", "👍🏽", "\0"]
    texts: list[str | None] = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000)]
    return texts + [None, "", " ", "a" * 3000, "word " * 5000, "".join(map(chr, range(0x20, 0x3000)))]


def test_encode_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, n string")
    encoded = byte_pairs.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "n", "ids"]
    want = [known.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == want
    assert [r.text for r in byte_pairs.decode_ids(encoded, path).orderBy("doc_id").collect()] == [t or "" for t in texts]
    for row, ids, text in zip(byte_pairs.encoding_report(docs, path).orderBy("doc_id").collect(), want, texts, strict=True):
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or "")]
        assert tuple(row)[1:] == (len(ids), *digests)
    assert byte_pairs.encoding_report(docs.limit(0), path).count() == 0


def test_decode_odd_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    lists = [[50256, 100, 200], [10**6, 5], [], None, [-1], [220, 220, 162, 249], [None, 6]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "doc_id long, ids array<int>")
    want = [known.decode([i for i in x or [] if i is not None and i >= 0], skip_special_tokens=False) for x in lists]
    assert [r.text for r in byte_pairs.decode_ids(rows, path).orderBy("doc_id").collect()] == want
