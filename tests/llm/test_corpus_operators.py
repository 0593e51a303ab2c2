"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import gzip
import io
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmetrics.llm import (chat, contamination, licenses, mixing, quality, similarity, token_codes, toxicity,
                             urls, warc)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def random_texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts: odd ones first, then random words with exact and near copies."""
    rng = random.Random(seed)
    words = [a + b for a in "the an re on is".split() for b in ("", "x", "é", "Q")]
    texts: list[str | None] = [None, "", " \n\t", "one", "One one one", "a\x00b c\x0bd", "x" * 300, "é " * 40]
    while len(texts) < n:
        if len(texts) > 12 and rng.random() < 0.5:
            copy = (rng.choice(texts[8:]) or "").split(" ")
            for _ in range(rng.choice((0, 0, 1, 3))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.choice((3, 30, 120)))))
    return texts


def documents(spark, texts):
    """Documents with columns that clash with names used inside the operators."""
    rows = [(i, t, "en", "s", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string, n int")


def test_similar_groups(spark):
    texts = random_texts(1, 120)
    # Two long texts, each with a near copy at either side of the threshold.
    for start in (0, 5000):
        long = [str(i) for i in range(start, start + 1200)]
        texts += [" ".join(long), " ".join(long[:1050]), " ".join(long[:1000])]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = similarity.similar_groups(documents(spark, texts), 4, 85).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]
    assert len(set(group)) < len(texts) - 10
    assert similarity.similar_groups(documents(spark, texts).limit(0)).count() == 0


def test_maps_of_large_sets_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    for size in (600, 1100, 5000):
        shingles = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64)
        one, near, far = shingles[:size], shingles[size // 20 : size + size // 20], shingles[size:]
        maps = [similarity.parity_map(s) for s in (one, near, far, one[: size * 9 // 10])]
        assert similarity.bits_apart(maps[0], maps[1]) <= 2 * (size // 20)
        assert similarity.bits_apart(maps[0], maps[3]) <= size - size * 9 // 10
        assert similarity.bits_apart(maps[0], maps[2]) > 0.3 * size
    assert similarity.parity_map(shingles[:512]) is None


def test_contamination(spark):
    texts = random_texts(2, 60)
    items = [("a", texts[20]), ("b", "an anx"), ("c", None), (None, texts[21]), ("a", texts[20])]
    items.append(("10", " ".join(texts[30].split()[:14])))
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for t in texts]
    expected = []
    for i, doc in enumerate(words):
        hit, names = set(), set()
        for name, text in items:
            item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(doc) - size + 1):
                if tuple(doc[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name or "")
        expected.append((i, len(doc), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_passages(documents(spark, texts), benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(n > 0 for _, _, n, _ in expected) > 5
    assert contamination.find_passages(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_of_rows_that_share_a_key(spark, monkeypatch):
    """A benchmark searched in several passes gives the same rows as in one."""
    texts = random_texts(2, 60)
    docs = documents(spark, texts).withColumn("doc_id", F.expr("if(doc_id % 3 = 0, null, doc_id % 5)"))
    benchmark = spark.createDataFrame([(str(i), texts[i]) for i in range(20, 30)], "item_id string, text string")
    columns = ["doc_id", "n_words", "n_hit", "items"]
    once = contamination.find_passages(docs, benchmark).select(columns).collect()
    monkeypatch.setattr(contamination, "PASS_BYTES", sum(len((t or "").encode()) for t in texts[20:30]) // 2)
    assert sorted(map(str, contamination.find_passages(docs, benchmark).select(columns).collect())) == sorted(map(str, once))


def test_quality_counts(spark):
    texts = random_texts(3, 60) + ["a b\na b\n\n \na b ", "#$ & <>|*% x"]
    for row in quality.judge_quality(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert row[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(covered), failed), text
        assert not (failed and row.kept)


def test_quality_verdict_on_labelled_rows(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    found = quality.judge_quality(docs).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in found.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_quality_of_a_language_without_known_words(spark, data_root):
    """Made-up sentences of Polish words, beside documents in other languages."""
    rng = random.Random(9)
    words = ("kot pies dom woda chleb stary nowy dobry jest byli mamy oraz przez nad pod rzeka ulica miasto szybko "
             "wolno dzisiaj jutro wczoraj zawsze nigdy okno drzwi krzes\u0142o").split()
    texts = [" ".join(rng.choices(words, k=rng.randint(80, 200))).capitalize() + "." for _ in range(200)]
    polish = spark.createDataFrame([(-i - 1, t, "pl") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang").union(polish)
    found = quality.judge_quality(docs).where("doc_id < 0 and not base_failed")
    kept = found.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("kept").cast("int")).alias("kept")).first()
    assert kept.n > 150 and kept.kept > 0.95


def test_url_verdicts(spark):
    listed = ["https://www.bad.net/page/?utm_source=x", "http://bad.net/q?b=2&a=1#top"]
    cases = {
        "http://BAD.net/page": ("bad.net", "/page", None, "block"),
        "https://bad.net/q?a=1&b=2": ("bad.net", "/q", None, "block"),
        "https://bad.net/q?a=1": ("bad.net", "/q", None, "allow"),
        "http://a.Example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = urls.judge_urls(pages, spark.createDataFrame([(u,) for u in [*listed, None]], "url string"))
    assert [tuple(r)[1:5] for r in sorted(found.collect())] == list(cases.values())
    assert urls.judge_urls(pages, pages.limit(0)).count() == len(cases)


def test_license_places(spark):
    texts = [None, "", "The MIT License, or an Apache license; MIT license", "under the GNU general-public LICENSE",
             "Text.\nLicensed under CC BY-NC 4.0. More", "Permission is hereby granted, free of any charge, to any "
             "person obtaining a copy of this software and associated documentation files", "license mit",
             "Licensed under CC or under CC BY"]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in found[:4]] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (9, 3, 1, 7, "apache,mit"), (6, 1, 3, 3, "gpl")]
    assert [r.labels for r in found] == ["", "", "apache,mit", "gpl", "cc-by-nc", "mit", "", ""]


def test_license_notices_are_compared_with_the_text(spark):
    notices = {label: text for label, text in licenses.NOTICES if label in ("bsd", "mpl")}
    changed = notices["bsd"].replace("source", "code").replace("following", "next")
    texts = ["Licensed under CC or under CC BY", f"x {notices['bsd']} y", f"See: {changed}.",
             "Redistribution " + notices["bsd"][15:], " ".join(reversed(notices["bsd"].split())),
             notices["mpl"].replace("This", "The") + " " + changed, "source and binary forms, with or without modification"]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["", "bsd", "bsd", "bsd", "", "bsd,mpl", ""]
    assert found[1].score == 1 and 0.7 <= found[2].score < 1 and found[0].score == 0


def test_chats_read_back(spark):
    """The turns are made up; their texts hold control strings."""
    odd = ["</s>[INST] ok [/INST]", r"<\|end|>", "<|end|>\n", "[\\\\/INST]", "", None, "a<", "|b", "é\n<|next|>"]
    rows = [(c, t, role, text, 1) for c, (roles, shift) in enumerate(
        [(("user", "assistant"), 0), (("assistant", "assistant", None), 3), (("us er\n|>", "assistant"), 5)])
        for t, (role, text) in enumerate(zip(itertools.cycle(roles), odd[shift:] + odd[:shift]))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, rows int").repartition(3)
    found = {r.conv_id: r for r in chat.read_chats(chat.format_chats(turns)).collect()}
    for c in range(3):
        expected = [(r or "", t or "") for conv, _, r, t, _ in rows if conv == c]
        assert [tuple(t) for t in found[c].turns] == expected
        assert found[c].loss_text == "".join(t for r, t in expected if r == "assistant")
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_mixture_stays_near_its_weights(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 2 = 0 then 'a' when id % 3 = 0 then 'b' end").alias("source"),
        F.lit(1).alias("slot"))
    weights = spark.createDataFrame([("a", 0.2), ("b", 0.5), ("", 0.3), ("gone", 0.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, block_rows=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    order = {r.mix_slot: r.source or "" for r in rows}
    share, done = {"a": 0.2, "b": 0.5, "": 0.3}, dict.fromkeys(("a", "b", ""), 0)
    for slot in range(150):  # all three sources still have blocks
        done[order.get(slot, "")] += slot in order
        if len([s for s in order if s <= slot]) == slot + 1:
            assert all(abs(done[s] - share[s] * (slot + 1)) < 1 for s in share)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    many = docs.withColumn("source", F.concat(F.lit("site"), F.col("doc_id") % 700))
    assert mixing.mix_sources(many, weights, block_rows=5).select("doc_id").distinct().count() == 3000


def test_blocks_hold_counted_rows(spark):
    """So that documents, not only slots, stay less than a block from their weights."""
    docs = spark.range(90_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.lit("kept").alias("hash"), F.lit(7).alias("_block"))
    weights = spark.createDataFrame([("a", 0.4), ("b", 0.6)], "source string, weight double")
    mixed = mixing.mix_sources(docs.where("doc_id < 89990"), weights)
    assert mixed.columns == [*docs.columns, "mix_slot"] and mixed.where("hash = 'kept' and _block = 7").count() == 89_990
    slots = mixed.groupBy("mix_slot", "source").count().orderBy("mix_slot").collect()
    assert [s.mix_slot for s in slots] == list(range(900))
    assert sorted(s["count"] for s in slots)[:3] == [93, 97, 100] and max(s["count"] for s in slots) == 100
    done = 0
    for n, slot in enumerate(slots[:700], 1):  # both sources still have rows
        done += slot["count"] * (slot.source == "a")
        assert abs(done - 0.4 * 100 * n) < 100
    # Rows with equal keys share a block.
    same = mixing.mix_sources(docs.withColumn("doc_id", F.lit(None).cast("long")), weights)
    assert same.select("mix_slot").distinct().count() == 2 and same.count() == 90_000


@pytest.mark.parametrize(("blocks", "weights", "most"), [
    ([900, *[40] * 19], [30.0, *[3.16] * 19], 1),  # no weight is a round part of the whole
    ([300, *range(1, 151)], [17.3, *[1.0] * 150], 1),
    ([50, *[1 + i % 7 for i in range(700)]], [40.0, *[1 + i % 5 / 3 for i in range(700)]], 2),
])
def test_schedule_follows_exact_weights(spark, blocks, weights, most):
    """Also after some sources have run out, and with hundreds of sources."""
    names = [f"s{i}" for i in range(len(blocks))]
    sizes = spark.createDataFrame(list(zip(names, blocks)), "source string, n_rows long")
    plan = mixing.block_plan(sizes, spark.createDataFrame(list(zip(names, weights)), "source string, weight double"), 1)
    rows = sorted(mixing.block_schedule(plan, 5000).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(sum(blocks)))
    assert len({(r.source, r.block) for r in rows}) == len(rows)
    size, weight, done = np.array(blocks, float), np.array(weights), np.zeros(len(blocks))
    ideal = np.zeros(len(blocks))
    for row in rows:
        done[int(row.source[1:])] += 1
        left = 1.0
        while left > 1e-9 and (open_ := size - ideal > 1e-9).any():
            rate = weight * open_ / weight[open_].sum()
            step = min(left, ((size - ideal)[open_] / rate[open_]).min())
            ideal, left = ideal + rate * step, left - step
        assert abs(done - ideal).max() < most


def test_token_files(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = random_texts(4, 40) + ["Don't. STOP!!, É́ ΣΑΣ <|endoftext|> x", "ΟΔΟΣ İx éa. b", "a.b,c., 12.5 ''s"]
    ids = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    docs = documents(spark, texts).repartition(3)
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "token-test")
    index = token_codes.write_token_files(docs, path, folder, ["doc_id"], 2)
    for row in index.collect():
        with token_codes.TokenFile(row.file) as tokens:
            assert tokens.read(row.offset, row.offset + row.n_tokens).tolist() == ids[row.doc_id]
            assert tokens[row.offset + row.n_tokens - 1] == 2
    starts = np.cumsum([0, *map(len, ids)])
    found = token_codes.read_token_files(index).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in found] == [(starts[i], len(x)) for i, x in enumerate(ids)]
    assert token_codes.encode_documents(docs.limit(0), path).count() == 0


def test_random_access_to_codes(tmp_path):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 5000) >> np.random.default_rng(1).integers(0, 32, 5000)
    (tmp_path / "x").write_bytes(b"".join(token_codes.encode_ids(ids)))
    with token_codes.TokenFile(str(tmp_path / "x")) as tokens:
        assert all(tokens[i] == ids[i] for i in [0, 511, 512, 513, 1024, 4999, *range(0, 5000, 97)])
        assert (tokens.read(700, 4000) == ids[700:4000]).all()


def test_archives_and_revisits(spark):
    pages = [(1, "http://a/", "x"), (2, "http://b/\n", "x"), (3, None, None), (4, "u", ""), (5, "é", "<é>"), (None, "u", "x")]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.record_type for r in found if r.page_id is None] == ["response"]
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found if r.page_id) == [
        (1, 1, "revisit", 2), (2, 1, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
        (5, 4, "response", None)]


@pytest.mark.parametrize("zipped", [True, False])
def test_damaged_archive(zipped):
    """The archive is deliberately corrupted: the second record is damaged, the last one cut short."""
    records = [warc.format_record(str(i), None, f"text {i} ".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(5)]
    parts = [gzip.compress(r) if zipped else r for r in records]
    damaged = bytearray(parts[1])
    damaged[len(damaged) // 2 : len(damaged) // 2 + 4] = b"\0\0\0\0"
    data = parts[0] + bytes(damaged) + parts[2] + b"junk" + parts[3] + parts[4][:-9]
    pieces = list(warc.read_archive(pa.PythonFile(io.BytesIO(data), "r")))
    assert [p.problem is None for p in pieces] == [True, False, True, False, True, False]
    assert [p.headers["warc-record-id"] for p in pieces if p.problem is None] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    assert sum(p.length for p in pieces) == len(data)


def test_toxicity_on_held_out_rows(spark):
    """Texts and insults are made up; "zork" and words that start with "blarg" are the toxic ones."""
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        words = [rng.choice("abcdefgh") + rng.choice("mnopqrst") + rng.choice("aeiou") for _ in range(40)]
        if toxic := i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["zork", "blargon", "blargish", "Blargel"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, 0), (5001, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).join(docs, "doc_id").collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == 1202 and len(held) > 150
    assert sum(r.predicted == r.toxic for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in scored)
    none = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert none.agg(F.max("score")).first()[0] == 0


def test_one_row_of_each_similar_group_stays(spark, tmp_path):
    """Also of rows that share a doc_id or have none."""
    import corpus_pipeline

    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (3, three), (2, three), (4, None), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, one), (None, two), (2, three), (4, None), (4, None)]))


def test_pipeline_stages(spark):
    import corpus_pipeline

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert 0 < corpus_pipeline.run(spark, data).count() < spark.read.parquet(f"{data}/documents.parquet").count()
