"""The corpus pipeline stage by stage, and the corpus queries against plain versions on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from skyrank.llm import fingerprints, licenses, mixing, packing, queries, rules
from tests.llm.rows import documents, split

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def store(spark, rows, folder):
    """A data folder with these documents."""
    spark.createDataFrame(rows, COLUMNS).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: clean ones, exact and near copies, a shared passage, junk, blank, missing and repeated rows."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(3, 8))) for _ in range(5000)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    passage = prose(60)
    made = [prose(120) for _ in range(30)]
    made += [made[0], made[1].rsplit(" ", 1)[0] + " changed", f"{prose(100)}\n{passage}", f"{prose(100)}\n{passage}"]
    made += ["$$$ " * 80, "", None, " \n "]
    return [(i, text, "en" if i % 5 else None, ["web", "web", "web", "books", None][i % 5], None if text is None else len(text))
            for i, text in enumerate(made)] + [(None, prose(90), "en", "web", 10), (3, made[3], "en", "books", len(made[3]))]


def test_stages_keep_clean_documents_and_columns(spark, rows, tmp_path):
    folder = store(spark, rows, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns
        made.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs.collect()
    ids = {name: Counter(r.doc_id for r in found) for name, found in kept.items()}
    assert set(ids["quality_rules"]) == {*range(34), None}
    assert ids["near_duplicates"].keys() == ids["quality_rules"].keys() - {30, 31}
    texts = {r.doc_id: r.text for r in kept["repeated_passages"]}
    before = {r.doc_id: r.text for r in kept["near_duplicates"]}
    assert {i for i in texts if texts[i] != before[i]} == {33}
    assert len(split(before[33])) - len(split(texts[33])) == 60
    assert all(r.n_chars == len(r.text) for r in kept["repeated_passages"] if r.doc_id is not None)
    assert set(ids["source_mixing"]) <= set(texts)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).toPandas()
    assert packed.length.sum() == sum(len(packing.load_tokenizer(os.environ["TOKENIZER_DIR"]).encode(r.text)) + 1 for r in kept["source_mixing"])
    for _, pieces in packed.groupby("sequence_id"):
        assert pieces.length.sum() <= 2048 and sorted(pieces.offset) == [0, *pieces.sort_values("offset").length.cumsum()[:-1]]


def test_whole_run_on_odd_and_empty_tables(spark, rows, tmp_path):
    result = corpus_pipeline.run(spark, store(spark, rows, tmp_path / "odd"))
    assert set(r.doc_id for r in result.collect()) <= {*range(34), None} and result.count() > 0
    for i, few in enumerate(([], [(1, None, None, None, None)])):
        assert corpus_pipeline.run(spark, store(spark, few, tmp_path / str(i))).collect() == []


def test_shards_follow_jump_hashing(spark, rows, tmp_path):
    def jump(key, shards):
        state, at, to = key % 2**64, -1, 0
        while to < shards:
            at = to
            state = (state * 2862933555777941757 + 1) % 2**64
            to = int((at + 1) * (2**31 / ((state >> 33) + 1)))
        return at

    folder = store(spark, rows, tmp_path)
    got = queries.document_shards(spark, folder).collect()
    hashed = dict(spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "xxhash64(doc_id)").collect())
    texts = defaultdict(set)
    for i, text, *_ in rows:
        texts[i].add((text or "").encode())
    slots = defaultdict(list)
    for r in got:
        assert (r.shard, r.grown_shard) == (jump(hashed[r.doc_id], 24), jump(hashed[r.doc_id], 25))
        assert (r["size"], r.text_crc32) in {(len(t) + 8, zlib.crc32(t)) for t in texts[r.doc_id]}
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rules_reject_short_and_repetitive_texts(spark, rows):
    texts = [text for _, text, *_ in rows] + ["one two three " * 40, " ".join(map(str, range(49))), " ".join(map(str, range(50)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = rules.rule_ledger(docs)
    for row in ledger.withColumn("fails", ~rules.passes("base")).withColumn("kept", rules.passes()).collect():
        words = split(texts[row.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert row.n_repeat_words == len(repeated)
        assert row.fails == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.fails and row.kept)


def test_repeats_have_their_mean(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'rare', 'common') as source", "'clash' as text")
    counts = Counter(r.source for r in mixing.mix_sources(docs, mixing.tempered_weights(docs)).collect())
    assert abs(sum(counts.values()) - 4000) < 300 and 1.05 * 1000 < counts["rare"] < 2000
    assert counts == Counter(r.source for r in mixing.mix_sources(docs.repartition(3), mixing.tempered_weights(docs)).collect())


def test_licences_are_found_in_any_surroundings(spark):
    rnd = random.Random(1)
    filler = lambda: " ".join("".join(rnd.choices("abcdefg", k=5)) for _ in range(rnd.randint(0, 300)))
    statements = ["Licensed under the Apache License, Version 2.0.", "This work is licensed under the Creative Commons Attribution 4.0 International License."]
    texts = [f"{filler()}\n{rnd.choice(statements) if i % 2 else filler()}\n{filler()}" for i in range(400)]
    found = {r.doc_id for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    stated = set(range(1, 400, 2))
    assert len(found & stated) >= 0.9 * len(stated) and not found - stated


def test_fingerprints_tell_edited_texts_from_others(spark):
    docs = documents(spark, seed=9).where("doc_id < 60").selectExpr("doc_id", "text", "substring(text, 1, int(length(text) * 0.8)) as edited")
    marked = fingerprints.add_fingerprints(docs, fingerprints.entropy_ranks(docs), {"text": "a", "edited": "b"})
    rows = marked.withColumn("near", fingerprints.fingerprint_likeness(marked.a, marked.b)).collect()
    assert sum(r.near for r in rows) / len(rows) > 0.4 and all(0 <= r.near <= 1 for r in rows)
    far = marked.alias("x").join(marked.alias("y"), marked.alias("x").doc_id.isNotNull()).selectExpr("x.doc_id as i", "y.doc_id as j", "x.a as a", "y.a as b")
    far = far.where("i % 3 <> 0 and i < j").withColumn("near", fingerprints.fingerprint_likeness(far.a, far.b)).selectExpr("avg(near)").first()[0]
    assert far < 0.1
