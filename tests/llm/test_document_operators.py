"""Corpus operators against plain Python versions on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyrank.llm import (extraction, fingerprints, licenses, mixing, packing, queries, rules, sharding, similar, sketch, substrings,
                         toxicity, words)
from tests.llm.rows import SCHEMA, documents, split


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_passages_stay_in_the_first_document_only(docs):
    rows = docs.select("doc_id", "text").collect()
    first: dict = {}
    for key, text in rows:
        words = split(text)
        for i in range(len(words) - 12) if key is not None else ():
            window = tuple(words[i:i + 13])
            first[window] = min(first.get(window, key), key)
    want = Counter()
    for key, text in rows:
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - 12) if key is not None else ():
            if first[tuple(words[i:i + 13])] < key:
                gone[i:i + 13] = [True] * 13
        want[key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    got = substrings.remove_repeated_passages(docs)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_text").collect()) == want
    assert sum(n for _, _, n, _ in want) > 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_are_the_components_of_all_linked_pairs(docs, size, percent):
    sets = defaultdict(list)
    rows = docs.select("doc_id", "text").collect()
    for key, text in rows:
        words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[key].append(frozenset(zip(*(words[i:] for i in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else []))
    group = {key: key for key in sets if key is not None}
    for _ in group:
        for a in group:
            for b in group:
                if group[a] != group[b] and any(x and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if g == high else g for k, g in group.items()}
        break
    got = similar.similar_documents(docs, percent=percent, size=size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.n_shingles in {len(s) for s in sets[r.doc_id]} for r in got)
    assert len(set(group.values())) < len(group) - 10


def test_the_sketch_grows_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(sketch, "LEAST_BITS", 16)
    texts = spark.range(300_000).selectExpr("concat('word', id) AS text")

    def hashes(batch):
        return words.mix(words.words(words.texts(batch.column("text"))).hash)

    seen = sketch.frequent_items(texts, "text", hashes)
    once = words.mix(words.words(words.texts(pa.array([f"word{i}" for i in range(0, 300_000, 100)]))).hash)
    assert seen.reach(once).mean() < 0.5  # with 2^16 cells nearly every word would share one


def test_one_document_of_each_group_stays(docs):
    groups = {(r.doc_id, r.component_id) for r in similar.similar_documents(docs, percent=80, size=5).collect()}
    want = {(r.doc_id, r.text) for r in docs.collect() if r.doc_id is None or (r.doc_id, r.doc_id) in groups}
    got = [(r.doc_id, r.text) for r in similar.one_of_each_group(docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_shards_move_rows_only_into_the_new_one(docs):
    got = sharding.assign_shards(docs, "doc_id", 5).toPandas()
    assert len(got) == docs.count()
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {5} and 0 < len(moved) < len(got) / 2
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)


def test_jump_hash_spreads_keys_evenly():
    shards = sharding.jump_hash(np.arange(100_000, dtype=np.int64) * 7919, 24)
    assert np.bincount(shards, minlength=24).min() > 3800


def test_rules_store_failures_once_and_policies_read_them(docs):
    ledger = rules.rule_ledger(docs)
    for row in ledger.collect():
        words = split(row.text)
        triples = list(zip(words, words[1:], words[2:]))
        seen, covered = Counter(triples), set()
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                covered |= {i, i + 1, i + 2}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert bool(row.failed & 1) == (len(words) < 50)
    kept = ledger.where(rules.passes()).count()
    alone = {r.rule: r for r in rules.ablation(ledger).collect()}
    assert alone["few_words"].n_failed == ledger.where("n_words < 50").count()
    assert kept + alone["few_words"].n_failed_alone == ledger.where(f"failed & {rules.mask('2') & ~1} = 0").count()


def test_repeated_lines_are_counted_within_a_document(spark):
    rows = spark.createDataFrame([(1, "a b\na b\n \n \na b \n#x", "s", None)], SCHEMA)
    row = rules.rule_ledger(rows).first()
    assert (row.n_dup_lines, row.n_lines, row.n_symbols) == (1, 4, 1)


def test_mixing_meets_the_target_weights(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "'word word' AS text", "IF(id < 5000, 'big', NULL) AS source")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    got = mixing.mix_sources(rows, weights).toPandas()
    assert abs(got.source.isna().mean() - 0.75) < 0.03 and abs(len(got) - 6000) < 300
    times = got[got.source.isna()].groupby("doc_id").size()
    assert abs((1000 - len(times)) / 1000 - np.exp(-4.5)) < 0.02
    assert got.equals(mixing.mix_sources(rows, weights).toPandas())


def test_poisson_steps_have_the_right_mean():
    for rate in (0.0, 0.3, 4.5, 900.0):
        steps = np.array(mixing.poisson_steps(rate))
        assert abs((1 - steps).sum() - rate) < 1e-6 * max(rate, 1)


def test_packed_pieces_restore_every_document(docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)  # several groups and rounds
    encoding = packing.load_tokenizer(os.environ["TOKENIZER_DIR"])
    got = packing.pack(packing.token_pieces(docs)).toPandas()
    for _, pieces in got.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= packing.SEQUENCE
    want = sum(len(encoding.encode(text or "")) + 1 for text, in docs.select("text").collect())
    assert got.length.sum() == want
    assert (got[got.piece > 0].length == packing.SEQUENCE).all()
    assert got.sequence_id.nunique() <= -(-want // packing.SEQUENCE) + 6


def test_sequences_that_do_not_fit_together_stay_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)
    items = spark.range(800).selectExpr("id", "1100 + id AS length")
    asked, deal = [], type(items).repartition
    monkeypatch.setattr(type(items), "repartition", lambda self, n, *cols: asked.append(n) or deal(self, n, *cols))
    got = packing.pack(items).toPandas()
    assert len(got) == got.sequence_id.nunique() == 800 and (got.offset == 0).all()
    assert min(asked) >= 10


def test_ids_are_those_of_the_published_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole, ranks = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.load_tokenizer(folder)
    for text in ("", "it's  \n\n x", "<|endoftext|> a", "é" * 999, "\x00 \x85😀"):
        assert whole.encode(text, add_special_tokens=False).ids == ranks.encode(text, allowed_special="all")


def test_fingerprints_tell_edited_from_other_texts(docs):
    ranks = fingerprints.entropy_ranks(docs)
    marked = fingerprints.add_fingerprints(docs, ranks, {"text": "mark"}).collect()
    marks = {}
    for row in marked:
        assert marks.setdefault(row.text or "", row.mark) == row.mark
    import pyarrow as pa

    text = next(r.text for r in marked if r.doc_id == 143)
    x, y, z, empty = fingerprints.fingerprints(pa.array([text, text[:-40_000] + "x", text[::-1], None]), ranks)
    assert fingerprints.likeness(x, x) == 1 and fingerprints.likeness(x, y) > 0.5 > 0.1 > fingerprints.likeness(x, z)
    assert fingerprints.likeness(x, empty) == 0 and fingerprints.likeness(empty, empty) == 1


def test_uniform_long_texts_have_fingerprints():
    import pyarrow as pa

    ranks = np.arange(fingerprints.LEVELS + 1)
    for text, other in (("-" * 2000, "ha " * 700), ("ha " * 700, "-" * 2000)):
        x, edited, y, empty = fingerprints.fingerprints(pa.array([text, text[:900] + "!" + text[900:], other, ""]), ranks)
        assert len(x) and fingerprints.likeness(x, empty) == 0 and fingerprints.likeness(x, y) < 0.2
        assert fingerprints.likeness(x, edited) > fingerprints.likeness(x, y)


def test_licences_are_found_with_their_place(spark):
    # made-up texts around public licence notices
    rows = spark.createDataFrame([
        (1, "intro words here. Licensed under the APACHE License, version 2.0.", "s", None), (2, "no licence at all", "s", None),
        (3, "x " * 500 + "This work is licensed under the GNU General Public License, version 3.", "s", None),
        (4, None, "s", None), (5, "licensed under", "s", None), (None, "Released under the MIT License", "s", None)], SCHEMA)
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(rows).collect()}
    assert got == {(1, "Apache-2.0", 3), (3, "GPL-3.0", 503), (None, "MIT", 0)}


@pytest.mark.parametrize(("statement", "name"), [
    ("The code is licensed under the MIT License.", "MIT"), ("distributed under the terms of the GNU Lesser General Public License", "LGPL"),
    ("This is available under the GNU Affero General Public License v3", "AGPL-3.0"), ("published under an ISC license", "ISC"),
    ("Text: Creative Commons Attribution 4.0 International", "CC-BY-4.0"), ("dedicated to all under CC0 1.0", "CC0-1.0"),
    ("free and unencumbered software released into the public domain", "Unlicense"), ("made available under the GNU General Public License", "GPL"),
    ("shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("You can use it under the 3-clause BSD license", "BSD-3-Clause"), ("They work under the license of the city", None)])
def test_usual_wordings_name_one_licence(spark, statement, name):
    rows = spark.createDataFrame([(1, f"Some words before. {statement} Some words after.", "s", None)], SCHEMA)
    assert [r.license for r in licenses.scan_licenses(rows).collect()] == [name] * (name is not None)


def test_main_text_without_menus_and_notices(spark):
    # made-up pages
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a>menu</a></nav>"
            "<div class='cookie-notice'>ok?</div><article><h1>Head &amp; line</h1><p>one <b>two</b>\n three<p>four&nbsp;{}"
            "<div id=comments><p>first!</p></div></article><footer>foot</footer>")
    rows = spark.createDataFrame([(i, "http://a.example/x", page.format(i)) for i in range(5)]
                                 + [(5, None, None), (6, "no url", "plain &lt;text"), (7, "http://b.example", "<p>a<br>b</p><p>c")],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_main_text(rows).collect()}
    assert got == {i: f"Head & line\n\none two three\n\nfour {i}" for i in range(5)} | {5: "", 6: "plain <text", 7: "a b\n\nc"}


def texts_of(spark, pages):
    rows = spark.createDataFrame([(i, "http://a.example/x", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extraction.extract_main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("around", [
    "<div class='content has-sidebar'>{}</div>", "<form id='aspnetForm'><nav>menu</nav>{}</form>", "<div class='sidebar'>{}</div>"])
def test_what_encloses_the_article_is_no_aside(spark, around):
    # made-up pages
    pages = [f"<body>{around.format(f'<article><p>text {i}</p></article>')}<aside><article>teaser {i}, longer than the text</article></aside>"
             for i in range(4)]
    assert texts_of(spark, pages) == [f"text {i}" for i in range(4)]


def test_headline_lead_and_all_sections_belong_to_the_main_text(spark):
    # made-up pages
    pages = [f"<body><h1>Head {i}</h1><p>lead {i}</p><article><h2>Sub {i}</h2><div class='entry-content'><p>{'long ' * 60}{i}</p></div>"
             f"<section><p>{'short ' * 30}{i}</p></section></article>" for i in range(4)]
    assert texts_of(spark, pages) == [
        f"Head {i}\n\nlead {i}\n\nSub {i}\n\n{'long ' * 60}{i}\n\n{'short ' * 30}{i}" for i in range(4)]


def test_lines_that_a_host_repeats_are_template_even_if_pages_have_copies(spark):
    # made-up pages
    pages = [f"<body><article><p>text {i} in words of its own</p><div class='box-x'>Read our magazine</div><p>end {i}</p></article>" for i in range(4)]
    assert texts_of(spark, pages * 2) == [f"text {i} in words of its own\n\nend {i}" for i in range(4)] * 2
    assert texts_of(spark, pages[:1] * 9 + pages[1:])[0] == "text 0 in words of its own\n\nend 0"


def test_repeated_subheadings_stay(spark):
    # made-up recipes, with subheadings in the article itself and in boxes of their own
    def recipe(i, heading):
        return (f"<body><article><h1>Cake {i}</h1>{heading('Ingredients')}<ul><li>{i} eggs</li><li>sugar</li></ul>"
                f"{heading('Method')}<div><p>Stir {i} times.</p></div></article>")

    for heading in ("<h2>{}</h2>".format, "<div class='head'><h3>{}</h3></div>".format, "<p><b>{}</b></p>".format):
        assert texts_of(spark, [recipe(i, heading) for i in range(5)]) == [
            f"Cake {i}\n\nIngredients\n\n{i} eggs\n\nsugar\n\nMethod\n\nStir {i} times." for i in range(5)]


def test_repeated_boxes_go_however_long_they_are(spark):
    # made-up stories beside a legal text
    legal = "<div class='small-print'><h4>Terms</h4><p>" + "All rights stay with their owners. " * 40 + "</p></div>"
    for box in (f"<article><h1>Story {{0}}</h1><p>It was {{0}} o'clock.</p>{legal}</article>",
                f"<div class='a'><h1>Story {{0}}</h1><p>It was {{0}} o'clock.</p></div>{legal}"):
        assert texts_of(spark, ["<body>" + box.format(i) for i in range(5)]) == [f"Story {i}\n\nIt was {i} o'clock." for i in range(5)]


@pytest.mark.parametrize("broken", ["<div class='row'>", "<b>", "<article>", "<div class='row'><p>x</i></u>", "<li><a>", "<b><h2>x</h2>"])
def test_deep_pages_take_linear_time(broken):
    import time

    def seconds(n):
        start = time.process_time()
        text = extraction.main_text(broken * n + "end", {1})
        assert text.endswith("end")
        return time.process_time() - start

    seconds(1000)
    assert seconds(24_000) < 10 * max(seconds(6000), 0.02)


def test_page_columns_may_have_any_name(spark):
    names = ["host", "template", "page", "_template", "_host"]
    rows = spark.createDataFrame([("http://a.example", "<p>x", *names)] * 4, ["url", "html", *names])
    assert {tuple(r) for r in extraction.extract_main_text(rows).select(*names, "text").collect()} == {(*names, "x")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert extraction.extract_main_text(none.withColumnRenamed("source", "url"), html="n_words").collect() == []
    labels = spark.createDataFrame([], "doc_id long, label int")
    for made in (substrings.remove_repeated_passages(none), similar.one_of_each_group(none), rules.rule_ledger(none),
                 sharding.assign_shards(none, "doc_id", 3), packing.pack(packing.token_pieces(none)), licenses.scan_licenses(none),
                 mixing.mix_sources(none, mixing.tempered_weights(none)),
                 toxicity.score_toxicity(none, labels, sharding.F.lit(True)),
                 fingerprints.add_fingerprints(none, fingerprints.entropy_ranks(none), {"text": "mark"})):
        assert made.count() == 0


def test_toxic_documents_of_held_out_labels_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.document_toxicity(spark, folder).where("held_out")
    found = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert len(found) > 500 and found.score.between(0, 1).all()
    assert found[found.toxic == 1].predicted.mean() > 0.8 and found[found.toxic == 0].predicted.mean() < 0.02
