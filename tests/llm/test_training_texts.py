"""Fill-in-the-middle texts and token counts against plain versions."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyrank.llm import fill_middle, token_counts


def texts(seed: int = 5) -> list[str | None]:
    """Made-up texts with odd white space, marks, special strings, other scripts and very long lines."""
    rnd = random.Random(seed)
    bits = ["\n", "\n\n", " ", "  ", "word", "naïve", "中文。", "，", "ß", "it's", "1234", "_", "\t", "\r\n", "<|endoftext|>", "?!", "😀", "ば、"]
    made = ["".join(rnd.choices(bits, k=rnd.randint(1, 300))) for _ in range(150)]
    return [*made, None, "", "\n", "no line end", "a<S>b\nc", "<P", "x" * 9000 + "\n" + "é" * 9000, "\n".join(made), made[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(texts())] + [(None, "a\nb\n", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string").cache()


def rearranged(key, text, percent, spm_percent):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(draws[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    first, last = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
    if draws[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "spm_percent"), [(100, 50), (60, 10)])
def test_documents_are_cut_at_line_ends_and_restored(docs, percent, spm_percent):
    made = fill_middle.fill_in_middle(docs, percent=percent, spm_percent=spm_percent)
    made = made.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == docs.count()
    for row in made:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == rearranged(row.doc_id, row.text, percent, spm_percent)
        assert row.restored == (row.text or "")
    assert {row.form for row in made} == {"plain", "spm", "psm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block", [1, 3, 64])
def test_line_tree_finds_every_line_end(block):
    for text in texts(6)[:40]:
        tree = fill_middle.LineTree(text.encode(), block)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert tree.n_lines == len(lines)
        assert [tree.end_of(n) for n in range(len(lines) + 1)] == [len("".join(lines[:n])) for n in range(len(lines) + 1)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_parts_have_as_many_tokens_as_whole_texts(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        count = lambda text: len(pieces.encode(text))
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    rows = docs.select("doc_id", "text").collect()
    got = token_counts.count_tokens(docs, f"$TOKENIZER_DIR/{name}", part=7).collect()
    key = lambda row: (row[0] is None, row[0])
    assert sorted(map(tuple, got), key=key) == sorted(((r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in rows), key=key)
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def test_long_texts_are_cut_where_possible():
    assert list(token_counts.parts("one two three", 2)) == ["one", " two", " three"]
    assert list(token_counts.parts("onetwothree", 2)) == ["onetwothree"]
