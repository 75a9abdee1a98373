"""Token counts of whole texts, without keeping a single token.

Texts reach the tokenizer in batches of bounded size, and only lengths come
back.  A long text is cut into parts first, at places where no token can span
the cut, so that its count is the sum of those of its parts and the memory for
one text stays bounded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyrank.llm import packing
from skyrank.llm import words as W

PART = 1 << 16

# Byte-level tokenizers split a text into words first and never join two of them.  A word ends before white space,
# and a letter or digit never shares a word with the full stops and commas of texts written without spaces.
SAFE = re.compile(r"(?<=\w)(?=[ \n])|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=[、。！，：；？])")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts: each ends at the first safe place after ``size`` characters; without one, it is not cut."""
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, with the library that reads the file.

    ``.json`` files are read by tokenizers, ``.model`` by sentencepiece and
    ``.tiktoken`` by tiktoken, which gives the ids of the ``.json`` file of the
    same vocabulary about five times as fast.  No token is added to a text.
    """
    folder, name = os.path.split(path)
    stem, kind = os.path.splitext(name)
    if kind == ".tiktoken":
        encoding = packing.load_tokenizer(folder, stem)
        return lambda texts: [len(encoding.encode_to_numpy(text, allowed_special="all")) for text in texts]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", part: int = PART) -> DataFrame:
    """Return ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; a missing text is empty and has none.

    ``tokenizer`` is a file path; variables such as ``$TOKENIZER_DIR`` in it are
    those of each executor.  Repeated rows are counted each; other columns are
    left out.  Texts are cut for byte-level tokenizers only: a sentencepiece
    model may join words, so it gets every text whole.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.expandvars(tokenizer)
        lengths = load_counter(path)
        whole = path.endswith(".model")
        for batch in W.slices(batches, text):
            column = batch.column(text)
            cut = [[body or ""] if whole else list(parts(body or "", part)) for body in column.to_pylist()]
            owner = np.repeat(np.arange(len(cut)), [len(some) for some in cut])
            tokens = W.per_text(owner, len(cut), np.array(lengths([one for some in cut for one in some])))
            yield pa.record_batch([batch.column(key), pa.array(np.diff(W.texts(column).offset)), pa.array(tokens)],
                                  [key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
