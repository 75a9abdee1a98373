"""Fill-in-the-middle training texts: documents cut in three at line ends, with the middle moved to the end.

Where a document is cut depends on its key and the seed alone.  A Fenwick tree
over blocks of the text holds how many lines end in a block and how many code
points it has.  A cut after so many lines descends the tree to its block, and
only that block is searched for the line end.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 4096
MARKS = ("<P>", "<S>", "<M>")
CUTS = ["n", "prefix_chars", "middle_chars"]


class LineTree:
    """Finds the end of any line of a UTF-8 text in code points."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.data, self.block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        self.ends = [0, *np.add.reduceat(self.data == 10, starts, dtype=np.int64).tolist()] if text else [0]
        self.chars = [0, *np.add.reduceat(self.data & 0xC0 != 0x80, starts, dtype=np.int64).tolist()] if text else [0]
        self.n_chars = sum(self.chars)
        self.n_lines = sum(self.ends) + (text[-1:] not in (b"", b"\n"))
        for node in range(1, len(self.ends)):  # every node adds itself to the next larger one that covers it
            over = node + (node & -node)
            if over < len(self.ends):
                self.ends[over] += self.ends[node]
                self.chars[over] += self.chars[node]

    def end_of(self, lines: int) -> int:
        """Code points in the first ``lines`` lines."""
        if lines == 0:
            return 0
        before, chars = 0, 0
        step = 1 << len(self.ends).bit_length()
        while step:
            node = before + step
            if node < len(self.ends) and self.ends[node] < lines:
                before = node
                lines -= self.ends[node]
                chars += self.chars[node]
            step >>= 1
        inside = self.data[before * self.block:(before + 1) * self.block]
        ends = np.flatnonzero(inside == 10)
        if lines > len(ends):  # the last line has no newline
            return self.n_chars
        return chars + int(np.count_nonzero(inside[:ends[lines - 1] + 1] & 0xC0 != 0x80))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in CUTS]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    rows = []
    for text, *draws in zip(texts.cast(pa.large_binary()), one.to_pylist(), other.to_pylist()):
        tree = LineTree(text.as_py())
        first, last = (tree.end_of(n) for n in sorted(draw % (tree.n_lines + 1) for draw in draws))
        rows.append((tree.n_lines, first, last - first))
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], CUTS)


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The document that a training text was made from."""
    part = F.split(output, "|".join(map(re.escape, marks)))
    prefix, suffix = (F.when(form == "psm", part[a]).otherwise(part[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every document.

    ``marks`` open the prefix, the suffix and the middle.  ``percent`` of the
    documents are rearranged, ``spm_percent`` of those with the suffix first
    (``spm``), the others with the prefix first (``psm``); the middle is always
    last.  The others stay as they are (``plain``, no cut), and so do empty texts
    and texts that contain a mark.  A missing text is empty, a missing key counts
    as an empty one.  Equal rows get equal results.  Columns named like an added
    one are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(body, F.lit(marks[0])) | F.contains(body, F.lit(marks[1])) | F.contains(body, F.lit(marks[2]))
    form = (F.when((body == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < spm_percent, "spm").otherwise("psm"))
    cuts = _cuts(body, draw[0], draw[1])
    first, size = cuts["prefix_chars"], cuts["middle_chars"]
    prefix = F.concat(F.lit(marks[0]), F.substring(body, F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(marks[2]), F.substring(body, (first + 1).cast("int"), size.cast("int")))
    suffix = F.concat(F.lit(marks[1]), F.substring(body, (first + size + 1).cast("int"), F.char_length(body)))
    output = F.when(form == "plain", body).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return docs.withColumns({"n": cuts["n"], "form": form, "prefix_chars": F.when(form != "plain", first),
                             "middle_chars": F.when(form != "plain", size), "output": output})
