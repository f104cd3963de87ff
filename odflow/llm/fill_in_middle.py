"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two places between words into prefix, middle and suffix, and
written with the middle last, behind marks that name the parts. The cuts and the
order depend on the document's id and a seed alone.

Each batch goes through one pipeline of ``pyarrow.compute`` steps: texts become
lists of units, the lists are flattened beside the number of the text each unit
is from, units are picked by the part they fall into, and every part's units are
put back into lists and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
BYTES_AT_ONCE = 4_000_000
# A word with the white space before it, or the white space at the end.
UNIT = rb"[\x09-\x0D\x20]*[^\x09-\x0D\x20]+|[\x09-\x0D\x20]+"
END = b"\xff"  # in no UTF-8 text


def _portions(batch: pa.RecordBatch):
    """``batch`` in slices of about ``BYTES_AT_ONCE`` of text, or one longer text."""
    size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(size // BYTES_AT_ONCE, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(size)]):
        yield batch.slice(start, stop - start)


def rearranged(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int, marks: tuple[str, str, str]) -> dict[str, pa.Array]:
    """Columns n, form, prefix_chars, middle_chars and output for texts given as bytes.

    The first two ``draws`` choose the cuts, the third whether the text is
    rearranged (``rate`` in 100) and the last whether the suffix comes first.
    """
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, rb"\0" + END), END)
    n = pc.list_value_length(units).to_numpy() - 1  # nothing follows the last end
    owner, values = pc.list_parent_indices(units), pc.list_flatten(units)
    starts = np.cumsum(n + 1) - (n + 1)
    ordinal = pc.subtract(pa.array(np.arange(len(values))), pc.take(pa.array(starts), owner))
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)

    def part(first: np.ndarray, stop: np.ndarray) -> pa.Array:
        inside = pc.and_(pc.greater_equal(ordinal, pc.take(pa.array(first), owner)), pc.less(ordinal, pc.take(pa.array(stop), owner)))
        offsets = np.concatenate([[0], np.cumsum(stop - first)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.filter(values, inside)), b"")

    prefix, middle, suffix = part(0 * n, cuts[0]), part(*cuts), part(cuts[1], n)
    p, s, m = (pa.scalar(mark.encode(), texts.type) for mark in marks)
    join = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar(b"", texts.type))
    plain = pc.or_(pc.equal(pc.binary_length(texts), 0), pa.array(draws[2] % 100 >= rate))
    for mark in marks:
        plain = pc.or_(plain, pc.match_substring(texts, mark.encode()))
    spm = pa.array(draws[3] % 100 < suffix_first)
    moved = pc.if_else(spm, join(s, suffix, p, prefix, m, middle), join(p, prefix, s, suffix, m, middle))
    chars = lambda part: pc.if_else(plain, None, pc.utf8_length(part.view(pa.string())).cast(pa.int64()))
    return {
        "n": pa.array(n.astype(np.int64)),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": chars(prefix),
        "middle_chars": chars(middle),
        "output": pc.if_else(plain, texts, moved),
    }


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs`` (doc_id, text).

    ``n`` is the number of units of the text. About ``rate`` in 100 texts are
    rearranged, ``suffix_first`` in 100 of them as suffix, prefix, middle
    (``form`` is ``spm``) and the others as prefix, suffix, middle (``psm``).
    Texts that are null, empty or contain a mark stay ``plain``, without the
    lengths of parts; null gives an empty output. Rows with the same doc_id are
    cut by the same draws; null counts as an id of its own. Other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"), *draws)

    def run(batches):
        for batch in batches:
            for some in _portions(batch):
                columns = rearranged(some.column("text"), [some.column(f"draw{i}").to_numpy() for i in range(4)], rate, suffix_first, marks)
                yield pa.RecordBatch.from_pydict({"doc_id": some.column("doc_id")} | columns)

    found = texts.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: str | Column, form: str | Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an output, from the output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    prefix_mark, suffix_mark, middle_mark = marks

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        """What follows the marks ``first``, ``second`` and the middle's."""
        at_second, at_middle = F.locate(second, output), F.locate(middle_mark, output)
        return (
            output.substr(F.lit(len(first) + 1), at_second - 1 - len(first)),
            output.substr(at_second + len(second), at_middle - at_second - len(second)),
            output.substr(at_middle + len(middle_mark), F.length(output)),
        )

    prefix, suffix, middle = parts(prefix_mark, suffix_mark)
    late_suffix, late_prefix, late_middle = parts(suffix_mark, prefix_mark)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, late_middle, late_suffix)).otherwise(output)
