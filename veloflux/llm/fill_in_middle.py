"""Fill-in-the-middle training texts: cut a text in three and move the middle to the end.

A model that reads prefix and suffix first learns to write what belongs between them. Texts are cut
between units (a run of the letters A-Z and a-z, or any other single character), and the pieces are marked:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it was

Cuts and forms are drawn from a hash of the document's id, so every run gives the same texts. All work on the texts is a
chain of Arrow compute functions per batch: units as lists, flattened with their parents, numbered,
sorted into roles, and joined again.

Defined results for odd input: a NULL text counts as empty; empty texts and texts that already hold a mark stay plain, so
``original_text`` always gives the text back; a NULL id draws like an empty one; repeated rows are documents of their own; an
empty table gives an empty table. Columns of the input whose names clash with those added here are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.storage import extended

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"
DRAWS = "draws_"
# A unit in UTF-8, and a byte that no UTF-8 text holds.
UNIT = rb"[A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC2-\xF4][\x80-\xBF]*"
BREAK = b"\xff"


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``documents`` with n (units), form, prefix_chars, middle_chars (code points; NULL if plain) and output, the new text.

    ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the others start with the suffix.
    """
    documents = documents.drop("n", "form", "prefix_chars", "middle_chars", "output", DRAWS)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in W.slices(batches):
            columns = {name: batch.column(name) for name in batch.schema.names}
            draws = columns.pop(DRAWS)
            yield pa.RecordBatch.from_pydict(columns | _rearranged(batch.column("text"), draws, plain_percent, spm_percent))

    return documents.select("*", _draws(seed).alias(DRAWS)).mapInArrow(transform, extended(documents, ADDED))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that a transformed one was made of."""

    def between(start: str, stop: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(stop), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def _draws(seed: int) -> Column:
    """Four numbers below 2**32: two cuts, plain or not, and which order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _remainder(values: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def _rearranged(texts: pa.Array, draws: pa.Array, plain_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    texts = pc.fill_null(texts, "").cast(pa.string())
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=b"\\0" + BREAK)
    lists = pc.split_pattern(marked, BREAK)
    # Every list ends with an empty element, what follows the last break.
    count = pc.subtract(pc.list_value_length(lists), 1).cast(pa.int64())
    parents = pc.list_parent_indices(lists).cast(pa.int64())
    units = pc.list_flatten(lists)
    numbers = pc.cumulative_sum(pa.repeat(pa.scalar(1, pa.int64()), len(units)), start=-1)
    ordinals = pc.subtract(numbers, pc.take(lists.offsets.cast(pa.int64()), parents))

    one, two, rest, order = (pc.list_element(draws, i) for i in range(4))
    one, two = _remainder(one, pc.add(count, 1)), _remainder(two, pc.add(count, 1))
    first, second = pc.min_element_wise(one, two), pc.max_element_wise(one, two)

    after_first = pc.greater_equal(ordinals, pc.take(first, parents))
    after_second = pc.greater_equal(ordinals, pc.take(second, parents))

    def joined(role: pa.Array, sizes: pa.Array) -> pa.Array:
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes).cast(pa.int32())])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, role)), b"").cast(pa.string())

    prefix = joined(pc.invert(after_first), first)
    middle = joined(pc.and_not(after_first, after_second), pc.subtract(second, first))
    suffix = joined(after_second, pc.add(pc.subtract(count, second), 1))

    held = pc.match_substring_regex(texts, "<[PSM]>")
    plain = pc.or_(pc.or_(pc.equal(count, 0), held), pc.greater_equal(_remainder(rest, 100), 100 - plain_percent))
    spm = pc.less(_remainder(order, 100), spm_percent)
    psm_text = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm_text = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    unknown = pa.scalar(None, pa.int64())
    return {
        "n": count,
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, unknown, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, unknown, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text)),
    }
