"""Word splitting and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that one step of an Arrow-batched function works on at a time.
SLICE_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``slice_bytes`` of text.

    Yields the rows and their texts as UTF-8 bytes (NULL: empty), so a task's memory
    does not depend on how long the documents of a batch happen to be. A single text
    above the size forms its own run.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        start = size = 0
        held: list[bytes] = []
        for value in texts:
            raw = value.as_py() or b""
            if held and size + len(raw) > slice_bytes:
                yield batch.slice(start, len(held)), held
                start, size, held = start + len(held), 0, []
            held.append(raw)
            size += len(raw)
        if held:
            yield batch.slice(start, len(held)), held
