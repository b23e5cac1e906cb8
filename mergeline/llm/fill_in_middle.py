"""Fill-in-the-middle training texts: documents whose middle part comes last.

A text is cut twice between words. Its three parts are then put in another order, each
behind a marker, so that a model learns to write what belongs between a given prefix
and suffix. All texts of a batch lie in one run of bytes; moving a part means adding
the same shift to the place of each of its bytes. The shifts are written down where
they change, summed up to places, and all bytes are scattered there at once. Gathering
from the same places restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the parts in each form, by their number in the text.
PARTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKERS = tuple(np.frombuffer(m.encode(), np.uint8) for m in (PREFIX, MIDDLE, SUFFIX))
_MARKER = len(PREFIX)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts in one run, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    run = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return run, bounds - bounds[0]


def _texts_from(run: np.ndarray, bounds: np.ndarray) -> pa.Array:
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(run))
    return texts.cast(pa.string()) if len(run) < 1 << 31 else texts


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about :data:`SLICE_BYTES` of ``column``, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]).cast(pa.int64()))
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        yield batch.slice(start)


def _places(lengths: np.ndarray, starts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every byte of the texts lies in the outputs, and every part's first byte.

    ``lengths`` has the bytes of the three parts of every text (a plain text is one
    part), ``starts`` where each output starts.
    """
    first = np.repeat(starts[:, None], 3, 1)
    for form, order in PARTS.items():
        rows, at = forms == form, starts[forms == form]
        for part in order:
            at = at + _MARKER
            first[rows, part] = at
            at = at + lengths[rows, part]
    in_text = np.cumsum(lengths) - lengths.ravel()
    # Places grow by one from byte to byte, except where a part with another shift begins.
    steps = np.ones(int(lengths.sum()) + 1, np.int64)
    shifts = first.ravel() - in_text
    shifts = np.where(lengths.ravel() > 0, shifts, 0)
    filled = np.flatnonzero(lengths.ravel())
    steps[in_text[filled]] += np.diff(shifts[filled], prepend=0)
    steps[0] -= 1
    return np.cumsum(steps, out=steps)[:-1], first


def _cut_words(run: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of all units, the number of units before each text, and units by text.

    A unit is a word with the white space before it; white space at the end of a text is
    a unit of its own.
    """
    space = _SPACE[run]
    last = np.zeros(len(run), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    ends = np.flatnonzero(last) + 1
    before = np.searchsorted(ends, bounds, "right")
    return ends, before[:-1], np.diff(before)


def _arranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    run, bounds = _bytes_of(batch["text"])
    ends, before, n = _cut_words(run, bounds)
    forms = np.asarray(batch["form"].to_pylist(), object)
    cuts = np.sort([np.asarray(batch[c]) % (n + 1) for c in ("first_cut", "second_cut")], 0)
    at = [np.where(k > 0, np.append(ends, 0)[before + k - 1], bounds[:-1]) for k in cuts]
    at = np.stack([bounds[:-1], *at, bounds[1:]], 1)
    lengths = np.diff(at, axis=1)
    moved = forms != "plain"
    lengths[~moved] = np.stack([np.diff(bounds), 0 * n, 0 * n], 1)[~moved]

    out_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) + 3 * _MARKER * moved)])
    places, first = _places(lengths, out_bounds[:-1], forms)
    out = np.empty(out_bounds[-1], np.uint8)
    out[places] = run
    for part, marker in enumerate(_MARKERS):
        out[first[moved, part, None] - _MARKER + np.arange(_MARKER)] = marker
    chars = np.concatenate([[0], np.cumsum((run & 0xC0) != 0x80)])
    counts = [pa.array(np.diff(chars[at], axis=1)[:, part], mask=~moved) for part in (0, 1)]
    return pa.RecordBatch.from_arrays(
        [batch["id"], pa.array(n, pa.int64()), batch["form"], _texts_from(out, out_bounds), *counts],
        ["id", "n", "form", "output", "prefix_chars", "middle_chars"],
    )


def _restored(batch: pa.RecordBatch) -> pa.RecordBatch:
    run, bounds = _bytes_of(batch["output"])
    forms, whole = np.asarray(batch["form"].to_pylist(), object), run.tobytes()
    lengths = np.stack([np.diff(bounds), 0 * bounds[1:], 0 * bounds[1:]], 1)
    for i in np.flatnonzero(forms != "plain"):
        order, start = PARTS[forms[i]], int(bounds[i])
        marks = [whole.index(_MARKERS[part].tobytes(), start, int(bounds[i + 1])) for part in order]
        for part, mark, end in zip(order, marks, [*marks[1:], int(bounds[i + 1])]):
            lengths[i, part] = end - mark - _MARKER
    places, _ = _places(lengths, bounds[:-1], forms)
    texts = _texts_from(run[places], np.concatenate([[0], np.cumsum(lengths.sum(1))]))
    return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "restored"])


def _draw(number: int, seed: int, doc_id: Column) -> Column:
    """One of eight independent 32-bit numbers that a document's id gives."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Every document as a training text, about ``percent`` of them with the middle last.

    Returns ``id_col``, ``n`` (the units that the text can be cut into), ``form``,
    ``output``, and ``prefix_chars`` and ``middle_chars`` (null if plain). A ``psm`` text
    gives prefix, suffix and middle; ``spm``, ``spm_percent`` of the rearranged ones,
    suffix, prefix and middle. Null and empty texts and those that hold a marker stay
    ``plain``. One row per input row; the cuts follow from id and ``seed``, so rows that
    repeat an id are cut alike, and so are all rows without one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    draws = [_draw(i, seed, F.col("id")) for i in range(4)]
    held = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | held | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("id", "text", form.alias("form"), draws[0].alias("first_cut"), draws[1].alias("second_cut"))
    id_type = rows.schema["id"].dataType.simpleString()
    arranged = rows.mapInArrow(
        lambda batches: map(_arranged, _slices(batches, "text")),
        f"id {id_type}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint",
    )
    return arranged.withColumnRenamed("id", id_col)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """``arranged`` with the text that each ``output`` was made of, as ``restored``.

    Only ``output`` and ``form`` are used. A null text comes back empty.
    """
    schema = arranged.select("*", F.lit("").alias("restored")).schema
    return arranged.mapInArrow(lambda batches: map(_restored, _slices(batches, "output")), schema)
