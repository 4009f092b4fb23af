"""Fill-in-the-middle training texts: a document's middle part moves to its end.

A text is cut into units, lines or characters, at two places that follow from
its id.  Lines are found as bytes and characters are counted as code points, so
each kind of place must turn into the other.  Only characters of more than one
byte matter for that: ``Multibyte`` keeps their places and the bytes that they
take beyond the first.  Stretches of ASCII between them need no entry, and a
text of ASCII alone has an empty index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybatch.llm import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_FEED = 10


class Multibyte:
    """Converts between byte places and code-point places of UTF-8 data."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)  # first bytes of characters that have more
        lead = data[self.at]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.before = np.concatenate([[0], np.cumsum(excess)])
        self.char_at = self.at - self.before[:-1]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        return places - self.before[np.searchsorted(self.at, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.before[np.searchsorted(self.char_at, places)]


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the id and the seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line ends, a last one without a line feed included, and the documents' offsets in lines."""
    full = offsets[1:][offsets[1:] > offsets[:-1]]
    ends = np.union1d(np.flatnonzero(data == LINE_FEED) + 1, full)
    return ends, np.searchsorted(ends, offsets, side="right")


def _cuts(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Per document the number of units, the two cuts in bytes, and the characters of prefix and middle."""
    index = Multibyte(data)
    if unit == "line":
        ends, bounds = _line_ends(data, offsets)
        n = np.diff(bounds)
        places = np.concatenate([[0], ends])
    else:
        bounds = index.to_chars(offsets)
        n = np.diff(bounds)
    units = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    if unit == "line":
        cuts = np.where(units > 0, places[bounds[:-1, None] + units], offsets[:-1, None])
    else:
        cuts = index.to_bytes(bounds[:-1, None] + units)
    chars = index.to_chars(np.column_stack([offsets[:-1], cuts]))
    return n, cuts, np.diff(chars, axis=1)


def fill_in_middle(
    documents: DataFrame, carry: list[str], seed: int = 7, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """Rearrange whole texts so that a model learns to fill a gap.

    With ``unit`` "line" a text is cut between lines, with "character" anywhere
    between code points.  ``percent`` of the documents are rearranged, and of
    those ``suffix_first_percent`` start with the suffix; the id decides.

    Returns one row per input row: ``document`` (the columns in ``carry``),
    ``text``, ``form``, ``n`` (units), ``prefix_chars`` and ``middle_chars``.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Empty and NULL texts, and texts that contain one of
    the marks, stay as they are: plain, without lengths.  Repeated rows are
    treated alike, and a NULL id draws as an empty one.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    drawn = draws(F.col("doc_id"), seed)
    form = (
        F.when((text == "") | marked | (F.get(drawn, F.lit(2)) % 100 >= percent), "plain")
        .when(F.get(drawn, F.lit(3)) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    source = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"), text.alias("text"), drawn.alias("drawn"), form.alias("form")
    )
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch.column("drawn").flatten().to_numpy().reshape(-1, 4)
            for first, last, data, offsets in texts.slices(batch.column("text")):
                forms = batch.column("form").slice(first, last - first)
                n, cuts, chars = _cuts(data, offsets, drawn[first:last], unit)
                raw, out = data.tobytes(), []
                for form, low, (one, two), high in zip(forms.to_pylist(), offsets[:-1], cuts, offsets[1:], strict=True):
                    if form == "plain":
                        out.append(raw[low:high])
                        continue
                    parts = [marks[0] + raw[low:one], marks[1] + raw[two:high], marks[2] + raw[one:two]]
                    if form == "spm":
                        parts[:2] = parts[1::-1]
                    out.append(b"".join(parts))
                plain = np.array([f == "plain" for f in forms.to_pylist()], dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("document").slice(first, last - first),
                        pa.array(out, pa.binary()).cast(pa.string()),
                        forms,
                        pa.array(n, pa.int64()),
                        *[pa.array(chars[:, i], pa.int64(), mask=plain) for i in (0, 1)],
                    ],
                    names=["document", "text", "form", "n", "prefix_chars", "middle_chars"],
                )

    fields = "text string, form string, n long, prefix_chars long, middle_chars long"
    return source.mapInArrow(rearrange, texts.with_document(source, fields))


def restore(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    tail = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    head = F.split_part(text, F.lit(MIDDLE), F.lit(1))

    def part(mark: str, other: str) -> Column:
        return F.split_part(F.split_part(head, F.lit(mark), F.lit(2)), F.lit(other), F.lit(1))

    whole = F.concat(part(PREFIX, SUFFIX), tail, part(SUFFIX, PREFIX))
    return F.when(form == "plain", text).otherwise(whole)
