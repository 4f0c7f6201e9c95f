"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in three, and its parts are put behind the markers ``<P>``
(prefix), ``<S>`` (suffix) and ``<M>`` (middle), the middle last.  All texts of
a batch are rearranged at once: each part is moved by one distance, so an array
that holds only the changes of distance at the cuts gives, summed up, the new
place of every byte.  The way back gathers the bytes from those places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table
from alarmscope.llm.words import parts

MARKERS = (b"<P>", b"<S>", b"<M>")
SEED = 1
PLAIN_PERCENT = 10  # of texts that stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others that begin with their suffix
STRETCH = 1 << 20  # bytes whose places are computed at a time

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_FORMS = pa.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
_SIZE = len(MARKERS[0])


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, null ones empty, and where each text begins and the last ends."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _moved(data: np.ndarray, cuts: np.ndarray, distance: np.ndarray, size: int, back: bool, stretch: int = STRETCH) -> np.ndarray:
    """``data`` with each part from one of the ascending ``cuts`` to the next moved by its distance.

    With ``back``, ``data`` is such a result of ``size`` bytes less its markers
    and the bytes return to where they came from.
    """
    out = np.zeros(size, np.uint8)
    change, length = np.diff(distance, prepend=0), size if back else len(data)
    for at in range(0, length, stretch):  # so that places take little memory however long the texts are
        here = slice(*np.searchsorted(cuts, [at, at + stretch]))
        shift = np.zeros(min(stretch, length - at), np.int64)
        np.add.at(shift, cuts[here] - at, change[here])
        shift[0] += distance[here.start - 1] if here.start else 0
        place = np.arange(at, at + len(shift)) + np.cumsum(shift)
        if back:
            out[at: at + len(shift)] = data[place]
        else:
            out[place] = data[at: at + len(shift)]
    return out


def _text_array(data: np.ndarray, first: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(first[:-1], first[1:])], pa.binary()).cast(pa.string(), safe=False)


def _distances(first: np.ndarray, prefix: np.ndarray, middle: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far each text's prefix, middle and suffix move, where its markers go and where the new texts begin.

    ``prefix`` and ``middle`` are in bytes, ``form`` counts as in ``_FORMS``.
    """
    size, marked = np.diff(first), form > 0
    suffix, begins = size - prefix - middle, np.cumsum([0, *(size + 3 * _SIZE * marked)])
    spm, at = form == 2, begins[:-1]
    # New places of the markers of prefix, suffix and middle; each part follows its own.
    p = at + np.where(spm, _SIZE + suffix, 0)
    s = at + np.where(spm, 0, _SIZE + prefix)
    m = at + 2 * _SIZE + prefix + suffix
    starts = np.stack([first[:-1], first[:-1] + prefix, first[:-1] + prefix + middle], axis=1)
    moved = np.stack([p, m, s], axis=1) + _SIZE - starts
    moved[~marked] = (at - first[:-1])[~marked, None]
    return moved, np.stack([p, s, m], axis=1)[marked], begins


def rearranged(text: Column, first_cut: Column, second_cut: Column, plain: Column, suffix_first: Column) -> Column:
    """``n, form, prefix_chars, middle_chars, output`` of each text.

    The cuts are any numbers from 0: modulo the text's code points plus one,
    the smaller is where the prefix ends and the larger where the middle ends.
    A text stays as it is if ``plain`` says so, if it is empty or if it holds a
    marker itself, since the way back would be ambiguous.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, cut_a: pa.Array, cut_b: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
        done = []
        for i, j in parts(texts):
            data, first = _joined(texts[i:j])
            if i == j:
                continue
            # Places of the bytes that begin a code point.
            points = np.flatnonzero((data & 0xC0) != 0x80)
            before = np.searchsorted(points, first)
            n = np.diff(before)
            cuts = np.sort(np.stack([c[i:j].to_numpy(zero_copy_only=False) % (n + 1) for c in (cut_a, cut_b)]), axis=0)
            in_bytes = np.append(points, len(data))[before[:-1] + cuts]
            in_bytes = np.where(cuts == n, first[1:], in_bytes) - first[:-1]
            raw = data.tobytes()
            marked = np.array([any(raw.find(x, a, b) >= 0 for x in MARKERS) for a, b in zip(first[:-1], first[1:])])
            form = np.where((n == 0) | marked | plain[i:j].to_numpy(zero_copy_only=False), 0,
                            np.where(suffix_first[i:j].to_numpy(zero_copy_only=False), 2, 1))
            distance, markers, begins = _distances(first, in_bytes[0], in_bytes[1] - in_bytes[0], form)
            starts = np.stack([first[:-1], first[:-1] + in_bytes[0], first[:-1] + in_bytes[1]], axis=1)
            out = _moved(data, *_distinct_cuts(starts, distance, len(data)), begins[-1], back=False)
            for k, marker in enumerate(MARKERS):
                for offset, byte in enumerate(marker):
                    out[markers[:, k] + offset] = byte
            chars = lambda x: pa.array(x, pa.int64(), mask=form == 0)
            done.append(pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), _FORMS.take(pa.array(form)), chars(cuts[0]), chars(cuts[1] - cuts[0]), _text_array(out, begins)],
                ["n", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(done) if done else pa.array([], pa.struct(
            [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))

    return rearrange(text, first_cut, second_cut, plain, suffix_first)


def _distinct_cuts(starts: np.ndarray, distance: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts in ascending order with the distance that holds from there; empty parts have none."""
    starts, distance = starts.ravel(), distance.ravel()
    last = np.append(starts[1:], size) > starts
    return starts[last], distance[last]


def restored(output: Column, form: Column) -> Column:
    """The texts that :func:`rearranged` made ``output`` from."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        done = [pa.array([], pa.string())]
        for i, j in parts(outputs):
            data, first = _joined(outputs[i:j])
            form = np.array([[PLAIN, PREFIX_FIRST, SUFFIX_FIRST].index(f) for f in forms[i:j].to_pylist()], np.int64)
            raw, size = data.tobytes(), np.diff(first)
            at = np.array([[raw.find(x, a, b) for x in MARKERS] if f else [a] * 3
                           for f, a, b in zip(form, first[:-1], first[1:])], np.int64).reshape(-1, 3)
            prefix = np.where(form == 1, at[:, 1] - at[:, 0], at[:, 2] - at[:, 0]) - _SIZE
            middle = first[1:] - at[:, 2] - _SIZE
            prefix, middle = np.where(form > 0, prefix, size), np.where(form > 0, middle, 0)
            begins = np.cumsum([0, *(size - 3 * _SIZE * (form > 0))])
            distance, _, _ = _distances(begins, prefix, middle, form)
            starts = np.stack([begins[:-1], begins[:-1] + prefix, begins[:-1] + prefix + middle], axis=1)
            text = _moved(data, *_distinct_cuts(starts, distance, begins[-1]), begins[-1], back=True)
            done.append(_text_array(text, begins))
        return pa.concat_arrays(done)

    return restore(output, form)


def with_infilling(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``id_col, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    Cuts and form follow from ``seed`` and the id alone, so rows of one id and
    equal texts come out equal; a null id counts as an empty one and a null
    text as an empty text.  ``n`` counts code points.  Texts of any length are
    taken whole.  Other columns of ``docs`` are ignored, whatever their names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    parts_of = rearranged(F.col(text_col), draw(0), draw(1), draw(2) % 100 >= 100 - plain_percent, draw(3) % 100 < suffix_first_percent)
    return docs.select(F.col(id_col), parts_of.alias("p")).select(F.col(id_col), "p.*")


def infilling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of its new form and of the text restored from that."""
    done = with_infilling(read_corpus_table(spark, tables_dir, "documents"))
    return done.withColumn("restored", restored(F.col("output"), F.col("form"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
