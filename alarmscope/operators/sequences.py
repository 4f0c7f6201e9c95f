"""Per-server ordered scans that stay parallel when one server is hot.

Rise detection, transitions, silence and out-of-order checks all need a
server's messages in order: the previous message, the next one, or a run
of increases.  A plain ``Window.partitionBy(server)`` would put every
message of a server into one task, and one server may send a third of all
messages.  These operators therefore cut the sequence of a busy server into
slices and scan in two levels:

1. a window over ``(server, slice)`` computes everything that is local to
   a slice;
2. a one-row-per-slice summary is scanned per server to carry values across
   slice borders.  Most servers have one slice, so it has little more rows
   than there are servers;
3. the carried values are joined back on ``(server, slice)``.  The rows are
   already partitioned on that key by step 1, so only the summary moves.

The number of rows in a slice only changes how work is spread, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A server with more rows than this gets as many slices as its rows fill.
ROWS_PER_SLICE = 1_000_000
SAMPLED_PER_SLICE = 16  # rows that tell where to cut
MAX_RANGES = 1000  # of one server, found by rank

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def _order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc(), *[F.col(c).asc() for c in tiebreak]]


def _cuts(rows: DataFrame, key: str, place: Column, rows_per_slice: int) -> DataFrame:
    """``_busy, _cuts, _parts``: the places that part each busy key's rows into slices of similar size.

    They are taken at even ranks from a sample of the rows.  Rows are sampled by
    their hash, so the cuts are the same whenever Spark computes them again.  A
    key has at most ``MAX_RANGES`` ranges; if those are still too large, each is
    parted into ``_parts`` of equal width.
    """
    one_in = max(1, int(rows_per_slice) // SAMPLED_PER_SLICE)
    of_key = Window.partitionBy("_busy")
    sample = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(one_in)) == 0).select(F.col(key).alias("_busy"), place.alias("_cut"))
    ranked = (
        sample.withColumn("_n", F.count(F.lit(1)).over(of_key))
        .withColumn("_before", F.row_number().over(of_key.orderBy("_cut")) - 1)
        .withColumn("_slices", F.ceil(F.col("_n") * one_in / int(rows_per_slice)))
        .withColumn("_ranges", F.least("_slices", F.lit(MAX_RANGES)))
    )
    return (
        ranked.where("_before > 0 and _before * _ranges div _n > (_before - 1) * _ranges div _n").groupBy("_busy")
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"), F.ceil(F.max("_slices") / MAX_RANGES).alias("_parts"))
    )


def _range_of(place: Column, cuts: Column) -> Column:
    """How many of the sorted ``cuts`` are not above ``place``, by bisection."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(MAX_RANGES.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= place, at + step).otherwise(at))


def _sliced(df: DataFrame, key: str, place: Column, rows_per_slice: int, distinct_rows: bool) -> DataFrame:
    """Rows with a key, with ``_slice`` and clustered by ``(key, _slice)``.

    ``place`` is the number that orders a key's rows.  Slices of a busy key hold
    similar numbers of rows even if most of them arrived in one burst; only rows
    of the very same place always stay together.  Only busy keys are broadcast, of
    which there are at most as many as all rows fill slices.  With ``distinct_rows``
    the input may hold identical copies of a row; they are dropped by an
    aggregate that combines map-side, and both the cuts and the rows read its
    one shuffle.
    """
    rows = df.where(F.col(key).isNotNull())
    if distinct_rows:
        rows = rows.dropDuplicates()
    busy = _cuts(rows, key, place, rows_per_slice)
    within = "(_place - get(_cuts, _range - 1)) div ((get(_cuts, _range) - get(_cuts, _range - 1)) div _parts + 1)"
    return (
        rows.withColumn("_place", place).join(F.broadcast(busy), F.col(key) == F.col("_busy"), "left")
        .withColumn("_range", F.when(F.col("_cuts").isNotNull(), _range_of(F.col("_place"), F.col("_cuts"))))
        .withColumn("_slice", F.coalesce(F.col("_range") * F.col("_parts") + F.coalesce(F.expr(within), F.lit(0)), F.lit(0)).cast("bigint"))
        .drop("_place", "_busy", "_cuts", "_parts", "_range").repartition(key, "_slice")
    )


def _join_back(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join per-slice carries onto the rows, which are partitioned on these columns already."""
    s = summary.withColumnRenamed(key, "_s_key").withColumnRenamed("_slice", "_s_slice")
    return rows.join(s, (rows[key] == s["_s_key"]) & (rows["_slice"] == s["_s_slice"]))


def with_rise_counts(
    df: DataFrame,
    key: str = "server_id",
    ts: str = "kafka_ts",
    tiebreak: Sequence[str] = ("kafka_partition", "kafka_offset", "topic"),
    value: str = "alarm_count",
    rows_per_slice: int = ROWS_PER_SLICE,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add the previous value and the length of the current run of rises.

    Rows are ordered per ``key`` by ``ts`` then ``tiebreak``.  Adds:

    * ``prev_value``: ``value`` of the key's previous row (NULL for its first);
    * ``rise_count``: 0 at the key's first row, then the previous
      ``rise_count`` + 1 when ``value`` is strictly greater than the previous
      row's, else 0;
    * ``run_start``: a struct ``(ts, *tiebreak, value)`` of the row where the
      current run began (the last row with ``rise_count`` 0).

    ``distinct_rows=True`` drops identical copies of a row first (see
    :func:`_sliced`).
    """
    order = _order(ts, tiebreak)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    w_run = w.rowsBetween(_UNBOUNDED, _CURRENT)
    ident = F.struct(*[F.col(c) for c in (ts, *tiebreak, value)])

    base = _sliced(df, key, F.unix_micros(ts), rows_per_slice, distinct_rows)
    rows = (
        base.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lprev", F.lag(value).over(w))
    )
    rises = F.coalesce(F.col(value) > F.col("_lprev"), F.lit(False))
    rows = (
        rows.withColumn("_lbreak", ~rises)
        .withColumn("_lastbreak", F.max(F.when(F.col("_lbreak"), F.col("_rn"))).over(w_run))
        .withColumn("_lstart", F.last(F.when(F.col("_lbreak"), ident), ignorenulls=True).over(w_run))
        .withColumn("_lr", F.col("_rn") - F.col("_lastbreak"))
    )

    # Within a slice, _lastbreak is the position of the last row that did not
    # rise over its predecessor (a slice's first row always counts as one),
    # so _rn - _lastbreak is the run length as seen inside the slice.  A
    # slice whose rows all rise ("full") and whose first row rises over the
    # previous slice's last value ("connects") continues that slice's run.
    # _grp numbers the chains of such slices; _g_last is the true run length
    # at the end of each slice: the chain head's own length plus the rows of
    # every continuing slice after it.
    ws = Window.partitionBy(key).orderBy("_slice")
    ws_run = ws.rowsBetween(_UNBOUNDED, _CURRENT)
    summary = (
        rows.groupBy(key, "_slice")
        .agg(
            F.count(F.lit(1)).alias("_m"),
            F.min_by(value, "_rn").alias("_first_value"),
            F.max_by(value, "_rn").alias("_last_value"),
            F.max_by("_lr", "_rn").alias("_lr_last"),
            F.max_by("_lstart", "_rn").alias("_start_last"),
        )
        .withColumn("_prev_last", F.lag("_last_value").over(ws))
        .withColumn("_connects", F.coalesce(F.col("_first_value") > F.col("_prev_last"), F.lit(False)))
        .withColumn("_full", F.col("_lr_last") == F.col("_m") - 1)
        .withColumn("_is_break", ~(F.col("_full") & F.col("_connects")))
        .withColumn("_grp", F.sum(F.col("_is_break").cast("bigint")).over(ws_run))
    )
    wg_run = Window.partitionBy(key, "_grp").orderBy("_slice").rowsBetween(_UNBOUNDED, _CURRENT)
    summary = (
        summary.withColumn(
            "_g_last",
            F.first("_lr_last").over(wg_run) + F.sum("_m").over(wg_run) - F.first("_m").over(wg_run),
        )
        .withColumn("_start_global", F.first("_start_last").over(wg_run))
        .withColumn("_g_prev", F.lag("_g_last").over(ws))
        .withColumn("_start_prev", F.lag("_start_global").over(ws))
        .select(key, "_slice", "_prev_last", "_connects", "_g_prev", "_start_prev")
    )

    joined = _join_back(rows, summary, key)
    carried = (F.col("_lastbreak") == 1) & F.col("_connects")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_lprev"), F.col("_prev_last")).alias("prev_value"),
        F.when(carried, F.col("_g_prev") + F.col("_rn"))
        .otherwise(F.col("_rn") - F.col("_lastbreak")).cast("bigint").alias("rise_count"),
        F.when(carried, F.col("_start_prev")).otherwise(F.col("_lstart")).alias("run_start"),
    )


def with_max_before(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: Sequence[str],
    value: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among the key's earlier rows."""
    w = Window.partitionBy(key, "_slice").orderBy(*_order(ts, tiebreak))
    rows = (
        _sliced(df, key, F.unix_micros(ts), rows_per_slice, distinct_rows)
        .withColumn("_lmax", F.max(value).over(w.rowsBetween(_UNBOUNDED, -1)))
    )
    ws_before = Window.partitionBy(key).orderBy("_slice").rowsBetween(_UNBOUNDED, -1)
    summary = (
        rows.groupBy(key, "_slice").agg(F.max(value).alias("_smax"))
        .withColumn("_max_prev_slices", F.max("_smax").over(ws_before))
        .select(key, "_slice", "_max_prev_slices")
    )
    return _join_back(rows, summary, key).select(
        *df.columns, F.greatest(F.col("_lmax"), F.col("_max_prev_slices")).alias("max_before"))


def with_sums_before(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: Sequence[str],
    values: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add, for each of ``values``, its sum over the key's earlier rows (``<value>_before``) and over all of them (``<value>_total``)."""
    earlier = Window.partitionBy(key, "_slice").orderBy(*_order(ts, tiebreak)).rowsBetween(_UNBOUNDED, -1)
    rows = _sliced(df, key, F.unix_micros(ts), rows_per_slice, False) \
        .select("*", *(F.sum(v).over(earlier).alias(f"_local_{v}") for v in values))
    of_key = Window.partitionBy(key)
    slices_before = of_key.orderBy("_slice").rowsBetween(_UNBOUNDED, -1)
    summary = rows.groupBy(key, "_slice").agg(*(F.sum(v).alias(v) for v in values)).select(
        key, "_slice", *(F.sum(v).over(slices_before).alias(f"_carried_{v}") for v in values),
        *(F.sum(v).over(of_key).alias(f"{v}_total") for v in values))
    before = lambda v: F.coalesce(f"_local_{v}", F.lit(0)) + F.coalesce(f"_carried_{v}", F.lit(0))
    return _join_back(rows, summary, key).select(
        *df.columns, *(before(v).alias(f"{v}_before") for v in values), *(f"{v}_total" for v in values))


def with_next_value(
    df: DataFrame,
    key: str,
    value: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    distinct_rows: bool = True,
) -> DataFrame:
    """Add ``next_value``: the key's next larger ``value``.

    ``value`` is a number (for example epoch milliseconds) used both as the
    order and as the slicing dimension.
    Equal ``(key, value)`` rows are merged first unless ``distinct_rows``
    is False (the caller guarantees they are distinct).
    """
    w = Window.partitionBy(key, "_slice").orderBy(value)
    rows = (
        _sliced(df.select(key, value), key, F.col(value), rows_per_slice, distinct_rows)
        .withColumn("_lnext", F.lead(value).over(w))
    )
    ws = Window.partitionBy(key).orderBy("_slice")
    summary = (
        rows.groupBy(key, "_slice").agg(F.min(value).alias("_sfirst"))
        .withColumn("_next_slice_first", F.lead("_sfirst").over(ws))
        .select(key, "_slice", "_next_slice_first")
    )
    return _join_back(rows, summary, key).select(
        key, value, F.coalesce(F.col("_lnext"), F.col("_next_slice_first")).alias("next_value"))


def largest_in_slices(df: DataFrame, key: str, value: str, rows_per_slice: int = ROWS_PER_SLICE) -> Column:
    """Scalar subquery: the largest ``value`` of ``df``, computed from the
    same sliced shuffle as :func:`with_next_value` so Spark reuses it.

    The row count rides along so Catalyst keeps the deduplication below
    (an aggregate of ``max`` alone would let it drop it, and the two
    plans would no longer share their shuffle).
    """
    sliced = _sliced(df.select(key, value), key, F.col(value), rows_per_slice, True)
    stats = sliced.agg(F.max(value).alias("_max"), F.count(F.lit(1)).alias("_rows"))
    return stats.select(F.when(F.col("_rows") > 0, F.col("_max"))).scalar()
