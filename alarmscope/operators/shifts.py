"""The moment at which a server's usual alarm level changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.operators import sequences

USUAL_COUNTS = (0, 8)  # alarms that a working collector reports
_DIGITS = 15
_STEPS = 3


def _exact(column: str) -> str:
    return f"cast({column} as decimal(38,0))"


def level_shifts(alerts: DataFrame, counts: tuple[int, int] = USUAL_COUNTS, rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """``server_id, shift_ts, messages, mean_before, mean_after, explained``: each server's best split in time.

    See :func:`best_splits`.  Counts outside ``counts`` are ignored.
    """
    usual = alerts.where(F.col("server_id").isNotNull() & F.col("alarm_count").between(*counts))
    return best_splits(usual.groupBy("server_id", "kafka_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum("alarm_count").alias("s"), F.sum(F.col("alarm_count") * F.col("alarm_count")).alias("q")), rows_per_slice)


def best_splits(instants: DataFrame, rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Per server, the split in time that leaves the smallest squared distance to the means before and after it.

    ``shift_ts`` is the first arrival after the split, ``explained`` the share of
    the squared distance to the overall mean that the split removes.  Servers
    whose level never changes have no row.  ``instants`` has, for each server and
    arrival time, the number ``n`` of messages, the sum ``s`` of their counts and
    the sum ``q`` of the squares.

    The best split has the largest s1 * s1 / n1 + s2 * s2 / n2 (sums and numbers of
    both parts).  These fractions are compared as whole numbers followed by 45
    decimal places, which tells any two apart for up to 200 billion messages of
    a server.  Of equal splits the earliest counts.
    """
    splits = sequences.with_sums_before(instants, "server_id", "kafka_ts", (), ["n", "s", "q"], rows_per_slice).where("n_before > 0") \
        .selectExpr("server_id", "kafka_ts", f"{_exact('n_before')} n1", f"{_exact('s_before')} s1", f"{_exact('n_total - n_before')} n2",
                    f"{_exact('s_total - s_before')} s2", f"{_exact('q_total')} q")
    places = splits.selectExpr("*", "s1 * s1 % n1 * n2 + s2 * s2 % n2 * n1 as rest", "n1 * n2 as below") \
        .selectExpr("*", "s1 * s1 div n1 + s2 * s2 div n2 + rest div below as whole", "rest % below as rest0")
    for i in range(_STEPS):
        more = f"rest{i} * {_exact(str(10 ** _DIGITS))}"
        places = places.selectExpr("*", f"{more} div below as places{i}", f"{more} % below as rest{i + 1}")
    order = F.struct("whole", *(f"places{i}" for i in range(_STEPS)), -F.unix_micros("kafka_ts"))
    best = places.groupBy("server_id").agg(F.max_by(F.struct("kafka_ts", "n1", "s1", "n2", "s2", "q"), order).alias("best")) \
        .select("server_id", "best.*").withColumn("apart", F.expr("s1 * n2 - s2 * n1"))
    number = lambda sql: F.expr(sql).cast("double")
    return best.where("apart <> 0").select(
        "server_id", F.col("kafka_ts").alias("shift_ts"), F.expr("n1 + n2").cast("long").alias("messages"),
        (number("s1") / number("n1")).alias("mean_before"), (number("s2") / number("n2")).alias("mean_after"),
        (number("apart") / number("n1") * number("apart") / number("n2") / number("(n1 + n2) * q - (s1 + s2) * (s1 + s2)")).alias("explained"))
