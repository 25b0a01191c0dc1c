"""Keyed jobs over unbounded input that continue across micro-batches and restarts.

Each ``run_*`` function processes what is available and stops; called again with the same
``checkpoint`` it goes on from there, and the result does not depend on where batches end. The
matching function without ``run_`` reads the result. Readings must arrive in order from one batch
to the next; inside a batch they are ordered here.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions import udf as U
from thermocline.functions.text import csv_field, double_text, event_time_ok, with_reading
from thermocline.operators import watermarks as WM
from thermocline.operators.alerts import Step
from thermocline.operators.rolling import running_occurrences
from thermocline.operators.windows import last_rows, row_blocks
from thermocline.plans.ingest import LANDING_CSV_INGEST_SQL
from thermocline.plans.words import tokens
from thermocline.sources.landing import parse_landing
from thermocline.sources.topic import parse_topic_readings
from thermocline.streaming import carried, core

#: Arrival order of topic records.
TOPIC_ORDER = ("event_ts", "partition", "offset")
Broker = tuple[str, str] | None


def csv_message(*columns: Column) -> Column:
    """A CSV line of strings, numbers and doubles."""
    return F.concat_ws(",", *columns).alias("value")


# --------------------------------------------------------------------------- counts by current value

DEGREE_STATE = "id string, degree long, arrived_at timestamp, seq long"
DEGREE_COUNTS = "degree long, sensors long"


def run_sensors_per_degree(readings: DataFrame, out: str, checkpoint: str, before_commit: Callable[[int], None] | None = None) -> None:
    """A live count of the sensors at each whole degree.

    The degree of each sensor is remembered. When it changes, the batch puts out a retraction (-1)
    of the old degree and an addition (+1) of the new one, and applies both to the table of counts.
    """
    finite = F.abs("temperature") < float("inf")  # also false for null; NaN counts as larger
    rows = readings.filter(F.col("id").isNotNull() & finite).select("id", F.floor("temperature").alias("degree"), "arrived_at", "seq")

    def step(df: DataFrame, before: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        arrival = F.struct("arrived_at", "seq")
        last = df.groupBy("id").agg(F.max_by(F.struct("degree", "arrived_at", "seq"), arrival).alias("_new"))
        old = before["sensors"].select("id", F.struct("degree", "arrived_at", "seq").alias("_old"))
        both = keep(old.join(last, "id", "full_outer"))
        moved = both.filter(F.col("_new").isNotNull() & ~F.col("_new.degree").eqNullSafe(F.col("_old.degree")))
        change = F.filter(F.array(F.struct(F.col("_old.degree").alias("degree"), F.lit(-1).cast("long").alias("sensors")),
                                  F.struct(F.col("_new.degree").alias("degree"), F.lit(1).cast("long").alias("sensors"))),
                          lambda c: c["degree"].isNotNull())
        changes = keep(moved.select("id", F.explode(change).alias("_c")).select("id", "_c.*"))
        counts = before["counts"].unionByName(changes.select("degree", "sensors")).groupBy("degree").agg(F.sum("sensors").alias("sensors"))
        state = both.select("id", F.coalesce("_new", "_old").alias("_s")).select("id", "_s.*")
        return {"sensors": state, "counts": counts.filter("sensors <> 0")}, {"changes": changes}

    carried.run(rows, out, checkpoint, {"sensors": DEGREE_STATE, "counts": DEGREE_COUNTS}, step, before_commit=before_commit)


def sensors_per_degree(spark: SparkSession, checkpoint: str) -> DataFrame:
    return carried.handed_on(spark, checkpoint, "counts", DEGREE_COUNTS)


SENSORS_PER_DEGREE_SQL = """
SELECT degree, count(*) AS sensors FROM (
  SELECT CAST(floor(arg_max(temperature, {'a': arrived_at, 's': seq})) AS BIGINT) AS degree
  FROM readings WHERE id IS NOT NULL AND isfinite(temperature) GROUP BY id)
GROUP BY degree
"""


# --------------------------------------------------------------------------- row frames over event time

WAITING = "id string, timestamp long, temperature double, event_ts timestamp, partition int, offset long, done boolean"
EVENT_ORDER = ("timestamp", *TOPIC_ORDER)


def _trailing_means(rows: DataFrame, before: int) -> DataFrame:
    frame = last_rows(before)
    return (row_blocks(rows, before, order=EVENT_ORDER)
            .withColumn("cnt", F.count(F.lit(1)).over(frame)).withColumn("avg_temperature", F.avg("temperature").over(frame))
            .filter(~F.col("_copy")).drop("_n", "_block", "_copy"))


def _mean_messages(rows: DataFrame) -> DataFrame:
    text = csv_message(csv_field("id"), F.col("timestamp"), F.col("cnt"), double_text("avg_temperature"))
    return rows.select("partition", "offset", "id", "timestamp", "cnt", "avg_temperature", text)


def run_trailing_means(records: DataFrame, out: str, checkpoint: str, before: int = 2, delay_s: float = 1.0, broker: Broker = None) -> None:
    """For every reading of the topic the mean of it and the ``before`` ones before it in event time.

    A reading waits until the watermark, the highest event time so far minus ``delay_s``, has reached
    it, because an earlier one could still come. One that comes at or below the watermark is late and
    goes to ``out/late``. :func:`finish_trailing_means` ends the input.
    """
    delay_us = int(delay_s * WM.MICROS)
    valid, _ = parse_topic_readings(records)
    ev = WM.seconds_to_micros("timestamp")

    def step(df: DataFrame, state: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        newest = state["newest"].agg(F.max("event_us")).first()[0]
        x = keep(WM.arrival_watermark(keep(df), ev, delay_us, TOPIC_ORDER))
        seen = [t for t in (newest, x.agg(F.max(ev)).first()[0]) if t is not None]
        mark = F.greatest("watermark_us", F.lit(None if newest is None else newest - delay_us).cast("long"))
        late = F.coalesce(ev <= mark, F.lit(False))
        until = max(seen) - delay_us if seen else 0
        waiting = state["waiting"].unionByName(x.filter(~late).withColumn("done", F.lit(False)).select(*state["waiting"].columns))
        rows = keep(_trailing_means(waiting, before))
        due = ev <= F.lit(until)
        back = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in EVENT_ORDER])
        last = rows.filter(due).withColumn("_n", F.row_number().over(back)).filter(F.col("_n") <= before).withColumn("done", F.lit(True))
        columns = state["waiting"].columns
        after = {"waiting": rows.filter(~due).select(*columns).unionByName(last.select(*columns)),
                 "newest": df.sparkSession.createDataFrame([(max(seen),)] if seen else [], "event_us long")}
        return after, {"messages": _mean_messages(rows.filter(due & ~F.col("done"))),
                       "late": x.filter(late).select("partition", "offset", "id", "timestamp", "temperature")}

    carried.run(valid.filter(event_time_ok("timestamp")), out, checkpoint, {"waiting": WAITING, "newest": "event_us long"}, step, broker)


def finish_trailing_means(spark: SparkSession, out: str, checkpoint: str, before: int = 2, broker: Broker = None) -> None:
    """Put out the readings that still wait, once no more will come."""
    waiting = carried.handed_on(spark, checkpoint, "waiting", WAITING)
    path = f"{out}/messages/epoch={carried.last_epoch(spark, checkpoint) + 1}"
    _mean_messages(_trailing_means(waiting, before).filter("not done")).write.mode("overwrite").parquet(path)
    if broker:
        core.publish(spark, path, broker)


def trailing_means(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/messages").select("partition", "offset", "id", "timestamp", "cnt", "avg_temperature")


# --------------------------------------------------------------------------- count windows

RECENT = "id string, row_no long, timestamp long, temperature double"


def run_count_windows(lines: DataFrame, out: str, checkpoint: str, size: int = 10, slide: int = 2) -> None:
    """On every ``slide``-th reading of a sensor the minimum of its last ``size`` readings.

    With ``size`` equal to ``slide`` the windows follow each other without overlap. A sensor's last
    ``size`` - 1 readings are remembered, so windows go on across files and restarts, and a number of
    readings that does not fill a slide puts nothing out. Invalid lines go to ``out/quarantine``.
    """
    def step(df: DataFrame, state: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        valid, rejected = parse_landing(df)
        old = state["recent"].select("*", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("line_no"))
        both = old.unionByName(valid.select("id", F.lit(None).cast("long").alias("row_no"), "timestamp", "temperature", "arrived_at", "line_no"))
        order = Window.partitionBy("id").orderBy("arrived_at", "line_no", "row_no")  # remembered rows have no arrival and come first
        until = order.rowsBetween(Window.unboundedPreceding, 0)
        frame = order.rowsBetween(1 - size, 0)
        number = F.coalesce(F.max("row_no").over(until), F.lit(0)) + F.count("line_no").over(until)
        rows = keep(both.select("id", number.alias("_n"), "timestamp", "temperature", F.col("line_no").isNotNull().alias("_new"),
                                F.first("timestamp").over(frame).alias("_first"), F.min("temperature").over(frame).alias("_min")))
        back = Window.partitionBy("id").orderBy(F.col("_n").desc())
        recent = rows.withColumn("_back", F.row_number().over(back)).filter(F.col("_back") < max(size, 2))
        windows = rows.filter(F.col("_new") & (F.col("_n") % slide == 0))
        return ({"recent": recent.select("id", F.col("_n").alias("row_no"), "timestamp", "temperature")},
                {"windows": windows.select("id", F.col("_n").alias("row_no"), F.col("_first").alias("timestamp"), F.col("_min").alias("temperature")),
                 "quarantine": rejected})

    carried.run(lines, out, checkpoint, {"recent": RECENT}, step)


def count_windows(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/windows").drop("epoch")


RECENT_MINIMUM_SQL = LANDING_CSV_INGEST_SQL.replace("SELECT * FROM v", """
SELECT id, row_no, first_time AS "timestamp", low AS temperature FROM (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY arrived_at, line_no) AS row_no,
         first_value("timestamp") OVER w AS first_time, min(temperature) OVER w AS low
  FROM v WINDOW w AS (PARTITION BY id ORDER BY arrived_at, line_no ROWS 9 PRECEDING))
WHERE row_no % 2 = 0
""")


# --------------------------------------------------------------------------- hourly statistics

def run_hourly_rollup(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Each sensor's hourly statistics of landed lines, each reading counted once however often it was sent.

    Spark's streaming deduplication remembers the readings in its state store. Every batch puts out
    the statistics of its new readings by sensor and hour; :func:`hourly_rollup` merges them, so late
    files correct earlier hours. Invalid lines and implausible times go to ``out/quarantine``.
    """
    core.use_rocksdb(lines.sparkSession)
    parsed = with_reading(lines, "_r", "line")
    good = F.coalesce(event_time_ok("_r.timestamp"), F.lit(False))
    core.run_available(parsed.filter(~good).drop("_r").writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{checkpoint}/quarantine")
    new = parsed.filter(good).select("_r.id", "_r.timestamp", (F.col("_r.temperature") + 0.0).alias("temperature")).dropDuplicates()
    write = core.epoch_writer(f"{out}/hours")

    def batch(df: DataFrame, epoch: int) -> None:
        t = F.col("temperature")
        write(df.groupBy("id", F.floor(F.col("timestamp") / 3600).alias("_hour")).agg(
            F.count(t).alias("n"), F.min(t).alias("low"), F.max(t).alias("high"), F.sum(t).alias("total")), epoch)

    core.run_available(new.writeStream.foreachBatch(batch), f"{checkpoint}/hours")


def hourly_rollup(spark: SparkSession, out: str) -> DataFrame:
    """One row per sensor and hour with all readings so far."""
    return core.read_epochs(spark, f"{out}/hours").groupBy("id", "_hour").agg(
        F.sum("n").alias("readings"), F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature"), F.sum("total").alias("_total")).select(
        "id", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "readings", "min_temperature", "max_temperature",
        (F.col("_total") / F.col("readings")).alias("avg_temperature"))


HOURLY_ROLLUP_SQL = LANDING_CSV_INGEST_SQL.replace("SELECT * FROM v", """
SELECT id, make_timestamp("timestamp" // 3600 * 3600000000) AS hour, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM (SELECT DISTINCT id, "timestamp", temperature FROM v WHERE "timestamp" >= 946684800 AND "timestamp" < 4102444800)
GROUP BY id, hour
""")


# --------------------------------------------------------------------------- running word counts

def run_running_words(lines: DataFrame, out: str, checkpoint: str, order: str = "line_no") -> None:
    """For every word the number of times it has been seen so far, over lines arriving by ``order``."""
    def step(df: DataFrame, state: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        words = keep(tokens(df, keep=(order,)))
        before = state["totals"].withColumnRenamed("count", "_before")
        counted = running_occurrences(words, "word", (order, "position")).join(before, "word", "left")
        totals = state["totals"].unionByName(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")))
        return ({"totals": totals.groupBy("word").agg(F.sum("count").alias("count"))},
                {"words": counted.select(order, "position", "word", (F.col("running_count") + F.coalesce("_before", F.lit(0))).alias("running_count"))})

    carried.run(lines, out, checkpoint, {"totals": "word string, count long"}, step)


def running_words(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/words").drop("epoch")


# --------------------------------------------------------------------------- user steps

def run_steps(rows: DataFrame, out: str, checkpoint: str, step: Step, output_schema: str, key: str = "id", clock: str = "event_ts",
              order: Sequence[str] = TOPIC_ORDER, expiry_s: float | None = None, message: Column | None = None, broker: Broker = None) -> None:
    """Run a user's step function over every key's rows, with its state kept between batches.

    ``step(row, state)`` returns output tuples and the new state, which may be any object that can be
    pickled; state None means none. State is dropped once ``clock`` has moved on by ``expiry_s``
    since the key's last row; a row that comes then finds None. A key's rows pass through one task
    in ``order``, of which only the current one and the state are held.
    """
    names = [f.split()[0].strip("`") for f in output_schema.split(",")]
    key_type = rows.schema[key].dataType.simpleString()
    expiry_us = None if expiry_s is None else int(expiry_s * WM.MICROS)
    state_schema = f"_key {key_type}, _last long, _state binary"
    columns = [*names, "_key", "_last", "_state"]

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last, state = None, None, None
        for pdf in batches:
            out_rows: list[tuple] = []
            for row in pdf.to_dict("records"):
                clock_us, stored, k = row.pop("_clock"), row.pop("_state"), row[key]
                if k != current:
                    if state is not None:
                        out_rows.append((*[None] * len(names), current, last, pickle.dumps(state)))
                    current, last, state = k, None, None
                if stored is not None:
                    state = pickle.loads(stored)
                else:
                    if expiry_us is not None and last is not None and clock_us - last >= expiry_us:
                        state = None
                    emitted, state = step(row, state)
                    out_rows.extend((*e, None, None, None) for e in emitted)
                last = clock_us
            if out_rows:
                yield pd.DataFrame(out_rows, columns=columns, dtype=object)
        if state is not None:
            yield pd.DataFrame([(*[None] * len(names), current, last, pickle.dumps(state))], columns=columns, dtype=object)

    def one(df: DataFrame, before: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        new = df.filter(F.col(key).isNotNull()).withColumn("_clock", F.unix_micros(clock)).withColumn("_state", F.lit(None).cast("binary"))
        old = before["states"].select(F.col("_key").alias(key), F.col("_last").alias("_clock"), "_state")
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        both = old.unionByName(new, allowMissingColumns=True).repartition(n, key).sortWithinPartitions(key, F.col("_state").isNull(), *order)
        result = keep(both.select(*new.columns).mapInPandas(advance, f"{output_schema}, {state_schema}"))
        states = result.filter("_state is not null").select("_key", "_last", "_state")
        if expiry_us is not None:
            now = states.agg(F.max("_last")).first()[0]
            states = states.filter(F.col("_last") > F.lit((now or 0) - expiry_us))
        emitted = result.filter("_state is null").select(*names)
        return {"states": states}, {"messages": emitted.withColumn("value", message) if message is not None else emitted}

    carried.run(rows, out, checkpoint, {"states": state_schema}, one, broker)


def step_outputs(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/messages").drop("epoch", "value")


# --------------------------------------------------------------------------- user aggregates

def run_accumulators(rows: DataFrame, out: str, checkpoint: str, functions: dict[str, U.AggregateFunction], key: str = "id",
                     value: str = "temperature") -> None:
    """Keep the accumulators of user aggregate functions for every key, each merged with every batch's."""
    key_type = rows.schema[key].dataType.simpleString()

    def step(df: DataFrame, before: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        return {name: U.accumulators(df, key, value, fn, before[name]) for name, fn in functions.items()}, {}

    carried.run(rows, out, checkpoint, {name: U.accumulator_schema(key, key_type, fn) for name, fn in functions.items()}, step)


def accumulated(spark: SparkSession, checkpoint: str, name: str, fn: U.AggregateFunction, key: str = "id", key_type: str = "string") -> DataFrame:
    """Every key's accumulator of a function as the last batch left it."""
    return carried.handed_on(spark, checkpoint, name, U.accumulator_schema(key, key_type, fn))
