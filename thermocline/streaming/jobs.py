"""Streaming jobs over a landing folder of reading (or line) files.

Each ``run_*`` function processes everything that has landed and stops; calling
it again with the same ``checkpoint`` resumes after the last committed
micro-batch, so a job can be stopped and restarted at any point. The matching
``*_result`` function reads the job's output table. Outputs are exactly-once:
append outputs use Spark's file sink (a committed-files log), update outputs and
multi-sink batches use epoch folders that a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermocline.functions.text import event_time_ok, java_split
from thermocline.operators import watermarks as WM
from thermocline.operators.projections import route_channels
from thermocline.operators.rolling import jumped, previous_value, rolling_min_by
from thermocline.operators.windows import delta_reducer
from thermocline.schema import LINE_SCHEMA, READING_SCHEMA, WORD_LINE_SCHEMA
from thermocline.sources.landing import parse_landing
from thermocline.sources.topic import parse_topic_readings, topic_lines
from thermocline.streaming import carried, core, processors


def _readings(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return core.read_folder(spark, source, READING_SCHEMA, max_files_per_trigger=max_files)


# --------------------------------------------------------------------------- append select

def run_append_select(spark: SparkSession, source: str, out: str, checkpoint: str,
                      sensor: str = "sensor_1", max_files: int | None = None) -> None:
    """Append every reading of ``sensor`` (exact id) as ``(seq, id, temperature)``."""
    s = _readings(spark, source, max_files).filter(F.col("id") == F.lit(sensor))
    w = s.select("seq", "id", "temperature").writeStream.outputMode("append").format("parquet").option("path", out)
    core.run_available(w, checkpoint)


def append_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- keyed counts

def run_group_count(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Readings per sensor id, as an update-mode stream of changed counts."""
    s = _readings(spark, source, max_files).filter(F.col("id").isNotNull())
    agg = s.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    core.run_available(agg.writeStream.outputMode("update").foreachBatch(core.epoch_writer(out)), checkpoint)


def group_count_result(spark: SparkSession, out: str) -> DataFrame:
    return core.latest_per_key(spark, out, ["id"]).select("id", "cnt")


def run_word_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Running word totals over a stream of text lines, updated per trigger."""
    lines = core.read_folder(spark, source, WORD_LINE_SCHEMA, max_files_per_trigger=max_files)
    words = lines.select(F.explode(java_split("line", " ")).alias("word"))
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    core.run_available(agg.writeStream.outputMode("update").foreachBatch(core.epoch_writer(out)), checkpoint)


def word_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return core.latest_per_key(spark, out, ["word"]).select("word", "count")


# --------------------------------------------------------------------------- idempotent upsert

def run_upsert(spark: SparkSession, source: str, out: str, checkpoint: str,
               max_files: int | None = None, before_commit: Callable[[int], None] | None = None,
               connect: Callable[[], object] | None = None, table: str = "sensor_temp") -> None:
    """Merge each micro-batch's latest temperature per sensor into the keyed table.

    Each batch writes its latest ``(id, temperature, arrived_at, seq)`` per id to
    its epoch folder; the table is the initial rows plus these updates, keeping
    the last arrival per id (see :func:`upsert_result`). A replayed batch rewrites
    the same folder with the same rows, so it changes nothing. With ``connect``
    each batch is also upserted into the relational table ``table``.
    """
    from thermocline.sinks import clients

    s = _readings(spark, source, max_files).filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
    epoch = core.epoch_writer(out, before_commit)

    def batch(df: DataFrame, epoch_id: int) -> None:
        last = F.max_by(F.struct("temperature", "arrived_at", "seq"), F.struct("arrived_at", "seq"))
        latest = df.groupBy("id").agg(last.alias("_l")).select("id", "_l.*")
        epoch(latest, epoch_id)
        if connect is not None:
            clients.merge_batch(latest, table, "id", "temperature", connect, f"{checkpoint}#{epoch_id}")

    core.run_available(s.writeStream.foreachBatch(batch), checkpoint)


def upsert_result(spark: SparkSession, initial: DataFrame, out: str) -> DataFrame:
    """The keyed table: initial rows merged with every batch's updates, last arrival wins."""
    base = initial.select("id", "temperature", F.lit(None).cast("timestamp").alias("arrived_at"),
                          F.lit(None).cast("long").alias("seq"))
    ups = core.read_epochs(spark, out).select("id", "temperature", "arrived_at", "seq")
    both = base.unionByName(ups)
    last = F.max_by(F.col("temperature"), F.struct(F.col("seq").isNotNull(), "arrived_at", "seq"))
    return both.groupBy("id").agg(last.alias("temperature"))


# --------------------------------------------------------------------------- side outputs

def run_side_channels(spark: SparkSession, source: str, out: str, checkpoint: str,
                      threshold: float = 30.0, max_files: int | None = None) -> None:
    """Route each batch once into the ``main`` and ``low-temp`` sinks."""
    s = _readings(spark, source, max_files)

    def batch(df: DataFrame, epoch_id: int) -> None:
        routed = route_channels(df, threshold).persist()
        try:
            for channel in ("main", "low-temp"):
                (routed.filter(F.col("channel") == channel).drop("channel")
                 .write.mode("overwrite").parquet(f"{out}/{channel}/epoch={epoch_id}"))
        finally:
            routed.unpersist()

    core.run_available(s.writeStream.foreachBatch(batch), checkpoint)


def side_channels_result(spark: SparkSession, out: str) -> DataFrame:
    parts = [core.read_epochs(spark, f"{out}/{c}").select("seq", F.lit(c).alias("channel"))
             for c in ("main", "low-temp")]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- prefixes in arrival order

#: One remembered reading per sensor.
REMEMBERED = "seq long, id string, temperature double, arrived_at timestamp"


def _continued(readings: DataFrame, out: str, checkpoint: str, name: str,
               advance: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], tuple[DataFrame, DataFrame]]) -> None:
    """Run ``advance`` over every micro-batch, with one earlier reading per sensor in front of its rows.

    It returns the reading of each sensor to remember, as a struct ``_r``, and the result, and may cache tables.
    What is remembered lies in the checkpoint folder. Rows of the result that belong to it are left out. The batch
    operators split a busy sensor's rows into chunks, so no task has to hold them all. Readings must arrive in
    order from one batch to the next.
    """
    rows = readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull()).select("seq", "id", "temperature", "arrived_at")

    def step(df: DataFrame, before: carried.Tables, keep: Callable[[DataFrame], DataFrame]) -> tuple[carried.Tables, carried.Tables]:
        remembered, result = advance(df.withColumn("_new", F.lit(True)).unionByName(before["remembered"].withColumn("_new", F.lit(False))), keep)
        return {"remembered": remembered.select("_r.seq", "id", "_r.temperature", "_r.arrived_at")}, {name: result.filter("_new").drop("_new")}

    carried.run(rows, out, checkpoint, {"remembered": REMEMBERED}, step)


def run_rolling_coldest(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Per arriving reading, the sensor's coldest reading so far (state: that reading)."""
    def advance(rows: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        rows = keep(rows)
        coldest = F.min_by(F.struct("seq", "temperature", "arrived_at"), F.struct("temperature", "arrived_at", "seq"))
        return rows.groupBy("id").agg(coldest.alias("_r")), rolling_min_by(rows, carry_cols=()).select(
            "seq", "id", F.col("min_row.seq").alias("min_seq"), F.col("min_row.v").alias("min_temperature"), "_new")

    _continued(_readings(spark, source, max_files), out, checkpoint, "coldest", advance)


def rolling_coldest_result(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/coldest").drop("epoch")


def run_jump_alert(spark: SparkSession, source: str, out: str, checkpoint: str, threshold: float = 10.0,
                   max_files: int | None = None) -> None:
    """Consecutive-jump alerts (state: each sensor's last reading).

    One pass finds both: only alerts and the last readings of each chunk are kept from it.
    """
    def advance(rows: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        found = keep(previous_value(rows, ends="_ends").filter(jumped(threshold) | F.col("_ends")))
        last = F.max_by(F.struct("seq", "temperature", "arrived_at"), F.struct("arrived_at", "seq"))
        return found.filter("_ends").groupBy("id").agg(last.alias("_r")), found.filter(jumped(threshold)).select(
            "seq", "id", "previous", F.col("temperature").alias("current"), "_new")

    _continued(_readings(spark, source, max_files), out, checkpoint, "alerts", advance)


def jump_alert_result(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/alerts").drop("epoch")


# --------------------------------------------------------------------------- stateful processors

def run_top_two(spark: SparkSession, source: str, out: str, checkpoint: str,
                max_files: int | None = None) -> None:
    """Each sensor's two highest temperatures in update mode (state: two values per sensor)."""
    core.use_rocksdb(spark)
    s = (_readings(spark, source, max_files)
         .filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
         .select("id", "seq", "temperature", "arrived_at"))
    out_df = s.groupBy("id").transformWithStateInPandas(
        processors.TopTwo(), "id string, temp double, rank int", "Update", "None")
    core.run_available(out_df.writeStream.outputMode("update").foreachBatch(core.epoch_writer(out)), checkpoint)


def top_two_result(spark: SparkSession, out: str) -> DataFrame:
    return core.latest_per_key(spark, out, ["id", "rank"]).select("id", "temp", F.col("rank").cast("int"))


def start_rise_alert(readings: DataFrame, out: str, checkpoint: str, interval_s: float = 10.0, every: str = "1 second") -> StreamingQuery:
    """Start rise alerts by the clock on the wall: they come in time also when no reading arrives.

    Timers are Spark's processing-time timers, kept in the state store with each sensor's last
    temperature. After a restart, those that fell due in between fire at once. A reading counts from
    the moment its micro-batch starts; the query looks for due timers ``every`` so often until stopped.
    """
    core.use_rocksdb(readings.sparkSession)
    s = (readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
         .select("id", "seq", "temperature", "arrived_at", F.lit(None).cast("long").alias("arrived_us")))
    alerts = s.groupBy("id").transformWithStateInPandas(
        processors.RiseAlert(int(interval_s * 1000), live=True), "id string, armed_us long, fired_us long", "Append", "ProcessingTime")
    w = alerts.select("id", F.timestamp_micros("armed_us").alias("armed_at"), F.timestamp_micros("fired_us").alias("fired_at")).writeStream
    return (w.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def run_rise_alert(spark: SparkSession, source: str, out: str, checkpoint: str, interval_s: float = 10.0,
                   max_files: int | None = None) -> None:
    """Rise alerts with timers in keyed state; the arrival clock drives the timers."""
    core.use_rocksdb(spark)
    s = (_readings(spark, source, max_files)
         .filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
         .select("id", "seq", "temperature", "arrived_at", F.unix_micros("arrived_at").alias("arrived_us"))
         .withWatermark("arrived_at", "0 seconds"))
    alerts = s.groupBy("id").transformWithStateInPandas(
        processors.RiseAlert(int(interval_s * 1000)), "id string, armed_us long, fired_us long",
        "Append", "EventTime")
    out_df = alerts.select("id", F.timestamp_micros("armed_us").alias("armed_at"),
                           F.timestamp_micros("fired_us").alias("fired_at"))
    core.run_available(out_df.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# --------------------------------------------------------------------------- sessions

def run_event_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, gap: str = "500 milliseconds",
                       delay: str = "1000 seconds", max_files: int | None = None) -> None:
    """Per-sensor event-time sessions emitted in append mode once the watermark closes them.

    Each session's rows are folded with the ``delta`` reducer in arrival order. Rows
    with an implausible event time are dropped first: one written in milliseconds
    would move the watermark so far ahead that all later rows counted as late.
    """
    s = (_readings(spark, source, max_files)
         .filter(F.col("id").isNotNull() & F.col("temperature").isNotNull() & event_time_ok("timestamp"))
         .withColumn("ts", F.timestamp_seconds("timestamp"))
         .withWatermark("ts", delay))
    rows = F.collect_list(F.struct("arrived_at", "seq", "timestamp", "temperature"))
    g = s.groupBy("id", F.session_window("ts", gap).alias("session")).agg(rows.alias("_rows"))
    ordered = F.array_sort("_rows")
    first = F.get(ordered, 0)
    folded = F.aggregate(F.slice(ordered, 2, F.size(ordered) - 1),
                         F.struct(first["timestamp"].alias("timestamp"), first["temperature"].alias("temperature")),
                         delta_reducer())
    res = g.select("id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
                   folded["timestamp"].alias("timestamp"), folded["temperature"].alias("temperature"))
    core.run_available(res.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# --------------------------------------------------------------------------- landing ingest

def run_landing_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Landed line files into the readings table and the quarantine, once per file."""
    lines = core.read_folder(spark, source, LINE_SCHEMA, max_files_per_trigger=max_files)

    def batch(df: DataFrame, epoch_id: int) -> None:
        valid, rejected = parse_landing(df)
        valid.write.mode("overwrite").parquet(f"{out}/readings/epoch={epoch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch_id}")

    core.run_available(lines.writeStream.foreachBatch(batch), checkpoint)


def landing_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/readings").select(
        "line_no", "id", "timestamp", "temperature", "file_name", "arrived_at")


# --------------------------------------------------------------------------- topics

def run_topic_lines(records: DataFrame, out: str, checkpoint: str) -> None:
    """A stream of topic records as text lines; the checkpoint holds the read positions."""
    core.run_available(topic_lines(records).writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def run_topic_readings(records: DataFrame, out: str, checkpoint: str) -> None:
    """A stream of topic records into the readings table and the quarantine, each record once."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        valid, rejected = parse_topic_readings(df)
        valid.write.mode("overwrite").parquet(f"{out}/readings/epoch={epoch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch_id}")

    core.run_available(records.writeStream.foreachBatch(batch), checkpoint)


def topic_readings_result(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/readings").drop("epoch")


# --------------------------------------------------------------------------- lateness

#: The state of a sensor's window: time of its last on-time row and their minimum, the minimum of all accepted rows and the
#: number of late ones, both also as they were before the batch, and whether it has fired (before, or now).
WINDOW_STATE = ("id string, window_start_us long, timestamp long, on_time_min double, lowest double, corrections long, "
                "lowest_before double, corrections_before long, fired boolean, fires boolean")


def run_late_windows(spark: SparkSession, source: str, out: str, checkpoint: str, size_s: int = 5,
                     delay_s: float = 1.0, lateness_s: int = 60, max_files: int | None = None) -> None:
    """Event-time windows with allowed lateness and a late output, as a checkpointed stream.

    Each micro-batch gives its rows the watermark in force when they arrived: the
    highest event time of earlier arrivals, of this batch or before, minus
    ``delay_s``. Rows are classified against their window: on time, late update, or
    too late (these go to the late output ``out/late``). A window fires once the
    watermark passes its end, fires again for every late update, and is forgotten
    ``lateness_s`` later. A batch reads the state that the one before it wrote to
    ``out/windows`` and writes its own, so the work of a batch does not grow with
    the stream's age, and a replayed batch repeats its results. Read the firings
    with :func:`late_windows_result`.
    """
    _late_windows(_readings(spark, source, max_files), out, checkpoint, size_s, delay_s, lateness_s)


def run_topic_windows(records: DataFrame, out: str, checkpoint: str, size_s: int = 5, delay_s: float = 1.0,
                      lateness_s: int = 60) -> None:
    """:func:`run_late_windows` over a stream of topic records, which arrive by time, partition and offset.

    The checkpoint holds the read positions. Read the table with :func:`window_table_result`.
    """
    valid, _ = parse_topic_readings(records)
    s = valid.select("id", "timestamp", "temperature", F.col("event_ts").alias("arrived_at"),
                     F.struct("partition", "offset").alias("seq"))
    _late_windows(s, out, checkpoint, size_s, delay_s, lateness_s, parsed=True)


def run_marker_windows(spark: SparkSession, source: str, out: str, checkpoint: str, marker: str = "sensor_1", size_s: int = 5,
                       delay_s: float = 60.0, max_files: int | None = None) -> None:
    """Windows of all sensors that only the readings of ``marker`` close.

    The watermark is the highest event time that the marker has sent so far minus ``delay_s``, and
    there is none before its first reading. Rows that come after their window has closed go to the
    late output. Read the closed windows with :func:`closed_windows_result`.
    """
    _late_windows(_readings(spark, source, max_files), out, checkpoint, size_s, delay_s, 0, marker)


def _late_windows(readings: DataFrame, out: str, checkpoint: str, size_s: int, delay_s: float, lateness_s: int,
                  marker: str | None = None, parsed: bool = False) -> None:
    """``parsed`` readings are cached, as each pass over a batch would parse them again."""
    spark = readings.sparkSession
    size_us, delay_us, lateness_us = size_s * WM.MICROS, int(delay_s * WM.MICROS), lateness_s * WM.MICROS
    s = readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull() & event_time_ok("timestamp"))
    keys = ["id", "window_start_us"]
    last = F.col("window_start_us") + F.lit(size_us - 1000)

    def batch(df: DataFrame, epoch_id: int) -> None:
        kept: list[DataFrame] = []

        def keep(table: DataFrame) -> DataFrame:
            kept.append(table.drop("arrived_at").persist())
            return kept[-1]

        df = df.persist() if parsed else df
        newest, state = None, spark.createDataFrame([], WINDOW_STATE)
        if epoch_id > 0:
            newest = spark.read.parquet(f"{out}/watermark/epoch={epoch_id - 1}").first()[0]
            state = spark.read.schema(WINDOW_STATE).parquet(f"{out}/windows/epoch={epoch_id - 1}")
        ev = WM.seconds_to_micros("timestamp")
        moves = None if marker is None else F.col("id") == marker
        x = WM.arrival_watermark(df, ev, delay_us, advances=moves, position="position", keep=keep)
        if newest is not None:
            x = x.withColumn("watermark_us", F.greatest(F.col("watermark_us"), F.lit(newest - delay_us)))
            state = state.filter(last + F.lit(lateness_us) > F.lit(newest - delay_us))
        x = WM.classify_lateness(x, ev, size_us, lateness_us).drop("watermark_us")
        try:
            x.filter(F.col("class") == WM.TOO_LATE).select(
                "seq", "id", "timestamp", "temperature",
                F.timestamp_micros("window_start_us").alias("window_start")).write.mode("overwrite").parquet(
                f"{out}/late/epoch={epoch_id}")
            seen = [t for t in (newest, x.agg(F.max(ev if moves is None else F.when(moves, ev))).first()[0]) if t is not None]
            newest = max(seen, default=None)
            accepted = x.filter(F.col("class") != WM.TOO_LATE)
            passed = F.lit(False) if newest is None else last <= F.lit(newest - delay_us)
            _window_state(state, accepted, keys, passed).write.mode("overwrite").parquet(f"{out}/windows/epoch={epoch_id}")
            now = spark.read.schema(WINDOW_STATE).parquet(f"{out}/windows/epoch={epoch_id}")
            (_first_firings(now.filter("fires")).unionByName(_corrections(now, accepted, keys))
             .write.mode("overwrite").parquet(f"{out}/firings/epoch={epoch_id}"))
            spark.createDataFrame([(newest,)], "max_event_us long").write.mode("overwrite").parquet(
                f"{out}/watermark/epoch={epoch_id}")
        finally:
            for table in kept:
                table.unpersist()
            if parsed:
                df.unpersist()

    core.run_available(s.writeStream.foreachBatch(batch), checkpoint)


def _window_state(state: DataFrame, accepted: DataFrame, keys: list[str], passed: Column) -> DataFrame:
    """The windows' state after a batch; those whose end the watermark has ``passed`` have fired.

    Old windows and new rows are aggregated together, by number and not by a struct of the arrival, so Spark
    neither sorts the rows nor shuffles them twice.
    """
    on_time = F.col("class") == WM.ON_TIME
    old = state.withColumns({"lowest_before": F.col("lowest"), "corrections_before": F.col("corrections"),
                             "position": F.when(F.col("on_time_min").isNotNull(), F.lit(0).cast("long"))}).drop("fires")
    new = accepted.select(
        *keys, "timestamp", F.when(on_time, F.col("temperature")).alias("on_time_min"), F.col("temperature").alias("lowest"),
        (~on_time).cast("long").alias("corrections"), F.lit(None).cast("double").alias("lowest_before"),
        F.lit(None).cast("long").alias("corrections_before"), F.lit(False).alias("fired"),
        F.when(on_time, F.col("position")).alias("position"))
    both = old.unionByName(new).groupBy(*keys).agg(
        F.max_by("timestamp", "position").alias("timestamp"), F.min("on_time_min").alias("on_time_min"),
        F.min("lowest").alias("lowest"), F.sum("corrections").alias("corrections"), F.max("lowest_before").alias("lowest_before"),
        F.max("corrections_before").alias("corrections_before"), F.max("fired").alias("fired"))
    return both.withColumns({"fired": F.col("fired") | passed,
                             "fires": ~F.col("fired") & passed & F.col("on_time_min").isNotNull()})


def _first_firings(windows: DataFrame) -> DataFrame:
    return windows.select("id", "window_start_us", F.lit(0).alias("firing"), "timestamp", F.col("on_time_min").alias("temperature"))


def _corrections(windows: DataFrame, accepted: DataFrame, keys: list[str]) -> DataFrame:
    """One firing per late update of a batch: its time and the minimum of all rows accepted until then.

    The watermark never falls, so a window's on-time rows all come before its late ones, and only these
    have to be put in order.
    """
    order = Window.partitionBy(*keys).orderBy("position")
    late = accepted.filter(F.col("class") == WM.LATE_UPDATE).select(
        *keys, F.row_number().over(order).alias("_n"), F.col("timestamp").alias("_time"),
        F.min("temperature").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_low"))
    return late.join(windows.filter("corrections > 0"), keys).select(
        *keys, (F.col("_n") + F.coalesce("corrections_before", F.lit(0))).cast("int").alias("firing"), F.col("_time").alias("timestamp"),
        F.least("_low", "on_time_min", "lowest_before").alias("temperature"))


def late_windows_result(spark: SparkSession, out: str, size_s: int = 5) -> DataFrame:
    """Window results (firing 0 on time, then one per late row) of :func:`run_late_windows`.

    Windows that wait for the watermark are included with the rows they have so far.
    """
    windows = core.read_epochs(spark, f"{out}/windows")
    newest = windows.agg(F.max("epoch")).first()[0]
    waiting = windows.filter((F.col("epoch") == F.lit(newest)) & ~F.col("fired"))
    firings = core.read_epochs(spark, f"{out}/firings").drop("epoch").unionByName(_first_firings(waiting))
    return firings.select("id", F.timestamp_micros("window_start_us").alias("window_start"),
                          F.timestamp_micros(F.col("window_start_us") + size_s * WM.MICROS).alias("window_end"),
                          "firing", "timestamp", "temperature")


def closed_windows_result(spark: SparkSession, out: str, size_s: int = 5) -> DataFrame:
    """The windows that the watermark has closed, once each."""
    return core.read_epochs(spark, f"{out}/firings").select(
        "id", F.timestamp_micros("window_start_us").alias("window_start"),
        F.timestamp_micros(F.col("window_start_us") + size_s * WM.MICROS).alias("window_end"), "timestamp", "temperature")


def window_table_result(spark: SparkSession, out: str, size_s: int = 5) -> DataFrame:
    """One row per sensor and window: its last firing, so with all corrections so far."""
    last = F.max_by(F.struct("timestamp", "temperature"), "firing")
    return (late_windows_result(spark, out, size_s).groupBy("id", "window_start", "window_end").agg(last.alias("_w"))
            .select("id", "window_start", "window_end", "_w.timestamp", "_w.temperature"))


def late_rows_result(spark: SparkSession, out: str) -> DataFrame:
    """The late output of :func:`run_late_windows`."""
    return core.read_epochs(spark, f"{out}/late").drop("epoch")


# --------------------------------------------------------------------------- keyed state and timers

def run_keyed_state(spark: SparkSession, source: str, out: str, checkpoint: str, marker: str = "sensor_1",
                    max_files: int | None = None) -> None:
    """The state-demo reduce as a stream: readings pass through; state stays in the checkpoint."""
    core.use_rocksdb(spark)
    s = (_readings(spark, source, max_files)
         .filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
         .select("id", "seq", "timestamp", "temperature", "arrived_at"))
    out_df = s.groupBy("id").transformWithStateInPandas(
        processors.KeyedStateDemo(marker), "seq long, id string, timestamp long, temperature double",
        "Append", "None")
    core.run_available(out_df.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def keyed_state_result(spark: SparkSession, checkpoint: str, marker: str = "sensor_1") -> DataFrame:
    """The final keyed state read from the checkpoint with the state data source."""
    def var(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    count = var("count").select(F.col("key.id").alias("id"), F.col("value.n").alias("readings"))
    value = var("value").select(F.col("key.id").alias("id"), F.col("value.v").alias("value_state"))
    entries = (var("entries").filter(F.col("user_map_key.k") == marker)
               .select(F.col("key.id").alias("id"), F.col("user_map_value.v").alias(f"map_{marker}")))
    reduced = var("reduced").select(F.col("key.id").alias("id"),
                                    F.col("value.timestamp").alias("reduced_timestamp"),
                                    F.col("value.temperature").alias("reduced_temperature"))
    return (count.join(value, "id", "left").join(entries, "id", "left").join(reduced, "id", "left")
            .select("id", "readings", "value_state", f"map_{marker}", "reduced_timestamp", "reduced_temperature"))


def run_event_timers(spark: SparkSession, source: str, out: str, checkpoint: str, delay_s: float = 1.0,
                     max_files: int | None = None) -> None:
    """Every reading's id to the side output, and one event-time timer per (id, time + ``delay_s``).

    Keyed state remembers each timer for good, so setting it again does nothing, even after it
    has fired. The watermark is the highest event time so far; a timer waits in ``out/pending``
    until the watermark reaches it. State is keyed by id and time, which spreads a busy sensor
    over all tasks. ``delay_s`` must be above zero: then the newest timer always waits, and the
    watermark can be told from it.
    """
    core.use_rocksdb(spark)
    delay_us = int(delay_s * WM.MICROS)
    s = _readings(spark, source, max_files).filter(F.col("id").isNotNull() & event_time_ok("timestamp"))
    side = s.select("seq", "id").writeStream.outputMode("append").format("parquet").option("path", f"{out}/side")
    core.run_available(side, f"{checkpoint}/side")
    first_set = s.select("id", (WM.seconds_to_micros("timestamp") + F.lit(delay_us)).alias("fire_us")).dropDuplicates()

    def batch(df: DataFrame, epoch_id: int) -> None:
        if epoch_id > 0:
            df = df.unionByName(spark.read.schema(df.schema).parquet(f"{out}/pending/epoch={epoch_id - 1}"))
        timers = df.persist()
        try:
            newest = timers.agg(F.max("fire_us")).first()[0] or 0
            due = F.col("fire_us") <= F.lit(newest - delay_us)
            timers.filter(due).write.mode("overwrite").parquet(f"{out}/fired/epoch={epoch_id}")
            timers.filter(~due).write.mode("overwrite").parquet(f"{out}/pending/epoch={epoch_id}")
        finally:
            timers.unpersist()

    core.run_available(first_set.writeStream.outputMode("append").foreachBatch(batch), f"{checkpoint}/timers")


def event_timers_result(spark: SparkSession, out: str) -> DataFrame:
    """Side output and timers of :func:`run_event_timers` once the input has ended, when all that wait fire."""
    pending = core.read_epochs(spark, f"{out}/pending")
    newest = pending.agg(F.max("epoch")).first()[0]
    timers = core.read_epochs(spark, f"{out}/fired").unionByName(pending.filter(F.col("epoch") == F.lit(newest)))
    side = spark.read.parquet(f"{out}/side").select(
        F.lit("side").alias("channel"), "seq", "id", F.lit(None).cast("timestamp").alias("fire_time"))
    return side.unionByName(timers.select(F.lit("timer").alias("channel"), F.lit(None).cast("long").alias("seq"), "id",
                                          F.timestamp_micros("fire_us").alias("fire_time")))
