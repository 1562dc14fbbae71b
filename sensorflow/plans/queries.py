"""Batch queries over a folder of landed tables, one function per query.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.

Jobs that publish, quarantine or commit write to the folder ``run`` and return what
was written. By default each call makes a new folder under the session's checkpoint
folder; called again with the same ``run``, a job finds its output and adds nothing.
The job stages they share live in ``sensorflow.plans.jobs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.parsing import door_payload, double_payload, int_payload
from sensorflow.operators import alerts as alert_ops
from sensorflow.operators import climate, clocks, doors, episodes, health, history, lateness, percentiles, readings, relations, series, updates, windows
from sensorflow.plans import jobs
from sensorflow.session import run_folder
from sensorflow.sources import offsets
from sensorflow.sources import records as record_sources
from sensorflow.sources.sinks import commit_after_read, committed, write_once

TEMPERATURE = "temperature_records"
CO2 = "co2_records"
WIRE = "wire_records"
COMMITS = "consumer_offsets"
ROUTES = "topic_routes"

WIRE_TOPICS = ("lab.co2", "lab.temperature")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return record_sources.read_records(spark, table_path(folder, name))


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return record_sources.read_wire(spark, table_path(folder, WIRE))


def _decoded(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """String records of one topic of the binary landing; copies are left to the jobs, which drop them."""
    return record_sources.decode_records(record_sources.subscribe(_wire(spark, folder), topic))


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, COMMITS))


def route(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(consumer topic, producer topic) of a route: job settings from the routes table."""
    row = (
        spark.read.parquet(table_path(folder, ROUTES))
        .where(F.col("route") == name)
        .select("consumer_topic", "producer_topic")
        .first()
    )
    if row is None:
        raise KeyError(f"no route named {name!r}")
    return row.consumer_topic, row.producer_topic


def _publish_alerts(alerts: DataFrame, producer: str, run: str | None) -> DataFrame:
    """Write alerts as messages in offset order per partition; each keeps where it came from."""
    messages = jobs.alert_messages(alerts.orderBy("partition", "offset"), producer, *jobs.ALERT_COLUMNS)
    return write_once(messages, f"{run or run_folder(alerts.sparkSession, 'alerts')}/messages")


def _publish_averages(averages: DataFrame, producer: str, run: str | None) -> DataFrame:
    """Write averages as messages; each keeps its window, count and average in ``result``."""
    messages = jobs.average_messages(averages, producer, F.struct(*jobs.AVERAGE_COLUMNS).alias("result"))
    return write_once(messages, f"{run or run_folder(averages.sparkSession, 'averages')}/messages")


def _publish_revisions(revisions: DataFrame, producer: str, run: str | None) -> DataFrame:
    """Write every revision of an average as a message, many for each window; ``result.is_last`` marks the final ones."""
    result = F.struct(*jobs.AVERAGE_COLUMNS, "is_last").alias("result")
    messages = jobs.average_messages(revisions, producer, result, shortest=False)
    return write_once(messages, f"{run or run_folder(revisions.sparkSession, 'averages')}/messages")


# --- sources -----------------------------------------------------------------


def topic_scan(spark: SparkSession, folder: str, topics: Sequence[str] = WIRE_TOPICS) -> DataFrame:
    """Subscribed topics of the binary landing as decoded string records."""
    return record_sources.topic_scan(_wire(spark, folder), topics)


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every consumer group resumes, per partition of the topics it commits to."""
    records = [_records(spark, folder, TEMPERATURE), _records(spark, folder, CO2), _wire(spark, folder)]
    return offsets.resume_positions(_commits(spark, folder), records)


def topic_scan_resume(
    spark: SparkSession, folder: str, group: str = "temp-rolling", run: str | None = None, commits: str | None = None
) -> DataFrame:
    """Records a restarted consumer group reads: those at or after its positions.

    They are written to ``records`` in the run folder, then the group's new positions
    to ``commits`` there, in the layout of the commit log. With another folder for
    ``commits`` that several runs share, each run starts where the one before ended.
    """
    run = run or run_folder(spark, "topic_scan_resume")
    own = commits or f"{run}/commits"
    log = _commits(spark, folder)
    log = log.unionByName(committed(spark, own).select(log.columns))
    tables = [_records(spark, folder, TEMPERATURE), _records(spark, folder, CO2)]
    positions = offsets.group_positions(log, tables, group)
    records = offsets.read_from_positions(tables[0].unionByName(tables[1]), positions)
    read = write_once(record_sources.distinct_records(records), f"{run}/records")
    commit_after_read(read, group, own)
    return read


# --- record cleaning ---------------------------------------------------------


def default_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature record with its grouping key (topic name for null keys)."""
    keyed = readings.default_key(_records(spark, folder, TEMPERATURE))
    return record_sources.distinct_records(keyed.select("topic", "partition", "offset", "key"))


def int_readings(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 records whose payload is a 32-bit integer, parsed."""
    records = record_sources.distinct_records(_records(spark, folder, CO2))
    return readings.int_readings(records).select("partition", "offset", "timestamp", "key", "reading")


def double_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature records whose payload parses as a double, parsed."""
    found = record_sources.distinct_records(jobs.temperature_readings(_records(spark, folder, TEMPERATURE)))
    return found.select("partition", "offset", "timestamp", "key", "reading")


def rejected_readings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Quarantine the records whose payload the jobs drop: CO2 by the integer rule, temperature by the decimal rule."""
    co2 = readings.rejected_readings(_records(spark, folder, CO2), "int")
    temp = readings.rejected_readings(_records(spark, folder, TEMPERATURE), "double")
    rejected = record_sources.distinct_records(co2.unionByName(temp)).select("topic", "partition", "offset", "key", "value")
    return write_once(rejected, f"{run or run_folder(spark, 'rejected_readings')}/quarantine")


# --- CO2 alerts --------------------------------------------------------------


def threshold_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct valid CO2 reading labelled yes (>= 700 ppm) or no."""
    states = jobs.co2_states(record_sources.distinct_records(_records(spark, folder, CO2)))
    return states.select(*jobs.ALERT_COLUMNS)


def initial_state(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid CO2 reading of each partition and its state."""
    states = jobs.co2_states(_records(spark, folder, CO2))
    return alert_ops.initial_state(states).select(*jobs.ALERT_COLUMNS)


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of CO2 state per partition in offset order; repeats suppressed."""
    states = jobs.co2_states(_records(spark, folder, CO2))
    return alert_ops.state_transitions(states).select(*jobs.ALERT_COLUMNS, "previous_state")


def co2_alerts(spark: SparkSession, folder: str, route_name: str = "co2", run: str | None = None) -> DataFrame:
    """The CO2 job: publish, per partition, the first valid reading's state and every change."""
    _, producer = route(spark, folder, route_name)
    return _publish_alerts(jobs.co2_alerts(_records(spark, folder, CO2)), producer, run).select(*jobs.ALERT_COLUMNS)


def alert_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Alert state each CO2 partition carries at the end of the input."""
    states = jobs.co2_states(_records(spark, folder, CO2))
    return alert_ops.alert_state_snapshot(states).select(*jobs.ALERT_COLUMNS, "alerts")


def co2_alerts_resumed(
    spark: SparkSession, folder: str, group: str = "co2-alerting", route_name: str = "co2", run: str | None = None
) -> DataFrame:
    """The CO2 job restarted at the group's committed positions with its state lost."""
    topic, producer = route(spark, folder, route_name)
    records = record_sources.subscribe(_records(spark, folder, CO2), topic)
    positions = offsets.group_positions(_commits(spark, folder), [records], group, [topic])
    alerts = jobs.co2_alerts(offsets.read_from_positions(records, positions))
    return _publish_alerts(alerts, producer, run).select(*jobs.ALERT_COLUMNS)


def co2_alerts_raw(spark: SparkSession, folder: str, topic: str = "lab.co2") -> DataFrame:
    """The CO2 job straight from the binary landing."""
    return jobs.co2_alerts(_decoded(spark, folder, topic)).select(*jobs.ALERT_COLUMNS)


def co2_alerts_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 alerts with one state per sensor key, in event-time order."""
    alerts = jobs.co2_alerts(_records(spark, folder, CO2), scope=alert_ops.KEY_TIME_SCOPE)
    return alerts.select("key", *jobs.ALERT_COLUMNS)


def co2_alerts_time_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 alerts with one state per topic, records ordered by event time."""
    alerts = jobs.co2_alerts(_records(spark, folder, CO2), scope=alert_ops.TOPIC_TIME_SCOPE)
    return alerts.select(*jobs.ALERT_COLUMNS)


def co2_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """How long and how badly each sensor's air stayed at or above the CO2 threshold."""
    return episodes.high_episodes(jobs.co2_states(record_sources.distinct_records(_records(spark, folder, CO2))))


def message_sink(spark: SparkSession, folder: str, route_name: str = "co2", run: str | None = None) -> DataFrame:
    """CO2 alerts as the keyless text messages published to the route's producer topic."""
    consumer, producer = route(spark, folder, route_name)
    alerts = jobs.co2_alerts(record_sources.subscribe(_records(spark, folder, CO2), consumer))
    return _publish_alerts(alerts, producer, run).select("topic", "key", "value")


# --- rolling temperature -----------------------------------------------------


def hopping_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct valid temperature reading with each window covering it."""
    readings = record_sources.distinct_records(jobs.temperature_readings(_records(spark, folder, TEMPERATURE)))
    return windows.hopping_windows(readings).select("partition", "offset", "window_start", "window_end")


def window_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of the readings per key and window, lateness ignored."""
    totals = jobs.window_totals_ignoring_lateness(_records(spark, folder, TEMPERATURE))
    return totals.select("key", "window_start", "window_end", "total", "n")


def gated_average(spark: SparkSession, folder: str, min_count: int = windows.MIN_COUNT) -> DataFrame:
    """Per key and window, the mean when it holds at least ``min_count`` readings, else null."""
    totals = jobs.window_totals_ignoring_lateness(_records(spark, folder, TEMPERATURE))
    return windows.gated_average(totals, min_count)


def qualified_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with at least 20 readings and their average, lateness ignored."""
    return windows.qualified_windows(gated_average(spark, folder))


def average_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified window averages with the message text the job publishes."""
    return windows.average_payload(qualified_windows(spark, folder)).select(
        "key", "window_start", "window_end", "average", "payload"
    )


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified windows with readable UTC labels of their bounds."""
    return windows.window_report(qualified_windows(spark, folder)).select(
        "key", "window_start", "window_end", "start_label", "end_label", "average"
    )


def stream_time_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The lateness clock of every temperature partition at the end of the input."""
    snap = lateness.stream_time_snapshot(jobs.temperature_readings(_records(spark, folder, TEMPERATURE)))
    return snap.select("partition", "stream_time", "offset")


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Every (reading, window) pair with the stream time and whether the pair counts."""
    marked = jobs.marked_pairs(_records(spark, folder, TEMPERATURE))
    return marked.select("partition", "offset", "window_start", "window_end", "stream_time", "kept")


def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and window, readings counted and readings dropped as late."""
    return lateness.late_reading_report(jobs.marked_pairs(_records(spark, folder, TEMPERATURE)))


def rolling_temperature(
    spark: SparkSession, folder: str, route_name: str = "temperature", run: str | None = None
) -> DataFrame:
    """The temperature job: publish every revision of every qualified average, late readings excluded.

    Returns the last revision per key and window.
    """
    _, producer = route(spark, folder, route_name)
    revisions = updates.average_revisions(jobs.counted_pairs(_records(spark, folder, TEMPERATURE)))
    published = _publish_revisions(revisions, producer, run)
    return published.select("result.*").where("is_last").select(*jobs.AVERAGE_COLUMNS)


def average_corrections(
    spark: SparkSession, folder: str, route_name: str = "temperature", run: str | None = None
) -> DataFrame:
    """Publish the full average of every window that late readings would have changed or completed."""
    _, producer = route(spark, folder, route_name)
    corrections = jobs.average_corrections(_records(spark, folder, TEMPERATURE))
    messages = jobs.average_messages(corrections, producer, F.struct(*corrections.columns).alias("result"))
    return write_once(messages, f"{run or run_folder(spark, 'average_corrections')}/messages").select("result.*")


def rolling_temperature_raw(spark: SparkSession, folder: str, topic: str = "lab.temperature") -> DataFrame:
    """The temperature job straight from the binary landing."""
    return jobs.rolling_temperature(_decoded(spark, folder, topic))


def average_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of every qualified window's average, in counting order."""
    return updates.average_updates(jobs.counted_pairs(_records(spark, folder, TEMPERATURE)))


def sensor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling median and 95th percentile per sensor, which single wrong readings can't distort."""
    clocked = lateness.with_stream_time(jobs.temperature_readings(_records(spark, folder, TEMPERATURE)))
    return percentiles.rolling_percentiles(readings.default_key(clocked))


def _finite_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid temperature readings with their grouping key, without NaN and infinities; copies are left in."""
    return readings.default_key(readings.finite_readings(jobs.temperature_readings(_records(spark, folder, TEMPERATURE))))


def sensor_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """When each temperature sensor's level shifted for good, as after a move or a repair."""
    return series.level_shifts(_finite_temperatures(spark, folder))


def even_series(spark: SparkSession, folder: str, step: str = "30 seconds", gap: str = "5 minutes") -> DataFrame:
    """Each sensor's temperature on a regular grid, with time-weighted means."""
    return series.even_series(_finite_temperatures(spark, folder), step, gap)


def related_sensors(spark: SparkSession, folder: str, step: str = "1 minute") -> DataFrame:
    """Temperature sensors of one building that follow each other with a delay, such as rooms on one air duct."""
    return relations.related_sensors(even_series(spark, folder, step), step)


def windowed_sink(
    spark: SparkSession, folder: str, route_name: str = "temperature", run: str | None = None
) -> DataFrame:
    """Final averages as the messages published to the route's producer topic."""
    consumer, producer = route(spark, folder, route_name)
    averages = jobs.rolling_temperature(record_sources.subscribe(_records(spark, folder, TEMPERATURE), consumer))
    return _publish_averages(averages, producer, run).select("topic", "key", "value")


def lab_alert_messages(spark: SparkSession, folder: str, route_name: str = "lab_co2", run: str | None = None) -> DataFrame:
    """The CO2 job on a lab route: alerts from the binary landing as keyless messages."""
    consumer, producer = route(spark, folder, route_name)
    alerts = jobs.co2_alerts(_decoded(spark, folder, consumer))
    return _publish_alerts(alerts, producer, run).select("topic", "key", "value")


def lab_average_messages(
    spark: SparkSession, folder: str, route_name: str = "lab_temperature", run: str | None = None
) -> DataFrame:
    """The temperature job on a lab route: final averages from the binary landing as keyed messages."""
    consumer, producer = route(spark, folder, route_name)
    averages = jobs.rolling_temperature(_decoded(spark, folder, consumer))
    return _publish_averages(averages, producer, run).select("topic", "key", "value")


def humidity_windows(spark: SparkSession, folder: str, topic: str = "lab.humidity") -> DataFrame:
    """Rolling 5-minute average humidity per lab device, by the rules of the temperature job."""
    return jobs.rolling_temperature(_decoded(spark, folder, topic))


def door_events(spark: SparkSession, folder: str, topic: str = "lab.door") -> DataFrame:
    """The lab's door topic as open and closed events with the time the broker gave them."""
    wire = record_sources.subscribe(_wire(spark, folder), topic)
    events = record_sources.decode_records(wire, "timestampType").withColumn("state", door_payload("value"))
    events = record_sources.distinct_records(events.where(F.col("state").isNotNull()))
    return events.select("partition", "offset", "timestamp", "timestampType", "key", "state")


def _lab_readings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Valid temperature and CO2 readings of the lab's devices, each once."""
    temperature = readings.double_readings(_decoded(spark, folder, "lab.temperature"))
    co2 = readings.int_readings(_decoded(spark, folder, "lab.co2"))
    return tuple(record_sources.distinct_records(df.drop("value")) for df in (temperature, co2))


def door_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and CO2 of a lab room just before each opening of its door and while it stood open."""
    kinds = zip(("temperature", "co2"), _lab_readings(spark, folder), strict=True)
    columns = ["key", "timestamp", F.col("reading").cast("double").alias("reading")]
    temperature, co2 = (df.select(F.lit(kind).alias("kind"), *columns) for kind, df in kinds)
    effects = doors.door_effects(door_events(spark, folder), temperature.unionByName(co2))
    means = ["temperature_before", "temperature_open", "co2_before", "co2_open"]
    return effects.select("partition", "offset", "key", "opened", "closed", *means)


def event_patterns(spark: SparkSession, folder: str, limit: str = doors.LIMIT) -> DataFrame:
    """Which door openings aired a lab room: the temperature fell, then CO2 dropped below the threshold."""
    temperature, co2 = _lab_readings(spark, folder)
    temperature = temperature.where(~F.isnan("reading"))
    return doors.airing_patterns(door_events(spark, folder), temperature, co2, limit)


def alert_context(spark: SparkSession, folder: str, topic: str = "lab.co2") -> DataFrame:
    """For every lab CO2 alert, the temperature, humidity and door state its device last reported."""
    wire = _wire(spark, folder)
    alerts = jobs.co2_alerts(record_sources.decode_records(record_sources.subscribe(wire, topic)))
    kinds = {"lab.temperature": "temperature", "lab.humidity": "humidity", "lab.door": "door"}
    reports = record_sources.decode_records(record_sources.subscribe(wire, kinds)).select(
        F.element_at(F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair)), F.col("topic")).alias("kind"),
        "key",
        "timestamp",
        "partition",
        "offset",
        F.when(F.col("topic") != "lab.door", double_payload("value")).alias("reading"),
        F.when(F.col("topic") == "lab.door", door_payload("value")).alias("state"),
    )
    return episodes.latest_reports(
        alerts.select("partition", "offset", "timestamp", "key", "state"),
        reports.where(F.coalesce(F.col("reading").isNotNull() | F.col("state").isNotNull(), F.lit(False))),
        {"temperature": "reading", "humidity": "reading", "door": "state"},
    )


# --- buildings -----------------------------------------------------------------


def _finite_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Finite readings of both feeds with ``kind`` temperature or co2; copies are left in."""
    co2 = readings.int_readings(_records(spark, folder, CO2)).withColumn("reading", F.col("reading").cast("double"))
    temperature = readings.finite_readings(readings.double_readings(_records(spark, folder, TEMPERATURE)))
    both = co2.withColumn("kind", F.lit("co2")).unionByName(temperature.withColumn("kind", F.lit("temperature")))
    return both.drop("value")


def building_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature and CO2 of every room, floor and building and of the whole site."""
    found = climate.building_climate(record_sources.distinct_records(_finite_readings(spark, folder)))
    return found.select("hour", "building", "floor", "room", "temperature", "co2", "high")


def seasonal_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of both feeds that are unusual for their sensor at that hour of the day."""
    found = climate.seasonal_outliers(readings.default_key(_finite_readings(spark, folder)))
    return found.select("topic", "partition", "offset", "timestamp", "key", "reading", "median", "score")


# --- operations ----------------------------------------------------------------


def sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Failing or silent sensors of both feeds: rejects, last valid reading and longest silence."""
    co2 = _records(spark, folder, CO2).withColumn("reading", int_payload("value").cast("double"))
    temperature = _records(spark, folder, TEMPERATURE).withColumn("reading", double_payload("value"))
    both = record_sources.distinct_records(co2.unionByName(temperature).drop("value"))
    return health.sensor_health(readings.default_key(both))


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How far the clock of each sensor of both feeds is off, and how late its readings arrive."""
    both = _records(spark, folder, TEMPERATURE).unionByName(_records(spark, folder, CO2))
    return clocks.delivery_delay(readings.default_key(both.drop("value")))


def reading_history(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One typed history of all numeric feeds, kept in ``history`` in the run folder.

    Called again with the same ``run`` and later landings, it adds only readings that are new.
    """
    feeds = [_records(spark, folder, name).withColumns({c: F.col(c).cast("binary") for c in ("key", "value")}) for name in (TEMPERATURE, CO2)]
    lab = record_sources.subscribe(_wire(spark, folder), ["lab.co2", "lab.temperature", "lab.humidity"]).drop("timestampType")
    landed = feeds[0].unionByName(feeds[1]).unionByName(lab)
    found = history.typed_readings(landed, whole=["co2-ppm", "lab.co2"])
    return history.add_to_history(found, f"{run or run_folder(spark, 'reading_history')}/history")


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group is behind its topics: records not yet read, and since when."""
    tables = [_records(spark, folder, TEMPERATURE), _records(spark, folder, CO2), _wire(spark, folder)]
    tables = [t.select("topic", "partition", "offset", "timestamp") for t in tables]
    landed = record_sources.distinct_records(tables[0].unionByName(tables[1]).unionByName(tables[2]))
    return health.consumer_lag(offsets.resume_positions(_commits(spark, folder), tables), landed)
