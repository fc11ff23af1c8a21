"""Helpers that use the Spark event log to count rows read from files."""

import json
from contextlib import contextmanager


@contextmanager
def event_log(spark, folder):
    """Create the folder and write a Spark event log to it while the context is active."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.conf().clone()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    log_path_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *log_path_args, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_rows_read(folder):
    """Return the total number of rows read from files by the tasks in the event log."""
    with (folder / "events").open() as log_file:
        task_end_events = [
            json.loads(line)
            for line in log_file
            if '"SparkListenerTaskEnd"' in line[:40]
        ]
    metrics = [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)
