"""Command line: run one job over a folder of landed logs and write its result.

    python -m tideline <job> --data-dir <folder> --out <folder> [--master local[*]]
    python -m tideline <job> --data-dir <folder> --client <module>:<factory>
    python -m tideline --list

The second form sends the payloads of a connector job to an outside service
through the client that ``factory()`` makes in each task.

Jobs with side outputs (routing, lateness, timers, alerts, parsing) write each
output into its own sub-folder; the others write one Parquet dataset.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from tideline.plans import clicks, custom, event_time, marketing, purchases, reconcile, sensors, traffic, words
from tideline.session import build_session
from tideline.sinks import writers
from tideline.streaming import jobs as streams
from tideline.streaming import firings, live_sensors, stateful

MODULES = [words, traffic, purchases, marketing, clicks, reconcile, sensors, event_time, custom, streams, stateful,
           live_sensors, firings]

# Jobs whose writers also deliver side outputs.
WRITERS = {
    "sensor_feed_parse": sensors.run_sensor_feed_parse,
    "sensor_warn_routing": sensors.run_sensor_warn_routing,
    "parity_rolling_labelled": sensors.run_parity_rolling_labelled,
    "ad_clicks_windowed_late": clicks.run_ad_clicks_windowed_late,
    "ad_purchase_attribution": purchases.run_ad_purchase_attribution,
    "sensor_lateness_firings": event_time.run_sensor_lateness,
    "sensor_too_late_rows": event_time.run_sensor_lateness,
    "sensor_event_timers": event_time.run_sensor_timers,
    "sensor_processing_timers": event_time.run_sensor_timers,
    "sensor_rising_alert": event_time.run_sensor_rising_alert,
}

# Jobs whose payloads can be sent to a service.
DELIVERIES = {
    "sensor_queue_payloads": writers.publish,
    "sensor_latest_kv": writers.set_keys,
    "sensor_hash_kv": writers.set_hash_fields,
    "sensor_search_documents": writers.bulk_index,
}


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "run_", "start_"))
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tideline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data-dir")
    parser.add_argument("--out")
    parser.add_argument("--client")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job}")
    if not (args.data_dir and (args.out or args.client)):
        parser.error("--data-dir and --out or --client are required")
    if args.client and args.job not in DELIVERIES:
        parser.error(f"{args.job} has nothing to send")
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(f"tideline-{args.job}", master=args.master)
    if args.client:
        module, factory = args.client.split(":")
        payloads = available[args.job](spark, args.data_dir)
        DELIVERIES[args.job](payloads, getattr(importlib.import_module(module), factory))
    elif args.job in WRITERS:
        WRITERS[args.job](spark, args.data_dir, args.out)
    else:
        available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
