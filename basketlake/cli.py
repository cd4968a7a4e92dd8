"""Command-line interface. Options are derived from the function signatures in ``basketlake.commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from basketlake.commands import COMMANDS, TABLE_GROUPS
from basketlake.functions.times import now
from basketlake.operators.sampling import DEFAULT_SEED
from basketlake.recommend.hybrid import ALS_WEIGHT, LIST_LENGTH
from basketlake.recommend.jobs import HYBRID_LISTS
from basketlake.reorder.boosting import NUM_TREES
from basketlake.reorder.jobs import PRESETS
from basketlake.serving.answers import DEFAULT_PAGE_SIZE
from basketlake.session import build_session
from basketlake.sources.files import HadoopFiles
from basketlake.sources.lake import Lake
from basketlake.streaming.visit_feed import ALLOWED_LATENESS

_OPTIONS = {
    "lake": {"required": True, "help": "root of the lake, as a path or a URI"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time that names and stamps the run; give it again to resume or redo that run (default: now)",
    },
    "deliveries": {
        "required": True,
        "help": "folder of CSV files, or of numbered subfolders of them",
    },
    "exports": {"required": True, "help": "folder with every input as NAME.parquet"},
    "clicks": {
        "required": True,
        "help": "folder in which the click records appear as Parquet files",
    },
    "requests": {
        "required": True,
        "help": "Parquet table of requests to the catalog service",
    },
    "responses": {"help": "Parquet table of recorded answers of the catalog service"},
    "service": {"help": "base URL of the catalog service"},
    "store": {"help": "folder of the keyed source tables (default: LAKE/source)"},
    "database": {
        "help": "JSON file with the JDBC options of the database that holds the source tables instead"
    },
    "tables": {"choices": list(TABLE_GROUPS), "default": "orders"},
    "strict": {"action": "store_true", "help": "insert nothing if any line is refused"},
    "progress": {"help": "folder for the stream's progress (default: inside the lake)"},
    "every": {
        "help": "keep running with a batch at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "lateness_minutes": {
        "type": float,
        "default": ALLOWED_LATENESS.total_seconds() / 60,
        "help": "how long after it happened an event may arrive without causing a correction",
    },
    "live": {
        "action": "store_true",
        "help": "read the orders and events that are kept current incrementally",
    },
    "users": {"required": True, "help": "Parquet table with a user_id column"},
    "lists": {
        "default": HYBRID_LISTS,
        "help": "gold table of ranked lists (default: %(default)s)",
    },
    "k": {"type": int, "default": LIST_LENGTH, "help": "products per user"},
    "prefix": {"default": "", "help": "put in front of the database names"},
    "seed": {"type": int, "default": DEFAULT_SEED},
    "model": {"choices": list(PRESETS), "default": "primary"},
    "trees": {
        "type": int,
        "default": NUM_TREES,
        "help": "most trees per reorder model",
    },
    "trials": {"type": int, "help": "tuning trials (default: %(default)s)"},
    "approximate": {
        "action": "store_true",
        "help": "stop as soon as sampled products have nearly their best lists",
    },
    "als_weight": {
        "type": float,
        "default": ALS_WEIGHT,
        "help": "weight of the collaborative score in the blend",
    },
    "page": {"type": int, "default": 1},
    "page_size": {"type": int, "default": DEFAULT_PAGE_SIZE},
    "department_id": {"type": int},
    "aisle_id": {"type": int},
    "stop_after": {"help": "pause after this stage"},
    "name": {
        "required": True,
        "help": "package and function, such as analytics.reorder_rate_by_department",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketlake", description="Jobs of the grocery lake."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in inspect.signature(handler).parameters.values():
            default_override = (
                {} if param.default is param.empty else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **_OPTIONS[param.name] | default_override,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketlake").setLevel(logging.INFO)
    if "run_time" in options:
        options["run_time"] = options["run_time"] or now()
        logging.getLogger(__name__).info(
            "run time: %s", options["run_time"].isoformat()
        )
    spark = spark or build_session()
    # Fully qualify the lake path so that paths recorded in releases don't depend on the working directory.
    options["lake"] = Lake(spark, HadoopFiles(spark).qualified(options["lake"]))
    return int(COMMANDS[options.pop("command")](**options) or 0)
