"""SparkSession builders with recommended settings. The jobs also run on any other session."""

from pyspark.sql import SparkSession

from metricmill.sources.scratch import CHECKPOINT_SETTING

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def job_session(app_name: str) -> SparkSession:
    """Return a submitted job's session. The cluster sets master, resources and checkpoint path."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", scratch_dir: str | None = None
) -> SparkSession:
    """Create a local session for tests and exploration, with intermediates in ``scratch_dir``."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if scratch_dir:
        local_settings[CHECKPOINT_SETTING] = scratch_dir
    builder = SparkSession.builder.master(f"local[{cores}]").appName("metricmill")
    return builder.config(map=SETTINGS | local_settings).getOrCreate()
