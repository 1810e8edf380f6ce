"""SparkSession helpers, default Spark settings and configurable size limits."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints only hold intermediate results, so Spark can clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs and micro-batches reuse more distinct stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
MAX_BROADCAST_BYTES = Limit("spark.moodmill.broadcastBytes", 128 << 20)
# Maximum rows per join key that a single task receives in a salted shuffle join.
MAX_ROWS_PER_KEY = Limit("spark.moodmill.rowsPerKey", 2_000_000)
# Maximum number of weights to broadcast during training. Each pass collects nearly as many values
# to the driver, so larger models stay distributed.
MAX_BROADCAST_WEIGHTS = Limit("spark.moodmill.broadcastWeights", 2_000_000)
# Maximum weights times passes for a broadcast training run. Longer runs also stay distributed.
MAX_COLLECTED_WEIGHTS = Limit("spark.moodmill.fetchedWeights", 40_000_000)
# Maximum number of partial gradient values to collect from tasks without aggregating them first.
MAX_COLLECTED_VALUES = Limit("spark.moodmill.fetchedNumbers", 1_000_000)


def build_session(
    app_name: str = "moodmill",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULTS | (conf or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        sc = spark.sparkContext
        n_cores = sc.defaultParallelism
        is_local = sc.master.startswith("local")
        # On a cluster it is safer to over-partition, since AQE coalesces small partitions.
        n_partitions = n_cores if is_local else max(8 * n_cores, 200)
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return spark


def session_without_aqe(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL settings but adaptive query execution (AQE) disabled.

    Checkpoints only preserve their partitioning when AQE is off. Disabling it on `spark` itself
    would also disable skew handling for jobs running in other threads.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan, bound to another session in this application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
