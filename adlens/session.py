"""Session settings the library relies on."""

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times are exported as UTC wall-clock text without a zone.

    Parsing and calendar dates must therefore run in UTC; this pins the
    session time zone so day boundaries do not move with the cluster's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def cluster_settings(input_bytes: int, executor_cores: int,
                     input_bytes_per_reducer: int = 1024 ** 3,
                     advisory_partition_bytes: int = 128 * 1024 ** 2) -> dict[str, str]:
    """Spark settings sized for a job reading ``input_bytes`` on ``executor_cores`` cores.

    The reports aggregate before they shuffle, so a reducer is given about
    ``input_bytes_per_reducer`` of scanned input, bounded to two to twenty
    tasks per core. Adaptive execution then coalesces small shuffle
    partitions towards ``advisory_partition_bytes``, splits skewed ones (one
    campaign or one automated user can hold a large share of the events) and
    switches a join to broadcast only after measuring the smaller side.
    """
    wanted = -(-input_bytes // input_bytes_per_reducer)
    partitions = min(max(wanted, 2 * executor_cores), 20 * executor_cores)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(advisory_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
