"""Builds a SparkSession configured for dosegrid jobs."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "dosegrid", local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create a session on the master set by `spark-submit`, or in local mode if `local_cores` is given."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Broadcast based on runtime statistics only. Size estimates from compressed files can be ten times too low.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A job compiles several hundred classes and reuses most of them; Spark caches only 100 by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Very wide tables can generate methods too large to JIT-compile; skip whole-stage codegen for those.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": local_memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
