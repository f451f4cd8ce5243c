"""Newline-delimited JSON for the bulk API of a search index.

Each document follows its action line. Only the last batch in a file can be partial,
so a loader can send every ``2 * batch_size`` lines as one request.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get_json_object,
    lit,
    sequence,
    split,
    struct,
    to_json,
)

from flowlantern.sources.folders import (
    require_latest_version,
    replacement,
    read_version_metadata,
)

BATCH_SIZE = 50
BATCHES_PER_FILE = 100


def export_documents(
    df: DataFrame, path: str, index_name: str, batch_size: int = BATCH_SIZE
) -> None:
    """Replace the export at ``path`` with one document per row, preserving null fields."""
    action = json.dumps({"index": {"_index": index_name}})
    document = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    records_df = df.select(concat(lit(f"{action}\n"), document))
    with replacement(df.sparkSession, path, note=str(batch_size)) as version_path:
        records_df.write.option(
            "maxRecordsPerFile", batch_size * BATCHES_PER_FILE
        ).text(version_path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported documents as rows of ``index_name``, ``batch_id`` and ``document``."""
    version_path = require_latest_version(spark, path)
    batch_size = int(read_version_metadata(spark, version_path))
    lines = col("lines")
    position = col("position")
    positions = sequence(lit(0), expr("int(size(lines) / 2) - 1"))
    return (
        spark.read.text(version_path, wholetext=True)
        .filter(col("value") != "")
        .select("_metadata.file_name", split("value", "\n").alias("lines"))
        .withColumn("position", explode(positions))
        .select(
            get_json_object(lines[2 * position], "$.index._index").alias("index_name"),
            concat_ws("#", "file_name", expr(f"position div {batch_size}")).alias(
                "batch_id"
            ),
            lines[2 * position + 1].alias("document"),
        )
    )
