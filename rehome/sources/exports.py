"""Export tables to a plain JSON Lines directory for consumers that do not support versioned tables."""

import math
import re
import uuid

from pyspark.sql import DataFrame

from rehome.files import FileSystem
from rehome.runtime import shuffle_partitions
from rehome.schema import Table

EXPORT_FILE = re.compile(r"documents-(\d+)\.json")
STAGED_FILE = re.compile(r"part-(\d+)-.*\.json")


def export_json(table: Table, df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the JSON Lines export in ``output_dir`` with ``df`` and read it back.

    Documents are hash-partitioned by key into files whose names are stable across exports. All files are staged in a
    hidden subdirectory, then each atomically replaces its previous version. A failure during staging leaves the
    previous export intact. A failure between replacements leaves exactly one copy of each document, old or new.

    There is at least one file per shuffle partition, and the file count never decreases. When it grows, it becomes a
    multiple of the previous count. A failure during such an export can leave duplicates, but loses no documents.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, output_dir)
    staging_dir = f"{output_dir}/_staging-{uuid.uuid4().hex}"
    existing_ids = [
        int(match[1])
        for match in map(EXPORT_FILE.fullmatch, fs.children(output_dir))
        if match
    ]
    previous_num_files = max(existing_ids, default=0) + 1
    num_files = previous_num_files * math.ceil(
        shuffle_partitions(spark) / previous_num_files
    )
    try:
        writer = (
            df.selectExpr(*table.casts)
            .repartition(num_files, *table.key)
            .write.option("maxRecordsPerFile", 0)
        )
        writer.json(staging_dir, compression="none", ignoreNullFields=False)
        staged = {
            int(match[1]): match[0]
            for match in map(STAGED_FILE.fullmatch, fs.children(staging_dir))
            if match
        }
        # Publish the highest-numbered file first so the file count is known even if the first export is interrupted.
        for partition_id in reversed(range(num_files)):
            part_path = f"{staging_dir}/{staged.get(partition_id, 'empty')}"
            if partition_id not in staged:
                fs.write_text(part_path)
            fs.put_in_place(
                part_path, f"{output_dir}/documents-{partition_id:05d}.json"
            )
    finally:
        fs.remove(staging_dir)
    return spark.read.schema(table.schema).json(output_dir)
