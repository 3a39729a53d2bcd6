"""Duplicate key report for the price table, updated incrementally by date partition."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit, split

from stakeline.operators.quality import find_duplicate_keys
from stakeline.sources import files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_if_exists, overwrite_table
from stakeline.workspace import materialize

logger = logging.getLogger(__name__)

# Manifest of the partition versions that the report covers. It is stored in the report directory
# and written last, so a partially overwritten report has no manifest and is rebuilt.
_CHECKED_VERSIONS_NAME = "_checked_versions"


def report_duplicates(
    table: DatePartitionedTable, report_path: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Write and return the ``find_duplicate_keys`` report for ``dates`` or the whole table.

    Only partitions changed since the last report are scanned. Results for the others are reused.
    """
    spark = table.spark
    manifest = f"{report_path}/{_CHECKED_VERSIONS_NAME}"
    version_tags = {
        day: f"{day}:{version};" for day, version in table.versions(dates).items()
    }
    checked_tags = (
        set(files.read_text(spark, manifest).split())
        if files.exists(spark, manifest)
        else set()
    )
    unchanged = {day for day, tag in version_tags.items() if tag in checked_tags}
    logger.info(
        "checking %d of %d dates for duplicates",
        len(version_tags) - len(unchanged),
        len(version_tags),
    )

    duplicates = find_duplicate_keys(
        table.read(version_tags.keys() - unchanged if unchanged else dates)
    )
    if unchanged:
        unchanged_array = split(lit(",".join(map(str, unchanged))), ",").cast(
            "array<date>"
        )
        previous_report = read_if_exists(spark, report_path, duplicates.schema)
        reused_rows = previous_report.filter(
            array_contains(unchanged_array, col("price_date"))
        )
        duplicates = duplicates.unionByName(materialize(reused_rows))
    report = overwrite_table(duplicates, report_path)
    files.write_text(spark, manifest, "\n".join(sorted(version_tags.values())))
    return report
