"""Compact tables that accumulate folders through repeated appends."""

from ordermill.sources.versioned import VersionedTable

# Compaction rewrites every row, so defer it until listing the folders would require a Spark job.
MAX_FOLDERS = 128


def compact(
    table: VersionedTable, order_by: str | None = None, most_folders: int = MAX_FOLDERS
) -> VersionedTable:
    """Compact an unpartitioned table with over ``most_folders`` folders, preserving its metadata.

    Sorting by ``order_by`` preserves file skipping for filters on that column.
    """
    if len(table.version.folders) <= most_folders:
        return table
    return table.rewrite(
        table.read(), lambda df: df.orderBy(order_by) if order_by else df
    )
