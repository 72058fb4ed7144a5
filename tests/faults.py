"""Fault injection helpers for recovery tests."""

from pathlib import Path

from legwork.sources.tables import DailyTable


class FailingOverwriteTable(DailyTable):
    """Fails mid-overwrite, after deleting the old files and before writing the new ones."""

    def swap_partitions(self, rows, **options):
        for day in self.days_of(rows):
            for file in Path(self.folder(day)).glob("*.parquet"):
                file.unlink()
        raise OSError("the storage went away")
