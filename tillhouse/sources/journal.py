"""A commit log of numbered entries that makes multiple writes visible atomically."""

import json
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import SparkSession

from tillhouse.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A single-writer log of the commits in a directory.

    The writer stages data at an unreferenced path, then commits it by adding an entry. Readers
    rely only on the entries. A partially written entry is ignored and replaced by the next commit.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> list[dict]:
        """Return the committed entries, oldest first."""
        parsed_entries = (
            files.read_json_metadata(self.spark, self._note(version))
            for version in count(1)
        )
        return list(takewhile(lambda entry: entry is not None, parsed_entries))

    def add(self, **entry: object) -> None:
        """Commit a new entry."""
        files.write_metadata_file(
            self.spark, self._note(len(self.entries()) + 1), json.dumps(entry)
        )

    def _note(self, version: int) -> str:
        return files.join(self.folder, "_journal", f"{version}.json")
