"""An append-only log of immutable JSON records, numbered consecutively from 0."""

from bisect import bisect_left
from typing import Any

from farelake.sources.files import HadoopFileSystem


class RecordStore:
    """A record log in one directory. Avoids directory listings so it scales to any size."""

    def __init__(self, files: HadoopFileSystem, folder: str):
        self._files = files
        self._folder = folder
        self._known = 0

    def count(self) -> int:
        """Return the record count, using exponential search from the last known count."""
        known_count, step = self._known, 1
        while not self._is_free(known_count + step - 1):
            known_count, step = known_count + step, 2 * step
        known_count += bisect_left(
            range(known_count, known_count + step - 1), True, key=self._is_free
        )
        self._known = known_count
        return known_count

    def read(self, index: int) -> Any:
        """Read the record at ``index``."""
        return self._files.read_json(self._path(index))

    def last(self) -> Any:
        """Return the latest record, or ``None`` if the store is empty."""
        count = self.count()
        return self.read(count - 1) if count else None

    def publish(self, index: int, record: Any) -> None:
        """Append the next record in sequence. Raise ``FileExistsError`` if ``index`` is in use."""
        self._files.publish_json(self._path(index), record)
        self._known = index + 1

    def _is_free(self, index: int) -> bool:
        return not self._files.exists(self._path(index))

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:010d}.json"
