"""A small versioned JSON document with atomic updates."""

from __future__ import annotations

import bisect
import json
from typing import Any

from tickloom.storage import SharedPath


class VersionedDocument:
    """A document stored as immutable, consecutively numbered files.

    Readers always see a complete version. If two writers start from the same version, only one
    succeeds, provided the file system's rename does not overwrite existing files.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        self._known_versions = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest version, or ``None`` if none has been published."""
        self._catch_up()
        if not self._known_versions:
            return None
        return json.loads(self._file(self._known_versions - 1).read_text())

    def publish(self, document: dict[str, Any]) -> None:
        """Write the version after the last one seen. Raises ``FileExistsError`` on a write conflict."""
        self._file(self._known_versions).create_text(
            json.dumps(document, sort_keys=True)
        )
        self._known_versions += 1

    def _catch_up(self) -> None:
        """Find the first missing version by exponential search, without listing the folder."""
        start, step = self._known_versions, 1
        while self._file(start + step - 1).exists():
            step *= 2
        candidates = range(start + step // 2, start + step - 1)
        existing_count = bisect.bisect_left(
            candidates, True, key=lambda version: not self._file(version).exists()
        )
        self._known_versions = candidates.start + existing_count

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:012d}.json"
