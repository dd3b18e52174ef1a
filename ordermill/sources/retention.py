"""Version retention to limit the storage used by jobs that repeatedly rewrite a table."""

from collections import deque
from collections.abc import Collection

from ordermill.sources.files import ScratchFolder


class RetentionPolicy:
    """Deletes data written by this run once none of the last ``num_versions`` versions uses it.

    Readers of older versions may then fail. Adopted files and files from earlier runs are never
    deleted, as only directories passed to ``track`` are eligible for cleanup.
    """

    def __init__(self, num_versions: int):
        if num_versions < 1:
            raise ValueError("at least the current version must be kept")
        self._recent: deque[Collection[str]] = deque(maxlen=num_versions)
        self._uncommitted: list[ScratchFolder] = []
        self._committed: dict[str, ScratchFolder] = {}

    def track(self, folder: ScratchFolder) -> None:
        self._uncommitted.append(folder)

    def after_commit(self, active_paths: Collection[str]) -> None:
        """Record the new version's paths and delete tracked paths that no retained version uses."""
        for folder in self._uncommitted:
            self._committed |= {
                path: folder for path in active_paths if path.startswith(str(folder))
            }
        self._uncommitted.clear()
        self._recent.append(active_paths)
        for path in set(self._committed).difference(*self._recent):
            folder = self._committed.pop(path)
            has_other_paths = folder in self._committed.values()
            folder.remove(path.removeprefix(str(folder)) if has_other_paths else "")
