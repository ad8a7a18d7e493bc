"""Table version history, stored as numbered folders, with retention and cleanup."""

import posixpath
import re
import time
from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple
from uuid import uuid4

from clickstrata.sources.storage import COMPLETE_MARKER, Storage

# Key for the single data folder of an unpartitioned table.
UNPARTITIONED = ""

# Placeholder folder that is read when a table has no rows yet.
EMPTY_FOLDER = "empty"

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)_([\w.-]*)")
_BULK_APPEND_PATTERN = re.compile(r"/append-after-(\d+)-\w+/\w+$")
_OLDEST_READABLE_MARKER = "_OLDEST_READABLE"
_MOVED_MARKER = "_MOVED"


class Version(NamedTuple):
    """A table version: its sequence number, caller-supplied label and folder."""

    number: int
    label: str
    folder: str


class RetentionPolicy(NamedTuple):
    """Retain the latest `versions`, plus any version that was current within the `grace` period."""

    versions: int = 2
    grace: timedelta = timedelta(hours=1)


DEFAULT_RETENTION = RetentionPolicy()
CURRENT_ONLY = RetentionPolicy(versions=1, grace=timedelta(0))


class StaleFolder(NamedTuple):
    """A folder eligible for deletion; `reason` is 'superseded' or 'failed'."""

    folder: str
    reason: str


class DeletionIncomplete(RuntimeError):
    """Rows were deleted from their tables but remain in `folders` written by an earlier run."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["delete these folders to complete the job:", *folders])
        )
        self.folders = folders


class VersionHistory:
    """Manages the version folders under `path`, each holding a full table or changed partitions."""

    def __init__(self, storage: Storage, path: str):
        self.storage = storage
        self.path = path
        self.empty_folder = f"{path}/{EMPTY_FOLDER}"

    def begin(self, label: str = "") -> Version:
        """Create the next version's folder. Readers ignore it until it is marked complete."""
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        name = f"version={number:010d}_{label}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label takes only letters, digits, '_', '.' and '-': {label!r}"
            )
        self.storage.create_folder(f"{self.path}/{name}")
        return Version(number, label, f"{self.path}/{name}")

    def staging_folder(self, label: str) -> str:
        """Return the staging path for write attempts of the micro-batch `label`."""
        return f"{self.path}/_staging/{label}"

    def bulk_staging_folder(self) -> str:
        """Return a unique staging path for an append that is never retried under the same label."""
        latest_number = max((attempt.number for attempt in self._attempts()), default=0)
        return self.staging_folder(f"append-after-{latest_number}-{uuid4().hex}")

    def unmoved_appends(self) -> list[str]:
        """List fully staged appends whose files have not all been moved into the table."""
        completed, moved = (
            set(
                map(
                    posixpath.dirname,
                    self.storage.matching(f"{self.staging_folder('*')}/*/{marker}"),
                )
            )
            for marker in (COMPLETE_MARKER, _MOVED_MARKER)
        )
        return sorted(completed - moved)

    def mark_moved(self, attempt_path: str) -> None:
        """Record that all files of a staged append have been moved into the table."""
        self.storage.touch(f"{attempt_path}/{_MOVED_MARKER}")

    def replaced_folder(self, version: Version) -> str:
        """Return the archive path for the plain folder contents that `version` replaces."""
        return f"{self.path}/replaced-by-{version.number}"

    def versions(self, since: int = 0) -> list[Version]:
        """List committed versions numbered `since` or higher, oldest first."""
        attempts = (attempt for attempt in self._attempts() if attempt.number >= since)
        return [
            attempt for attempt in attempts if self.storage.is_complete(attempt.folder)
        ]

    def find(self, label: str) -> Version | None:
        """Return the first committed version with `label`, if any."""
        attempts = (attempt for attempt in self._attempts() if attempt.label == label)
        return next((v for v in attempts if self.storage.is_complete(v.folder)), None)

    def data_folders(self, versions: list[Version]) -> dict[str, str]:
        """Map each partition folder name to its path in the last of `versions` that contains it."""
        folders = {}
        for version in versions:
            for name in self.storage.names_in(version.folder):
                if "=" in name:
                    folders[name] = f"{version.folder}/{name}"
                else:
                    folders[UNPARTITIONED] = version.folder
        return folders

    def snapshot(self, version: Version) -> list[str]:
        """List the table's data folders as of `version`."""
        later_versions = self.versions(since=version.number + 1)
        if any(
            self.storage.exists(f"{v.folder}/{_OLDEST_READABLE_MARKER}")
            for v in later_versions
        ):
            raise LookupError(f"version {version.number} of {self.path} has expired")
        folders = self.data_folders(
            [v for v in self.versions() if v <= version]
        ).values()
        return [folder for folder in folders if not self.storage.is_empty(folder)]

    def leftovers(
        self, retention: RetentionPolicy = DEFAULT_RETENTION
    ) -> list[StaleFolder]:
        """Expire the versions outside `retention` and list the folders eligible for deletion."""
        replaced = self.storage.matching(f"{self.path}/replaced-by-*")
        superseded = set(replaced)
        failed = self._abandoned_attempts()
        if versions := self.versions():
            expired = self._expired(versions, retention)
            oldest_retained = versions[len(expired)]
            self.storage.touch(f"{oldest_retained.folder}/{_OLDEST_READABLE_MARKER}")
            superseded |= {
                path for v in expired for path in self.data_folders([v]).values()
            }
            superseded -= set(self.data_folders([*expired, oldest_retained]).values())
            # An uncommitted write newer than the latest version may still be in progress.
            failed |= {
                v.folder
                for v in set(self._attempts()) - set(versions)
                if v < versions[-1]
            }
        by_reason = {"superseded": superseded, "failed": failed}
        return [
            StaleFolder(folder, reason)
            for reason in by_reason
            for folder in sorted(by_reason[reason])
        ]

    def clean_up(
        self, retention: RetentionPolicy = DEFAULT_RETENTION, keep_labels: bool = True
    ) -> list[str]:
        """Delete the stale folders created by this run and return the remaining stale folders.

        With `keep_labels`, a merge's emptied folder is kept to record that its label was applied.
        """
        remaining = self.remove(stale.folder for stale in self.leftovers(retention))
        if not keep_labels:
            expired = (
                version.folder for version in self._expired(self.versions(), retention)
            )
            self.remove(
                folder for folder in expired if not self.storage.names_in(folder)
            )
        return remaining

    def remove(self, folders: Iterable[str]) -> list[str]:
        """Delete any of `folders` created by this run and return the rest."""
        remaining = []
        for folder in folders:
            if self.storage.created(folder):
                self.storage.remove(folder)
            else:
                remaining.append(folder)
        return remaining

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, self.storage.names_in(self.path)),
        )
        return sorted(
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _abandoned_attempts(self) -> set[str]:
        """Return incomplete appends superseded by a successful attempt or a newer version."""
        attempts = set(self.storage.matching(f"{self.staging_folder('*')}/*"))
        completed = set(filter(self.storage.is_complete, attempts))
        completed_batches = set(map(posixpath.dirname, completed))
        latest_number = max((version.number for version in self.versions()), default=0)
        return {
            attempt
            for attempt in attempts - completed
            if posixpath.dirname(attempt) in completed_batches
            or (
                (match := _BULK_APPEND_PATTERN.search(attempt))
                and int(match[1]) < latest_number
            )
        }

    def _expired(
        self, versions: list[Version], retention: RetentionPolicy
    ) -> list[Version]:
        if retention.versions < 1:
            raise ValueError("the current version must be kept")
        cutoff_time = time.time() - retention.grace.total_seconds()
        num_expired = max(len(versions) - retention.versions, 0)
        while num_expired and retention.grace:
            if self.storage.completed_at(versions[num_expired].folder) <= cutoff_time:
                break
            num_expired -= 1
        return versions[:num_expired]
