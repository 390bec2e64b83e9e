"""Crash-safe commit protocol for replacing files in a table directory.

Spark's overwrite modes delete old files before the new ones are in place. Instead, new files are first written
to ``_staged/``. Moving a one-line manifest to ``_pending/`` commits the change. The files are then renamed into
place, which the next writer can finish after a failure. Replaced files are kept in ``_superseded/``.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from farelake.errors import ConcurrentChangeError
from farelake.sources.locations import Location

VISIBLE_FILES_GLOB = "[^_.]*"


@dataclass
class Swap:
    """An atomic change in which the files under ``stage`` replace those listed in ``replaces``."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    replaces: list[str] = field(default_factory=list)

    @property
    def stage(self) -> str:
        """The staging directory for new files, which mirrors the table's layout."""
        return f"_staged/{self.id}/"


def _get_manifest_name(commit_name: str) -> str:
    return f"change-{quote(commit_name, safe='')}.json"


def is_committed(location: Location, commit_name: str) -> bool:
    """Return whether a swap has been committed under this name."""
    return any(
        location.exists(f"{state}/{_get_manifest_name(commit_name)}")
        for state in ("_pending", "_applied")
    )


def has_commits(location: Location) -> bool:
    """Return whether any swap has been committed at this location."""
    return bool(location.glob("{_pending,_applied}"))


def get_pending_swaps(location: Location) -> dict[str, Swap]:
    """Return the swaps that are committed but not fully applied, keyed by manifest path."""
    return {
        manifest: Swap(**json.loads(location.read_text(manifest)))
        for manifest in location.glob("_pending/*")
    }


def list_staged_entries(location: Location, swap: Swap, subdir: str = "") -> list[str]:
    """Return the destination paths of the files and subdirectories still in a swap's staging directory."""
    return [
        entry.removeprefix(swap.stage)
        for entry in location.glob(swap.stage + subdir + VISIBLE_FILES_GLOB)
    ]


def commit(location: Location, swap: Swap, commit_name: str | None = None) -> None:
    """Commit and apply a swap whose files are already staged."""
    if location.existing(swap.replaces) != set(swap.replaces):
        raise ConcurrentChangeError(
            f"another job has changed {location.url} meanwhile; run this one again"
        )
    location.write_text(f"{swap.stage}_note", json.dumps(asdict(swap)))
    location.move(
        f"{swap.stage}_note", f"_pending/{_get_manifest_name(commit_name or swap.id)}"
    )
    apply_pending_swaps(location)


def apply_pending_swaps(location: Location) -> None:
    """Complete the remaining file moves for every pending swap."""
    for manifest, swap in get_pending_swaps(location).items():
        location.move_all(
            {
                file: f"_superseded/{swap.id}/{file}"
                for file in location.existing(swap.replaces)
            }
        )
        # Move new subdirectories with a single rename, and merge into existing ones file by file.
        staged_entries = set(list_staged_entries(location, swap))
        for entry in location.existing(staged_entries):
            staged_entries.update(list_staged_entries(location, swap, f"{entry}/"))
        location.move_all(
            {
                swap.stage + entry: entry
                for entry in staged_entries - location.existing(staged_entries)
            }
        )
        location.move(manifest, manifest.replace("_pending", "_applied", 1))
