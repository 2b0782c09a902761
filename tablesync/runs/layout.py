"""Directory layout of destinations, control state and reports under the output roots."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from tablesync.sinks.switch import CHANGES_FOLDER

STATE_FOLDER = "_state"

# Validation finding for a destination that is unsafe to write to.
UNSAFE_DESTINATION = "unsafe_destination"

_RESERVED_NAMES = {"..", STATE_FOLDER, CHANGES_FOLDER}
_URI_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*:)(?://([^/]*)|(?=/)))?(.*)", re.DOTALL)

# The scheme and host (empty for the default file system), followed by the path segments.
UriParts = tuple[str, ...]


class OutputLayout:
    """Resolves control row destinations and restricts them to the allowed output roots.

    A destination is a full URI under one of the roots, or a path relative to the primary root.
    """

    def __init__(self, root: str, other_roots: Sequence[str] = ()):
        self._main = _parse_uri(root)
        self._roots = {_parse_uri(uri): uri.rstrip("/") for uri in (*other_roots, root)}
        self.control = f"{self._roots[self._main]}/{STATE_FOLDER}/control"
        self.reports = f"{self._roots[self._main]}/{STATE_FOLDER}/reports"

    def path(self, destination: str) -> str:
        """Return the directory path of a destination, which must not be ``unsafe``."""
        root, segments = self._resolve(destination)
        return "/".join([self._roots[root], *segments])

    def unsafe(self, destinations: Iterable[str]) -> set[str]:
        """Return the destinations that cannot be overwritten without affecting other data.

        These are roots and their ancestors, paths outside the roots or in reserved directories,
        and paths that equal, contain or are nested under another destination.
        """
        resolved = {
            destination: self._resolve(destination) for destination in destinations
        }
        candidate_paths = {
            name: root + segments
            for name, (root, segments) in resolved.items()
            if root and segments and not _RESERVED_NAMES.intersection(segments)
        }
        path_counts = Counter(candidate_paths.values())
        ancestors = {
            ancestor
            for parts in (*path_counts, *self._roots)
            for ancestor in _ancestors(parts)
        }
        safe_destinations = {
            name
            for name, parts in candidate_paths.items()
            if path_counts[parts] == 1
            and parts not in ancestors
            and not path_counts.keys() & _ancestors(parts)
        }
        return resolved.keys() - safe_destinations

    def _resolve(self, destination: str) -> tuple[UriParts | None, UriParts]:
        """Return the deepest root containing a destination, if any, and the relative path segments."""
        parts = _parse_uri(destination)
        for root in sorted(self._roots, key=len, reverse=True):
            if parts[: len(root)] == root:
                return root, parts[len(root) :]
        return None if parts[0] else self._main, parts[1:]


def _parse_uri(uri: str) -> UriParts:
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups(default="")
    return scheme.lower() + host, *(
        part for part in path.split("/") if part not in ("", ".")
    )


def _ancestors(parts: UriParts) -> set[UriParts]:
    return {parts[:length] for length in range(1, len(parts))}
