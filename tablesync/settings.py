"""Optional per-table settings and parsing of their TOML config file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tablesync.plans.configuration import NameOverrides
from tablesync.sources.files import FileLayout
from tablesync.sources.slices import Slicing

_SECTION_PARSERS = {
    "names": lambda entry: NameOverrides(**entry),
    "slicing": lambda entry: Slicing(**entry),
    "files": lambda entry: FileLayout(**entry),
    "change_columns": list,
}


@dataclass(frozen=True)
class TableSettings:
    """Settings keyed by table name.

    Attributes:
        names: Overrides for the default names of a configuration table and its columns.
        slicing: How extracts from a database table are partitioned.
        files: How a table's source files are read.
        change_columns: The columns that record when a row was modified.
    """

    names: Mapping[str, NameOverrides] = field(default_factory=dict)
    slicing: Mapping[str, Slicing] = field(default_factory=dict)
    files: Mapping[str, FileLayout] = field(default_factory=dict)
    change_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def parse(cls, toml: str) -> TableSettings:
        """Parse TOML sections such as ``[slicing.transfers]``; raise ``ValueError`` if invalid."""
        sections = {}
        for section, tables in tomllib.loads(toml).items():
            if section not in _SECTION_PARSERS:
                raise ValueError(
                    f"there is no section {section!r}, only {', '.join(_SECTION_PARSERS)}"
                )
            try:
                sections[section] = {
                    name: _SECTION_PARSERS[section](tables[name]) for name in tables
                }
            except TypeError as error:
                raise ValueError(f"in section {section!r}: {error}") from error
        return cls(**sections)
