"""Internal aliases for user columns, so that arbitrary column names cannot cause collisions.

Jobs add their own columns, such as ``model``, ``split`` and ``side``, and Spark resolves names
case-insensitively (``Age`` matches ``age``). Columns are therefore aliased on input to a job, and
their original names are restored in every output.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    map_from_arrays,
    substr,
    substring_index,
    try_element_at,
)

from cohortsmith.functions.sql import literal_array

# Report columns whose values are a column name or ``<name>=<category>``.
_COLUMN_NAME_FIELDS = ("column_name", "attribute", "group_key")
_MAX_HINT_LENGTH = 24


@dataclass(frozen=True)
class Namespace:
    """A mapping from a table's column names to their internal aliases, in schema order."""

    aliases: Mapping[str, str]

    @classmethod
    def of(cls, names: Sequence[str]) -> Namespace:
        """Generate aliases that cannot collide with job columns.

        Aliases sort like the original names and include a slug of each to keep plans readable.
        """
        duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
        if duplicates:
            raise ValueError(f"Several columns have the name(s) {duplicates}")
        rank = {name: position for position, name in enumerate(sorted(names))}
        slugs = (
            re.sub("[^a-z0-9]", "_", name.lower())[:_MAX_HINT_LENGTH] for name in names
        )
        return cls(
            {name: f"c{rank[name]:04d}_{slug}" for name, slug in zip(names, slugs)}
        )

    @classmethod
    def unchanged(cls, names: Iterable[str]) -> Namespace:
        """Create an identity mapping, for columns named by the library itself."""
        return cls({name: name for name in names})

    def hide(self, df: DataFrame) -> DataFrame:
        """Rename columns to their aliases. ``df`` may contain a subset of the table's columns."""
        return df.toDF(*self.required(df.columns))

    def present(self, names: Iterable[str]) -> list[str]:
        """Return the aliases of ``names``, skipping any that are not in the table."""
        return [self.aliases[name] for name in names if name in self.aliases]

    def required(self, names: Sequence[str]) -> list[str]:
        """Return the aliases of ``names``, raising ``ValueError`` if any are not in the table."""
        missing = [name for name in names if name not in self.aliases]
        if missing:
            raise ValueError(
                f"The table lacks the column(s) {missing}; it has {list(self.aliases)}"
            )
        return self.present(names)

    def names(self, aliases: Iterable[str]) -> list[str]:
        """Return the original column names for ``aliases``."""
        name_by_alias = {alias: name for name, alias in self.aliases.items()}
        return [name_by_alias[alias] for alias in aliases]

    def reveal(self, df: DataFrame) -> DataFrame:
        """Restore the original names in a result's schema and in values that refer to columns.

        A job column that collides with a user column is renamed using :func:`make_unique_name`.
        """
        known_aliases = set(self.aliases.values())
        name_fields = (set(df.columns) - known_aliases).intersection(
            _COLUMN_NAME_FIELDS
        )
        user_columns = [column for column in df.columns if column in known_aliases]
        output_names = dict(zip(user_columns, self.names(user_columns)))
        for column in df.drop(*user_columns).columns:
            output_names[column] = make_unique_name(column, output_names.values())
        restored_df = df.withColumns(
            {column: self._named(col(column)) for column in name_fields}
        )
        return restored_df.toDF(*(output_names[column] for column in df.columns))

    def _named(self, value: Column) -> Column:
        name_by_alias = map_from_arrays(
            literal_array(self.aliases.values()), literal_array(self.aliases)
        )
        alias = substring_index(value, "=", 1)
        return concat(
            try_element_at(name_by_alias, alias), substr(value, length(alias) + 1)
        )


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
