"""Types for representing a layer as a mapping from table names to DataFrames. A plain dict is always accepted."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """Tables opened on first access, so a report only lists files and builds plans for the tables it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def opened(self) -> list[str]:
        return [name for name, table in self._tables.items() if table is not None]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)
