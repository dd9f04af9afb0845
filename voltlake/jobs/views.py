"""SQL views over the silver and gold tables for analysts and dashboards."""

from typing import Self

from pyspark.sql import DataFrame

from voltlake.jobs.refresh import GOLD_TABLES, SILVER_TABLES
from voltlake.sources.warehouse import Warehouse


class AnalystViews:
    """Temporary views, named after their tables, over a consistent warehouse snapshot taken at the last refresh.

    Query results are cached on the executors. Lost or unpersisted results are recomputed from the same table
    versions, so a returned result never changes.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._views: list[str] = []
        self._results: dict[str, DataFrame] = {}
        self.refresh()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def sql(self, query: str) -> DataFrame:
        """Return the query result, computed on first use and cached until the next refresh."""
        if query not in self._results:
            self._results[query] = self._warehouse.spark.sql(query).persist()
        return self._results[query]

    def refresh(self) -> None:
        """Clear cached results and recreate the views from the current table versions."""
        self.close()
        with self._warehouse.release() as snapshot:
            self._views = [
                name for name in (*SILVER_TABLES, *GOLD_TABLES) if name in snapshot
            ]
            for name in self._views:
                snapshot.read(name).createOrReplaceTempView(name)

    def close(self) -> None:
        for result in self._results.values():
            result.unpersist()
        for name in self._views:
            self._warehouse.spark.catalog.dropTempView(name)
        self._results, self._views = {}, []
