"""Fitted ``pyspark.ml`` models whose state is tables.

A subclass lists its tables in :attr:`TableModel.tables` and a few plain numbers
in :attr:`TableModel.numbers`. It then saves and loads like any other stage, by
itself or in a pipeline, at any path that Spark can write to.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame


class TableModel(Model, MLReadable, MLWritable):
    def __init__(self, tables: dict[str, DataFrame] | None = None, numbers: dict[str, float] | None = None) -> None:
        super().__init__()
        self.tables = tables or {}
        self.numbers = numbers or {}

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _TableWriter(MLWriter):
    def __init__(self, model: TableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        kept = {"numbers": self.model.numbers, "tables": sorted(self.model.tables)}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, kept)
        for name, table in self.model.tables.items():
            table.write.parquet(f"{path}/{name}")


class _TableReader(MLReader):
    def __init__(self, kind: type[TableModel]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {name: self.sparkSession.read.parquet(f"{path}/{name}") for name in metadata["tables"]}
        model = self.kind(tables, metadata["numbers"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
