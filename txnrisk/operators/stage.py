"""Persistence for pipeline stages implemented as dataclasses.

Plain values are serialized to the stage's JSON metadata file. Fitted DataFrames are written alongside it as Parquet,
and MLlib models are saved in their native format. Stages can therefore be used inside ``pyspark.ml.Pipeline``.
"""

from __future__ import annotations

import base64
import dataclasses
import importlib
import json
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnrisk.runtime import run_concurrently
from txnrisk.storage import is_file, read_text, write_text

# This file is written last and acts as a commit marker, so an interrupted save cannot be loaded.
METADATA = "metadata"


class Stored(MLReadable, MLWritable):
    """Mixin that adds ``save``, ``write`` and ``load`` to a dataclass."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def _qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _resolve_stage_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    stage_class = getattr(importlib.import_module(module_name), class_name)
    if not (isinstance(stage_class, type) and issubclass(stage_class, MLReadable)):
        raise TypeError(f"{qualified_name} is not a pipeline stage")
    return stage_class


class _StageWriter(MLWriter):
    def __init__(self, stage: Stored):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        if is_file(spark, f"{path}/{METADATA}"):
            raise FileExistsError(
                f"{path} holds a stage already; use write().overwrite() to replace it"
            )
        part_writers: list[Callable[[str], None]] = []
        metadata_json = json.dumps(self._describe(self._stage, part_writers))
        run_concurrently(
            spark,
            (
                partial(write, f"{path}/parts/{index}")
                for index, write in enumerate(part_writers)
            ),
        )
        write_text(spark, f"{path}/{METADATA}", metadata_json)

    def _describe(self, value: Any, part_writers: list) -> Any:
        if isinstance(value, Stored):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {
                "class": _qualified_class_name(value),
                **self._describe(fields, part_writers),
            }
        if isinstance(value, MLWritable):
            part_writers.append(value.save)
            return {
                "class": _qualified_class_name(value),
                "part": len(part_writers) - 1,
            }
        if isinstance(value, DataFrame):
            part_writers.append(value.write.parquet)
            return {"schema": value.schema.jsonValue(), "part": len(part_writers) - 1}
        if isinstance(value, np.ndarray):
            return {
                "array": base64.b64encode(value.tobytes()).decode(),
                "shape": value.shape,
                "dtype": value.dtype.str,
            }
        if isinstance(value, dict):
            return {
                "fields": {
                    name: self._describe(item, part_writers)
                    for name, item in value.items()
                }
            }
        if isinstance(value, (list, tuple)):
            return [self._describe(item, part_writers) for item in value]
        return value


class _StageReader(MLReader):
    def __init__(self, expected_class: type):
        super().__init__()
        self._expected = expected_class

    def load(self, path: str) -> Stored:
        stage = self._rebuild(
            json.loads(read_text(self.sparkSession, f"{path}/{METADATA}")), path
        )
        if not isinstance(stage, self._expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self._expected.__name__}"
            )
        return stage

    def _rebuild(self, node: Any, path: str) -> Any:
        if isinstance(node, list):
            return [self._rebuild(item, path) for item in node]
        if not isinstance(node, dict):
            return node
        if "array" in node:
            return np.frombuffer(
                base64.b64decode(node["array"]), node["dtype"]
            ).reshape(node["shape"])
        if "fields" in node:
            fields = {
                name: self._rebuild(item, path) for name, item in node["fields"].items()
            }
            return (
                _resolve_stage_class(node["class"])(**fields)
                if "class" in node
                else fields
            )
        part_path = f"{path}/parts/{node['part']}"
        if "schema" in node:
            return self.sparkSession.read.schema(
                StructType.fromJson(node["schema"])
            ).parquet(part_path)
        return _resolve_stage_class(node["class"]).load(part_path)
