"""Save and load a fitted model's arrays on any file system supported by Spark."""

from __future__ import annotations

import io
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_fields(spark: SparkSession, model: object, path: str) -> None:
    """Write the fields of a dataclass to a new Parquet directory, one ``.npy`` blob per field."""
    rows = []
    for field in fields(model):
        buffer = io.BytesIO()
        np.save(buffer, getattr(model, field.name), allow_pickle=False)
        rows.append({"name": field.name, "npy": buffer.getvalue()})
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def load_fields(
    spark: SparkSession, model_cls: type, path: str
) -> dict[str, np.ndarray]:
    """Load the saved fields of a dataclass. Pickle is disabled to prevent code execution."""
    stored = dict(spark.read.parquet(path).select("name", "npy").collect())
    if stored.keys() != {field.name for field in fields(model_cls)}:
        raise ValueError(f"{path} does not hold a {model_cls.__name__}")
    return {
        name: np.load(io.BytesIO(npy), allow_pickle=False)
        for name, npy in stored.items()
    }
