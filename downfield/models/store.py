"""Save and load fitted models as JSON, including their scaling parameters and feature list."""

import dataclasses
import json
from types import UnionType
from typing import TypeVar, get_args

import numpy as np
from pyspark.sql import SparkSession

from downfield.runtime import files
from downfield.runtime.literals import create_small_df

Fitted = TypeVar("Fitted")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model or scaler to the directory `path`, overwriting any existing one."""
    payload = {"kind": type(model).__name__, "fields": dataclasses.asdict(model)}
    json_df = create_small_df(
        spark, [(json.dumps(payload, default=np.ndarray.tolist),)], "value string"
    )
    files.create_overwrite_writer(json_df, path).format("text").save()


def load_model(
    spark: SparkSession, model_type: type[Fitted] | UnionType, path: str
) -> Fitted:
    """Load a model of the given class or union of classes. The round trip is lossless."""
    if not files.has_success_marker(spark, path):
        raise FileNotFoundError(f"There is no finished model at {path}")
    payload = json.loads(spark.read.text(str(path)).first().value)
    allowed_types = {cls.__name__: cls for cls in get_args(model_type) or [model_type]}
    if payload["kind"] not in allowed_types:
        raise TypeError(
            f"{path} holds a {payload['kind']}, not a {' or '.join(allowed_types)}"
        )
    return _deserialize(allowed_types[payload["kind"]], payload["fields"])


def _deserialize(target_type: type, value: object) -> object:
    if dataclasses.is_dataclass(target_type):
        fields = dataclasses.fields(target_type)
        return target_type(
            *(_deserialize(field.type, value[field.name]) for field in fields)
        )
    if target_type is np.ndarray:
        return np.array(value, dtype=float)
    return tuple(value) if isinstance(value, list) else value
