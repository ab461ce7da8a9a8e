"""Save and load fitted models for reuse in later batch or streaming jobs.

Models are stored as JSON, which, unlike pickle, cannot execute arbitrary code when loaded.
"""

import base64
import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from ullage.llm.boosting import Tree
from ullage.llm.language_id import LanguageIdentifier
from ullage.llm.pii import PiiDetector
from ullage.llm.quality_classifier import QualityClassifier, Subwords
from ullage.sources.files import Folder

# The ndarray variant is the log-ratio lookup table used by the quality rules.
Model = LanguageIdentifier | PiiDetector | QualityClassifier | np.ndarray

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LanguageIdentifier, PiiDetector, QualityClassifier, Subwords, Tree)
}


def save_model(spark: SparkSession, model: Model, folder: str, name: str) -> None:
    """Write the model to ``<name>.json`` atomically. Raise an error if the file already exists."""
    Folder(spark, folder).publish_text(
        f"{name}.json", json.dumps(model, default=_as_json)
    )


def load_model(spark: SparkSession, folder: str, name: str) -> Model:
    """Load a model from ``<name>.json``. It reproduces the original model's results exactly."""
    return json.loads(
        Folder(spark, folder).read_text(f"{name}.json"), object_hook=_from_json
    )


def _as_json(value: object) -> dict:
    if isinstance(value, np.ndarray):
        data = base64.b64encode(value.tobytes()).decode()
        return {
            "class": "array",
            "dtype": value.dtype.str,
            "shape": value.shape,
            "data": data,
        }
    field_values = {field.name: getattr(value, field.name) for field in fields(value)}
    return {"class": type(value).__name__, **field_values}


def _from_json(parts: dict) -> object:
    class_name = parts.pop("class", None)
    if class_name == "array":
        flat_array = np.frombuffer(base64.b64decode(parts["data"]), parts["dtype"])
        return flat_array.reshape(parts["shape"])
    return _MODEL_CLASSES[class_name](**parts) if class_name else parts
