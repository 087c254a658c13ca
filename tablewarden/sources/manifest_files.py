"""Parse YAML manifests, which list models along with their shared defaults and rules."""

import posixpath
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tablewarden.model import CONTROL_SCHEMAS
from tablewarden.sources import files
from tablewarden.sources.shipping import ship_library

try:
    import yaml
except ImportError:
    yaml = None

# The sections of a manifest file.
MODELS_SECTION = "dbml"
DEFAULTS_SECTION = "defaults_testcases_values"
RULES_SECTION = "business_validations"

# Mappings from fields of the manifests table to their YAML keys.
MODEL_KEYS = {
    "project_name": "name",
    "target_schema": "schema",
    "logical_schema": "logical_schema",
    "repo_url": "url",
    "repo_tag": "tag",
}
SETTING_KEYS = {
    "source_id": "tst_source_cible_id",
    "weight": "tst_poids",
    "freq": "tst_freq",
    "low": "tst_seuil_borne_inferieur",
    "high": "tst_seuil_borne_superieur",
    "valid_from": "tst_valide_de",
    "valid_until": "tst_valide_jusqua",
}
RULE_KEYS = {
    name: name
    for name in ("validation_id", "validation_name", "description", "formula")
}
TARGET_KEYS = {
    "schema_name": "schema",
    "table_name": "table",
    "column_name": "column",
    "rule_sql": "rule_sql",
}


class ManifestFile:
    """The manifest at `path`. Fails fast if it isn't a YAML mapping or lists no models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        _require_yaml()
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no manifest file {path}")
        try:
            self._content = _load_sections(files.read_text(spark, path))
        except ValueError as exc:
            raise ValueError(f"{path} can't be read: {exc}") from exc
        self._models = _get_entries(self._content, MODELS_SECTION)
        names = {
            model.get("name") for model in self._models if model.get("file_path")
        } - {None}
        if not names or len(names) < len(self._models):
            raise ValueError(
                f"{path} must list models, each with its own name and a file_path"
            )

    def model_paths(self) -> dict[str, str]:
        """Return model paths by project, resolving relative paths against the manifest's folder."""
        folder = posixpath.dirname(self.path)
        paths = {str(model["name"]): model["file_path"] for model in self._models}
        return {
            project: path if "://" in path else posixpath.join(folder, path)
            for project, path in paths.items()
        }

    def projects(self) -> DataFrame:
        """Return `manifests` rows without `project_version`, which comes from the model."""
        rows = [
            _extract_scalar_strings(model, MODEL_KEYS)
            | _parse_shared_sections(self._content)
            for model in self._models
        ]
        manifests_df = self.spark.createDataFrame(rows, CONTROL_SCHEMAS["manifests"])
        return manifests_df.drop("project_version")


def read_manifest_texts(folders_df: DataFrame) -> DataFrame:
    """Parse `manifest_text` into `models`, `settings` and `validations` for each `folder_id`.

    All three are null if the text is null, invalid, or neither a mapping nor an empty document.
    """
    _require_yaml()
    ship_library(folders_df.sparkSession)
    manifest_schema = StructType.fromDDL(CONTROL_SCHEMAS["manifests"])
    schema = StructType(
        [
            folders_df.schema["folder_id"],
            manifest_schema["settings"],
            manifest_schema["validations"],
        ]
    )
    schema.add(
        "models", ArrayType(StructType([manifest_schema[name] for name in MODEL_KEYS]))
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | _parse_manifest(row["manifest_text"]) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return folders_df.select("folder_id", "manifest_text").mapInArrow(
        parse_batches, schema
    )


def explode_rule_targets(manifests_df: DataFrame) -> DataFrame:
    """Explode the output of `read_manifest_texts` into one row per rule target.

    A rule with no targets gets a single row with `target_pos` 0.
    """
    return (
        manifests_df.select(
            "folder_id", F.posexplode("validations").alias("rule_index", "rule")
        )
        .select("*", F.posexplode_outer("rule.targets").alias("target_index", "target"))
        .select(
            "folder_id",
            (F.col("rule_index") + 1).alias("rule_pos"),
            F.zeroifnull(F.col("target_index") + 1).alias("target_pos"),
            *(f"rule.{name}" for name in RULE_KEYS),
            "target.*",
        )
    )


def _require_yaml() -> None:
    if yaml is None:
        raise ImportError("Reading a manifest needs PyYAML: install tablewarden[yaml]")


def _parse_manifest(text: str | None) -> dict:
    try:
        content = _load_sections(text)
        models = [
            _extract_scalar_strings(model, MODEL_KEYS)
            for model in _get_entries(content, MODELS_SECTION)
        ]
        return {"models": models, **_parse_shared_sections(content)}
    except (ValueError, OverflowError):
        return {}


def _load_sections(text: str | None) -> Mapping:
    if text is None:
        raise ValueError("it is missing")
    try:
        content = yaml.safe_load(text)
    except (yaml.YAMLError, RecursionError) as exc:
        raise ValueError(f"it isn't valid YAML: {exc}") from exc
    if not isinstance(content, Mapping | None):
        raise ValueError("it is no mapping")
    return content or {}


def _parse_shared_sections(content: Mapping) -> dict:
    return {
        "settings": _extract_scalar_strings(
            _as_mapping(content.get(DEFAULTS_SECTION)), SETTING_KEYS
        ),
        "validations": list(map(_parse_rule, _get_entries(content, RULES_SECTION))),
    }


def _as_mapping(value: object) -> Mapping:
    return value if isinstance(value, Mapping) else {}


def _get_entries(section: Mapping, key: str) -> list[Mapping]:
    """Return the list under `key`, treating a non-list value or non-mapping entry as empty."""
    return (
        list(map(_as_mapping, section[key]))
        if isinstance(section.get(key), list)
        else []
    )


def _extract_scalar_strings(
    section: Mapping, keys_by_field: Mapping[str, str]
) -> dict[str, str]:
    """Extract scalar values as strings.

    Lists and mappings are skipped because YAML alias expansion can make them extremely large.
    """
    values = {field: section.get(key) for field, key in keys_by_field.items()}
    return {
        field: str(value).encode(errors="replace").decode()
        for field, value in values.items()
        if not isinstance(value, Mapping | list | None)
    }


def _parse_rule(rule: Mapping) -> dict:
    return _extract_scalar_strings(rule, RULE_KEYS) | {
        "targets": list(map(_parse_target, _get_entries(rule, "targets")))
    }


def _parse_target(target: Mapping) -> dict:
    """Parse a rule target, distinguishing a non-numeric threshold from a missing one."""
    row = _extract_scalar_strings(target, TARGET_KEYS)
    for bound in ("min", "max"):
        key = f"threshold_{bound}"
        row[f"has_{bound}"] = key in target
        row[key] = float(target[key]) if type(target.get(key)) in (int, float) else None
    return row
