"""Sources described by configuration: a properties file, a session setting or program arguments.

A source spec names a format, a location, reader options and optionally a schema (DDL).  Specs
merge field by field with precedence argument > session setting > properties file.

Keys (properties file and session settings use the same names after the prefix):
``format``, ``path``, ``schema`` and ``option.<name>``.  In a properties file they carry the
prefix ``source.``; as session settings, ``spark.tidewater.source.``; as arguments,
``key=value`` strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FILE_PREFIX = "source."
CONF_PREFIX = "spark.tidewater.source."
KEYS = ("format", "path", "schema")


@dataclass
class SourceSpec:
    format: str | None = None
    path: str | None = None
    schema: str | None = None
    options: dict = field(default_factory=dict)

    def overridden_by(self, other: "SourceSpec") -> "SourceSpec":
        return SourceSpec(other.format or self.format, other.path or self.path, other.schema or self.schema,
                          {**self.options, **other.options})


def _from_pairs(pairs: dict[str, str]) -> SourceSpec:
    spec = SourceSpec()
    for key, value in pairs.items():
        if key in KEYS:
            setattr(spec, key, value)
        elif key.startswith("option."):
            spec.options[key[len("option."):]] = value
    return spec


def spec_from_properties(text: str) -> SourceSpec:
    """Parse ``key=value`` lines (``#`` comments allowed) with the ``source.`` prefix."""
    pairs = {}
    for line in text.splitlines():
        line = line.strip()
        if not line or line.startswith(("#", "!")) or "=" not in line:
            continue
        key, value = line.split("=", 1)
        key = key.strip()
        if key.startswith(FILE_PREFIX):
            pairs[key[len(FILE_PREFIX):]] = value.strip()
    return _from_pairs(pairs)


def spec_from_conf(spark: SparkSession) -> SourceSpec:
    """Every session setting under the prefix, whether set at start or later."""
    settings = {**dict(spark.sparkContext.getConf().getAll()), **spark.conf.getAll}
    return _from_pairs({key[len(CONF_PREFIX):]: value for key, value in settings.items() if key.startswith(CONF_PREFIX)})


def spec_from_args(args: Sequence[str]) -> SourceSpec:
    return _from_pairs(dict(a.split("=", 1) for a in args if "=" in a))


def resolve_spec(spark: SparkSession, properties_path: str | None = None, args: Sequence[str] = ()) -> SourceSpec:
    """Merge the three origins; later ones override earlier ones field by field."""
    spec = SourceSpec()
    if properties_path:
        with open(properties_path, encoding="utf-8") as fh:
            spec = spec.overridden_by(spec_from_properties(fh.read()))
    spec = spec.overridden_by(spec_from_conf(spark))
    spec = spec.overridden_by(spec_from_args(args))
    if not spec.format or not spec.path:
        raise ValueError("the source needs at least a format and a path")
    return spec


def read_spec(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    reader = spark.read.format(spec.format).options(**spec.options)
    if spec.schema:
        reader = reader.schema(spec.schema)
    return reader.load(spec.path)


def read_configured(spark: SparkSession, properties_path: str | None = None, args: Sequence[str] = ()) -> DataFrame:
    """Read whatever source the configuration names."""
    return read_spec(spark, resolve_spec(spark, properties_path, args))
