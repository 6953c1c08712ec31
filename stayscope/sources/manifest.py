"""Create and read the manifest, which lists the cities to load, their load order and their file URLs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.storage import Location

MANIFEST_SCHEMA = (
    "city string, source_ord bigint, files array<struct<file_key: string, url: string>>"
)


def create_manifest(
    spark: SparkSession, cities: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Create a manifest from ``{city: {file key: url}}``. Cities are loaded in the order given."""
    rows = [
        (city, source_ord, list(files.items()))
        for source_ord, (city, files) in enumerate(cities.items())
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from Parquet, or from hand-written YAML whose ``cities`` entries have ``name`` and ``files``."""
    if not path.endswith((".yaml", ".yml")):
        return spark.read.parquet(path)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError("a YAML manifest needs the PyYAML package") from error
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    cities = yaml.load(location.read_text(), yaml.BaseLoader)["cities"]
    return create_manifest(spark, {city["name"]: city["files"] for city in cities})
