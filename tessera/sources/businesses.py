"""Business documents under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.loaded import Loaded

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

SEARCH_FIELDS = ("name", "full_address", "city", "state", "latitude", "longitude", "categories")


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines document collection without schema inference."""
    return spark.read.schema(BUSINESS_SCHEMA).option("mode", "FAILFAST").json(path)


def load_businesses(businesses: DataFrame) -> Loaded:
    """Keep documents whose seven search fields are all present and whose
    coordinates are on the globe; quarantine the rest with the missing fields."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in SEARCH_FIELDS]),
        lambda v: v.isNotNull())
    bad_coords = ~(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ",")))
              .when(bad_coords, F.lit("coordinates_out_of_range")))
    tagged = businesses.select("business_id", *SEARCH_FIELDS, reason.alias("reason"))
    rows = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("business_id", "reason")
    return Loaded(rows, quarantine)
