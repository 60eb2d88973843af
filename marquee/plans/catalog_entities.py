"""The catalog's name lists as relational tables.

People, countries and genres become entities with random surrogate keys, and
each show gets links to its own. Keys are random, so the entities are written
once and every join reads the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import strip_whitespace
from marquee.session import new_run_dir
from marquee.sources.tables import read_table

# List column, name of its link, kind of entity.
NAME_LISTS = [
    ("director", "director", "person"),
    ("cast", "cast", "person"),
    ("country", "country", "country"),
    ("listed_in", "genre", "genre"),
]


def show_names(titles: DataFrame) -> DataFrame:
    """Distinct (show_id, link, kind, name) of the comma lists; white space
    around a name is dropped, as are empty names."""
    lists = F.array(*[F.struct(F.lit(link).alias("link"), F.lit(kind).alias("kind"), F.split(column, ",").alias("names"))
                      for column, link, kind in NAME_LISTS])
    return (titles.select("show_id", F.inline(lists))
            .select("show_id", "link", "kind", F.explode("names").alias("name"))
            .withColumn("name", strip_whitespace("name")).where("name <> ''").distinct())


def relational_model(spark: SparkSession, titles: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/entities`` (name, entity_id; one partition for each kind)
    and ``out_dir/links`` (show_id, link, name, entity_id); returns the links."""
    names = show_names(titles)
    (names.select("kind", "name").distinct().withColumn("entity_id", F.uuid())
     .write.partitionBy("kind").parquet(f"{out_dir}/entities"))
    entities = spark.read.schema("name string, entity_id string, kind string").parquet(f"{out_dir}/entities")
    (names.join(entities, ["kind", "name"]).select("show_id", "link", "name", "entity_id")
     .write.parquet(f"{out_dir}/links"))
    return spark.read.parquet(f"{out_dir}/links")


def relational_model_job(spark: SparkSession, base: str) -> DataFrame:
    return relational_model(spark, read_table(spark, base, "titles"), new_run_dir(spark, "catalog-model"))
