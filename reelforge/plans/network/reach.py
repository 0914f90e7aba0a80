"""Reachability, connected components and centrality in the catalogue graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.components import connected_components
from reelforge.operators.graph import compute_hop_distances, page_rank
from reelforge.operators.joins import join_summary, salted_join
from reelforge.plans.catalogue.cohort import known_for
from reelforge.sources.scratch import materialise
from reelforge.sources.tables import Tables, read_table


def expand_cohort_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable person's distance from the wanted list, counting a shared title as one hop."""
    tables = Tables(spark, data_dir)
    names = tables["name_basics"]
    wanted = tables["wanted"]
    links = materialise(known_for(names, tables["title_basics"]))
    name_seeds = join_summary(
        names, wanted.select("primary_name"), "primary_name", "left_semi"
    )
    title_seeds = join_summary(links, wanted.select("tconst"), "tconst", "left_semi")
    return compute_hop_distances(
        links,
        "nconst",
        "tconst",
        name_seeds.select("nconst").union(title_seeds.select("nconst")),
    )


def catalogue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people and titles, each of which can be extracted without dangling references.

    Each title is represented by the person with its minimum ``nconst``, so the graph has only person vertices.
    """
    tables = Tables(spark, data_dir)
    links = materialise(known_for(tables["name_basics"], tables["title_basics"]))
    representatives = links.groupBy("tconst").agg(F.min("nconst").alias("stand_in"))
    edges = (
        salted_join(links, representatives, "tconst")
        .filter("nconst <> stand_in")
        .select("nconst", "stand_in")
    )
    people = (
        tables["name_basics"]
        .selectExpr("nconst", "0 AS n_titles")
        .union(representatives.selectExpr("stand_in", "1"))
        .groupBy("nconst")
        .agg(F.sum("n_titles").alias("n_titles"))
        .join(connected_components(edges).toDF("nconst", "leader"), "nconst", "left")
    )
    members = materialise(people.withColumn("leader", F.coalesce("leader", "nconst")))
    components = members.groupBy("leader").agg(
        F.min("nconst").alias("component_id"),
        F.count("*").alias("n_people"),
        F.sum("n_titles").alias("n_titles"),
    )
    return salted_join(members.drop("n_titles"), components, "leader").drop("leader")


def title_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for titles in the credit graph, to prioritise important titles under a limited fetch quota."""
    links = materialise(
        read_table(spark, data_dir, "title_principals")
        .select("tconst", "nconst")
        .distinct()
    )
    return page_rank(links, "tconst", "nconst", iterations, damping).withColumnRenamed(
        "degree", "n_people"
    )
