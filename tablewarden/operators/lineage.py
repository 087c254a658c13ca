"""Lineage of declared tables: downstream impact, check order and root cause analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import normalize_text
from tablewarden.operators import graph
from tablewarden.operators.history import get_latest_outcomes
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize


def find_downstream_datasets(references: DataFrame) -> DataFrame:
    """Return each dataset's direct and transitive dependents, with the minimum number of hops."""
    return graph.shortest_paths(references).select(
        F.col("parent").alias("dataset"),
        F.col("child").alias("dependent_dataset"),
        "hops",
    )


def compute_check_order(datasets: DataFrame, references: DataFrame) -> DataFrame:
    """Assign each dataset a topological level (`wave`) for loading and checking.

    Datasets in the same cycle share a group and a wave.
    """
    return graph.compute_topological_levels(
        datasets.toDF("node"), references
    ).withColumnRenamed("node", "dataset")


def find_dataset_components(datasets: DataFrame, references: DataFrame) -> DataFrame:
    """Return each dataset's connected component, with its dataset and reference counts."""
    members = graph.connected_components(datasets.toDF("node"), references).toDF(
        "dataset", "component_id"
    )
    parent_counts = references.groupBy(F.col("child").alias("dataset")).agg(
        F.count_distinct("parent").alias("parents")
    )
    component_sizes = (
        members.join(parent_counts, "dataset", "left")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("component_size"),
            F.zeroifnull(F.sum("parents")).alias("reference_count"),
        )
    )
    return join_lookup(members, component_sizes, ["component_id"]).select(
        "dataset", *component_sizes.columns
    )


def find_root_causes(
    references: DataFrame, history: DataFrame, testcases: DataFrame
) -> DataFrame:
    """Return failing datasets with counts of their failing ancestors and descendants.

    A root cause has no failing ancestor outside its own cycle and should be fixed first.
    """
    failing_datasets = materialize(
        get_latest_outcomes(history)
        .filter("failed")
        .join(testcases, "tst_idf")
        .groupBy(normalize_text("tst_table_cible").alias("node"))
        .agg(F.count("*").alias("failing_checks"))
    )
    for endpoint in graph.EDGE_COLUMNS:
        references = join_lookup(
            references,
            failing_datasets.select("node").toDF(endpoint),
            [endpoint],
            "left_semi",
        )
    return graph.count_ancestors_and_descendants(failing_datasets, references).toDF(
        "dataset", "failing_checks", "upstream_count", "downstream_count", "is_root"
    )
