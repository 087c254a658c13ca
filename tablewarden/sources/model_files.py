"""Parse DBML models into `declared_tables` rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions import dbml
from tablewarden.functions.text import strip
from tablewarden.operators.relational import union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.sources import files
from tablewarden.sources.scratch import materialize

# Keywords of statements that don't affect checks: at the top level, and inside a table.
_DESCRIPTIVE_KEYWORDS = ("project", "enum", "tablegroup", "note")
_NON_COLUMN_KEYWORDS = ("note", "indexes")


def read_model_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each project's model file into a row of `project_name` and `text`."""
    for path in paths.values():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no model file {path}")
    return union_all(
        spark.read.text(path, wholetext=True).select(
            F.lit(project).alias("project_name"), F.col("value").alias("text")
        )
        for project, path in paths.items()
    )


class ModelTexts:
    """Parses tables, references and versions from one DBML `text` per `project_name`."""

    def __init__(self, texts_df: DataFrame):
        exploded_statements = F.posexplode(dbml.statements(F.col("text"))).alias(
            "position", "statement"
        )
        head, lines = F.col("head"), F.col("lines")
        self._statements = materialize(
            texts_df.select("project_name", exploded_statements).select(
                "project_name",
                "position",
                "statement.head",
                dbml.keyword(F.col("statement.head")).alias("keyword"),
                dbml.statements(F.col("statement.body")).alias("lines"),
            )
        )
        self._tables = self._statements.filter(head.rlike(dbml.TABLE))
        standalone_refs = F.when(F.size(lines) > 0, lines["head"]).otherwise(
            F.array(head)
        )
        refs = F.when(head.rlike(dbml.TABLE), dbml.inline_links(head, lines)).when(
            F.col("keyword") == "ref", standalone_refs
        )
        self._references = self._resolved(
            self._statements.select(
                "project_name", "position", F.posexplode(refs).alias("link_pos", "link")
            )
        )

    def versions(self) -> DataFrame:
        """Return the `project_version` from each model's Project block."""
        version = dbml.property_value(F.col("lines.head"), "version")
        project_blocks_df = self._statements.filter(F.col("keyword") == "project")
        return project_blocks_df.groupBy("project_name").agg(
            F.max(version).alias("project_version")
        )

    def tables(self) -> DataFrame:
        """Return `declared_tables` rows, with each table's `position` in place of its number."""
        ref_struct = F.struct(
            "child_cols",
            F.col("parent.schema_name").alias("parent_schema"),
            F.col("parent.table_name").alias("parent_table"),
            "parent_cols",
        ).alias("ref")
        sorted_refs = F.sort_array(
            F.collect_list(F.struct("position", "link_pos", ref_struct))
        )
        refs_df = self._references.groupBy(
            "project_name", F.col("child").alias("name")
        ).agg(sorted_refs["ref"].alias("refs"))
        return (
            self._tables.withColumn("name", dbml.table_name(F.col("head")))
            .join(refs_df, ["project_name", "name"], "left")
            .select(
                "position",
                "project_name",
                "name.*",
                dbml.columns(F.col("lines")).alias("cols"),
                F.coalesce("refs", F.array()).alias("refs"),
            )
        )

    def faults(self) -> DataFrame:
        """Return each `statement` that can't be parsed or is a reference from an undeclared table.

        Ignoring one would silently leave a column or a reference unchecked.
        """
        head = F.col("head")
        is_recognized = head.rlike(dbml.TABLE) | F.col("keyword").isin(
            "ref", *_DESCRIPTIVE_KEYWORDS
        )
        lines_df = self._tables.select("project_name", F.inline("lines"))
        invalid_dfs = (
            self._statements.filter(~is_recognized),
            lines_df.filter(
                ~head.rlike(dbml.COLUMN)
                & ~dbml.keyword(head).isin(*_NON_COLUMN_KEYWORDS)
            ),
            self._references.filter(F.col("child").isNull()).withColumnRenamed(
                "link", "head"
            ),
        )
        return union_all(invalid_dfs).select(
            "project_name", strip(head).alias("statement")
        )

    def _resolved(self, raw_refs_df: DataFrame) -> DataFrame:
        """Resolve table aliases in references. A parent need not be declared in the same model."""
        name = dbml.table_name(F.col("head"))
        alias = dbml.table_alias(F.col("head"))
        name_or_alias = F.explode(F.array(name, alias))
        lookup_df = self._tables.select(
            "project_name", name_or_alias, name.alias("name")
        ).distinct()
        refs_df = raw_refs_df.withColumn("ends", dbml.link_ends(F.col("link")))
        for side in ("child", "parent"):
            unresolved_df = refs_df.withColumns(
                {
                    "written": F.col(f"ends.{side}.table"),
                    f"{side}_cols": F.col(f"ends.{side}.cols"),
                }
            )
            join_keys = ["project_name", "written"]
            refs_df = join_lookup(
                unresolved_df, lookup_df.toDF(*join_keys, side), join_keys, "left"
            )
        return materialize(
            refs_df.withColumn("parent", F.coalesce("parent", "written"))
        )
