"""Register the layers in the session catalog so they can be queried in SQL.

Everything is an external table or a view, so dropping one does not delete its files. Re-register
after a refresh to pick up new rows, tables and columns.
Names that start with an underscore are the base tables behind the views.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.types import StructType

from feedstrata.functions.paths import file_name
from feedstrata.functions.text import literal
from feedstrata.layers import clean as clean_tables
from feedstrata.layers.clean import CleanLayer
from feedstrata.layers.columns import (
    LINEAGE_COLUMNS,
    LOAD_COLUMNS,
    column_expressions,
    infer_table_layouts,
)
from feedstrata.layers.raw import RawLayer
from feedstrata.layers.reports import REPORTS, ReportLayer
from feedstrata.operators.ranking import top_n_per_group
from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import make_folder, qualify_path

_LAYER_PROPERTY = "feedstrata.layer"


@dataclass(frozen=True)
class SchemaNames:
    """Catalog schema name for each layer. Layers set to ``None`` are not registered."""

    raw: str | None = None
    clean: str | None = None
    reports: str | None = None

    @classmethod
    def with_prefix(cls, prefix: str) -> "SchemaNames":
        """Build the names ``<prefix>_raw``, ``<prefix>_clean`` and ``<prefix>_reports``."""
        return cls(f"{prefix}_raw", f"{prefix}_clean", f"{prefix}_reports")


def build_raw_table_comments(raw: RawLayer) -> DataFrame:
    """Build the catalog ``comment`` for each raw ``table_name``."""
    template = "Lines of the landed files named %s, every value as text."
    # Avoid max(): on strings, Spark would use a sort aggregate over one row per file.
    file_names_df = (
        raw.log.read()
        .select("table_name", file_name("source_file").alias("name"))
        .distinct()
    )
    max_name_df = top_n_per_group(file_names_df, ["table_name"], "name")
    return max_name_df.select(
        "table_name", format_string(template, "name").alias("comment")
    )


def register_raw_tables(raw: RawLayer, database: str) -> str:
    """Register a view per file name and return the name of the underlying lines table."""
    catalog = _Database.create(raw.spark, database, raw.folder, "raw")
    lines_table = catalog.add_batches(
        "_lines", raw.lines, "The lines of all tab-separated files."
    )
    catalog.add_batches(
        "_documents", raw.documents, "The population documents, values as text."
    )
    tables_df = infer_table_layouts(raw.loaded_files()).join(
        build_raw_table_comments(raw), "table_name"
    )
    for table in tables_df.toLocalIterator():
        data_columns = column_expressions(table.names, table.has_others)
        columns = [*data_columns, *LINEAGE_COLUMNS, *LOAD_COLUMNS]
        from_clause = f"{lines_table} WHERE table_name = {literal(table.table_name)}"
        catalog.add_view(
            to_catalog_identifier(table.table_name), columns, from_clause, table.comment
        )
    return lines_table


def register_clean_tables(clean: CleanLayer, database: str) -> None:
    """Register a view of each clean table's current rows, plus the rule count history table."""
    catalog = _Database.create(clean.spark, database, clean.folder, "clean")
    base_tables = {
        name: catalog.add(
            f"_{name}", clean.path(name), schema, f"All stored {name} rows."
        )
        for name, schema in clean_tables.TABLE_SCHEMAS.items()
    }
    catalog.add_batches(
        "rule_history", clean.rule_history, "What each rule found in each run."
    )

    def register_view(
        name: str, columns: Sequence[str], table: str, condition: str = "true"
    ) -> None:
        anti_join = (
            f"{base_tables[table]} ANTI JOIN {base_tables[clean_tables.SUPERSEDED]}"
        )
        from_clause = (
            f"{anti_join} USING ({', '.join(LINEAGE_COLUMNS)}) WHERE {condition}"
        )
        catalog.add_view(
            name, columns, from_clause, f"Clean {name} rows from the files held now."
        )

    for name in (*clean_tables.OBSERVATION_TABLES, clean_tables.POPULATION):
        register_view(name, ["*"], name)
    layouts = {
        row.table_name: row[1:]
        for row in infer_table_layouts(clean.text_files()).collect()
    }
    for name, table in clean_tables.TEXT_TABLES.items():
        columns = column_expressions(*layouts.get(name, ([], False)))
        register_view(
            name, [*LINEAGE_COLUMNS, *columns], table, f"table_name = {literal(name)}"
        )


def register_reports(reports: ReportLayer, database: str) -> None:
    """Register the latest version of each report under the report's name."""
    catalog = _Database.create(reports.spark, database, reports.folder, "report")
    for name, comment in REPORTS.items():
        catalog.add(
            name, reports.path(name), reports.read(name).schema.toDDL(), comment
        )


def to_catalog_identifier(table_name: str) -> str:
    """Convert a table name to a valid catalog identifier.

    Catalogs allow only letters, digits and underscores. Sanitized names get a hash suffix to
    avoid collisions.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", table_name):
        return table_name
    digest = hashlib.sha256(table_name.encode()).hexdigest()[:8]
    return f"t_{re.sub(r'[^a-z0-9_]', '_', table_name)}_{digest}"


@dataclass(frozen=True)
class _Database:
    spark: SparkSession
    name: str
    properties: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, folder: str, layer: str
    ) -> "_Database":
        # Use a dedicated subfolder, because dropping a database deletes its location.
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": name, "folder": f"{folder}/catalog"},
        )
        return cls(spark, name, f"TBLPROPERTIES ({_LAYER_PROPERTY} = '{layer}')")

    def add(
        self, table: str, path: str, schema: str, comment: str, nested: bool = False
    ) -> str:
        spark = self.spark
        qualified_name = f"{self.name}.{table}"
        make_folder(spark, path)
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {literal(qualify_path(spark, path))}"
            )
            spark.catalog.refreshTable(qualified_name)
        else:
            table_schema = StructType.fromDDL(schema)
            options = {"recursiveFileLookup": str(nested)}
            spark.catalog.createTable(
                qualified_name, path, "parquet", table_schema, comment, **options
            )
            spark.sql(f"ALTER TABLE {qualified_name} SET {self.properties}")
        return qualified_name

    def add_batches(self, name: str, table: BatchTable, comment: str) -> str:
        return self.add(
            name, table.folder, table.schema().toDDL(), comment, nested=True
        )

    def add_view(
        self, view: str, columns: Sequence[str], from_clause: str, comment: str
    ) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{view} COMMENT {literal(comment)} "
            f"{self.properties} AS SELECT {', '.join(columns)} FROM {from_clause}"
        )
