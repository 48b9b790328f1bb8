"""Feature table job: materialize SQL scripts as tables in a schema, then summarise the tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from yescast.functions.sql_text import quoted
from yescast.operators.summary import TableSummary, summarise_sample
from yescast.runtime import parallel_map
from yescast.sources.catalog import create_table, qualified_name, read_script
from yescast.sources.datasets import Source

SCRIPTS_FOLDER = str(Path(__file__).parent / "scripts")


@dataclass(frozen=True)
class BuildConfig:
    """Build configuration. Each ``<name>.sql`` in ``scripts_folder`` populates table ``<name>`` in ``schema``.

    ``tables`` selects the scripts to run and their order; ``create_all`` appends all remaining scripts. Existing
    tables are replaced if ``force`` is set and skipped otherwise. ``sources`` are registered as temporary views
    that scripts can query alongside catalog tables.
    """

    schema: str = "interim"
    tables: Sequence[str] = ()
    create_all: bool = True
    force: bool = True
    scripts_folder: str = SCRIPTS_FOLDER
    sources: Mapping[str, Source] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        script_names = (
            sorted(path.name for path in Path(self.scripts_folder).glob("*.sql"))
            if self.create_all
            else []
        )
        return list(
            dict.fromkeys(
                name.removesuffix(".sql") for name in (*self.tables, *script_names)
            )
        )


def build_tables(spark: SparkSession, config: BuildConfig) -> dict[str, str]:
    """Build the selected tables and return the status of each. A missing script fails before any table is built."""
    scripts = {
        name: read_script(config.scripts_folder, name) for name in config.table_names()
    }
    for name, source in config.sources.items():
        source.load(spark).createOrReplaceTempView(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(config.schema)}")
    return {
        name: create_table(
            spark, config.schema, name, script, drop_if_exists=config.force
        )
        for name, script in scripts.items()
    }


def run(spark: SparkSession, config: BuildConfig) -> list[TableSummary]:
    """Build the tables, then print and return a summary of each stored table."""

    def summarise_table(name: str) -> TableSummary:
        return summarise_sample(
            spark.table(qualified_name(config.schema, name)), config.schema, name
        )

    summaries = parallel_map(spark, summarise_table, build_tables(spark, config))
    for summary in summaries:
        print(summary.markdown(), end="\n\n")
    return summaries
