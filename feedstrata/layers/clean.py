"""The clean layer: trimmed, typed and validated rows from the current version of each file."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_keys,
    transform_values,
    trim,
    try_element_at,
)

from feedstrata import feed
from feedstrata.functions import json_text
from feedstrata.functions.paths import has_file_name, table_name_for_file
from feedstrata.layers.columns import (
    LINEAGE_COLUMNS,
    select_by_header,
    with_named_columns,
)
from feedstrata.layers.raw import RawLayer
from feedstrata.model.population import RECORD_SCHEMA, RECORDS_KEY, flatten_records
from feedstrata.operators.cleaning import cast_columns
from feedstrata.operators.rules import (
    enforce_rules,
    filter_valid_rows,
    compute_rule_metrics,
)
from feedstrata.operators.stacking import union_tables
from feedstrata.session import run_concurrently
from feedstrata.storage.batches import BatchTable
from feedstrata.storage.tables import publish, get_published_path, read_or_empty
from feedstrata.streaming.runs import append_stream

OBSERVATION_TABLES = (
    table_name_for_file(feed.CURRENT_FILE),
    table_name_for_file(feed.HISTORY_FILE),
)
SERIES = table_name_for_file(feed.SERIES_FILE)
PASS_THROUGH = "pass_through"
POPULATION = "population"
SUPERSEDED = "superseded"

_PASS_THROUGH_TABLES = [table_name_for_file(name) for name in feed.PASS_THROUGH_FILES]

# Maps each table whose columns come from its file headers to the physical table that stores it.
TEXT_TABLES = {SERIES: SERIES} | dict.fromkeys(_PASS_THROUGH_TABLES, PASS_THROUGH)

_LINEAGE_SCHEMA = "source_file string, delivery bigint"
_OBSERVATION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in feed.OBSERVATION_TYPES.items()
)
_TEXT_SCHEMA = "fields map<string,string>, table_name string"

TABLE_SCHEMAS = {
    **dict.fromkeys(OBSERVATION_TABLES, f"{_LINEAGE_SCHEMA}, {_OBSERVATION_SCHEMA}"),
    **dict.fromkeys([SERIES, PASS_THROUGH], f"{_LINEAGE_SCHEMA}, {_TEXT_SCHEMA}"),
    POPULATION: f"{_LINEAGE_SCHEMA}, {RECORD_SCHEMA}",
    SUPERSEDED: _LINEAGE_SCHEMA,
}

_RULE_HISTORY_SCHEMA = (
    "run_no int, dataset string, rule string, total_rows bigint, failed_rows bigint, "
    "dropped_rows bigint"
)


@dataclass(frozen=True)
class CleanLayer:
    """Observation, series, code list and population tables, loaded from the raw layer.

    Apart from the series, the data is append-only, so a refresh only processes new files.
    When a file is replaced or removed, its old version is recorded as superseded, and all read
    methods filter out those rows.
    """

    spark: SparkSession
    folder: str

    @property
    def rule_history(self) -> BatchTable:
        """Counts of checked, failed and dropped rows per run, file name and rule."""
        return BatchTable(
            self.spark, f"{self.folder}/rule_history", _RULE_HISTORY_SCHEMA
        )

    def load(self, raw: RawLayer, run: int | None = None) -> None:
        """Load all available raw data into the clean tables, then stop.

        ``run`` defaults to the number of deliveries so far. A retried or resumed run therefore
        gets the same number, and its rule metrics are written only once.
        """
        if run is None:
            run = raw.log.read().agg(F.max("delivery") + 1).first()[0] or 0
        steps = [
            partial(self._append_observations, raw, name) for name in OBSERVATION_TABLES
        ]
        other_steps = (
            self.load_pass_through,
            self.load_population,
            self._replace_series,
        )
        steps += [partial(step, raw) for step in (*other_steps, self._list_superseded)]
        run_concurrently(self.spark, [*steps, partial(self._count_failures, raw, run)])

    def load_pass_through(self, raw: RawLayer) -> None:
        """Incrementally load only the code lists and free-text tables, partitioned by table."""
        lines = _trim_fields(raw.lines.only(*_PASS_THROUGH_TABLES).stream())
        append_stream(
            lines, f"{self.folder}/{PASS_THROUGH}", partition_by=["table_name"]
        )

    def load_population(self, raw: RawLayer) -> None:
        """Incrementally load only the population records."""
        records = enforce_rules(
            _extract_records(raw.documents.stream()), feed.POPULATION_RULES
        )
        append_stream(records, f"{self.folder}/{POPULATION}")

    def path(self, table: str) -> str:
        """Return the path of a table in :data:`TABLE_SCHEMAS`. Its data includes superseded rows."""
        folder = f"{self.folder}/{table}"
        return get_published_path(self.spark, folder) or f"{folder}/data"

    def observations(self, file_name: str = feed.CURRENT_FILE) -> DataFrame:
        """Return the observations from files with exactly this name."""
        return self._in_force(table_name_for_file(file_name)).filter(
            has_file_name("source_file", file_name)
        )

    def population(self) -> DataFrame:
        """Return the yearly records from the population documents."""
        return self._in_force(POPULATION)

    def pass_through_lines(self) -> DataFrame:
        """Return all code list and free-text lines, with ``table_name`` and ``fields``."""
        return self._in_force(PASS_THROUGH)

    def text_files(self) -> DataFrame:
        """Return the ``header`` of each file that has lines in one of the :data:`TEXT_TABLES`."""
        lines = self.pass_through_lines().unionByName(self._in_force(SERIES))
        header = map_keys("fields").alias("header")
        return lines.select("table_name", *LINEAGE_COLUMNS, header).distinct()

    def text_table(self, table: str) -> DataFrame:
        """Read one of the :data:`TEXT_TABLES`, with columns inferred from its file headers."""
        table_filter = col("table_name") == table
        lines = self._in_force(TEXT_TABLES[table]).filter(table_filter)
        return with_named_columns(lines, self.text_files().filter(table_filter))

    def text_columns(self, file_name: str, header_names: Sequence[str]) -> DataFrame:
        """Select columns from the series or pass-through files with exactly this name."""
        table = table_name_for_file(file_name)
        lines = self._in_force(TEXT_TABLES[table]).filter(col("table_name") == table)
        return select_by_header(
            lines.filter(has_file_name("source_file", file_name)), header_names
        )

    def _append_observations(self, raw: RawLayer, table: str) -> None:
        observations = _parse_observations(raw.lines.only(table).stream())
        append_stream(
            enforce_rules(observations, feed.OBSERVATION_RULES),
            f"{self.folder}/{table}",
        )

    def _replace_series(self, raw: RawLayer) -> None:
        valid_df = filter_valid_rows(_read_series(raw), feed.SERIES_RULES)
        publish(valid_df.drop("series_id"), SERIES, self.folder)

    def _count_failures(self, raw: RawLayer, run: int) -> None:
        """Record rule metrics for the deliveries since the last run and for all series."""
        last_run = self.rule_history.next_batch() - 1
        if run <= last_run:
            return

        def read_new_rows(table: BatchTable) -> DataFrame:
            return table.read().filter(col("delivery").between(last_run, run - 1))

        datasets = {
            name: (
                _parse_observations(
                    read_new_rows(raw.lines.only(table_name_for_file(name)))
                ),
                feed.OBSERVATION_RULES,
            )
            for name in (feed.CURRENT_FILE, feed.HISTORY_FILE)
        }
        datasets[feed.SERIES_FILE] = (_read_series(raw), feed.SERIES_RULES)
        datasets[feed.POPULATION_FILE] = (
            _extract_records(read_new_rows(raw.documents)),
            feed.POPULATION_RULES,
        )
        metrics = {
            name: compute_rule_metrics(
                df.filter(has_file_name("source_file", name)), rules
            )
            for name, (df, rules) in datasets.items()
        }
        history = union_tables(metrics, "dataset").select(lit(run).alias("run_no"), "*")
        self.rule_history.append(history, run)

    def _list_superseded(self, raw: RawLayer) -> None:
        versions = raw.log.read().select(*LINEAGE_COLUMNS)
        latest_versions = versions.groupBy("source_file").agg(
            F.max("delivery").alias("delivery")
        )
        superseded_versions = versions.join(
            latest_versions, list(LINEAGE_COLUMNS), "anti"
        )
        # This table only grows. Not creating it while it is empty saves readers a join.
        if not superseded_versions.isEmpty():
            publish(superseded_versions, SUPERSEDED, self.folder)

    def _stored(self, table: str) -> DataFrame:
        return read_or_empty(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def _in_force(self, table: str) -> DataFrame:
        return self._stored(table).join(
            self._stored(SUPERSEDED), list(LINEAGE_COLUMNS), "anti"
        )


def _parse_observations(lines: DataFrame) -> DataFrame:
    return cast_columns(
        select_by_header(lines, list(feed.OBSERVATION_TYPES)), feed.OBSERVATION_TYPES
    )


def _trim_fields(lines: DataFrame) -> DataFrame:
    fields = transform_values("fields", lambda _, value: trim(value))
    return lines.select(*LINEAGE_COLUMNS, fields.alias("fields"), "table_name")


def _read_series(raw: RawLayer) -> DataFrame:
    series_id = try_element_at("fields", lit("series_id"))
    return _trim_fields(raw.lines.only(SERIES).read()).withColumn(
        "series_id", series_id
    )


def _extract_records(documents: DataFrame) -> DataFrame:
    records_json = json_text.mark_strings(try_element_at("fields", lit(RECORDS_KEY)))
    return flatten_records(documents, records_json, *LINEAGE_COLUMNS)
