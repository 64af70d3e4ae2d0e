"""Build mart tables in dependency order, skipping those that are up to date."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.conventions import DEFAULT_AS_OF
from martwright.functions.measures import AMOUNT_TYPE, sum_or_zero
from martwright.marts.catalog import Marts
from martwright.marts.warehouse import HISTORY_TABLE, TABLES, Warehouse
from martwright.operators.rows import create_literal_df, union_by_name
from martwright.operators.sizing import (
    use_low_broadcast_threshold,
    use_small_partitions,
)
from martwright.quality.checks import run_checks, get_checked_tables
from martwright.quality.suites import DELIVERY_CHECKS, HR_CHECKS
from martwright.session import run_in_parallel
from martwright.sources.reader import Sources
from martwright.sources.store import CommitMetadata

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """A build run that updates the tables in ``warehouse`` from ``sources``.

    Each table is committed with metadata describing its inputs: raw table fingerprints, upstream table
    versions and, where relevant, the as-of date. A table whose metadata still matches is skipped, so an
    interrupted build can be resumed by rerunning it. ``force`` also rebuilds up-to-date tables, which is
    required after a code change.
    """

    sources: Sources
    warehouse: Warehouse
    as_of: date = DEFAULT_AS_OF
    force: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        as_of: date = DEFAULT_AS_OF,
        force: bool = False,
    ) -> "Build":
        return cls(
            Sources(spark, source_dir), Warehouse(spark, output_dir), as_of, force
        )

    def store(self, table_names: Iterable[str]) -> None:
        """Update the given tables and their upstream dependencies. Sources are validated before any write."""
        pending = _resolve_dependencies(table_names)
        raw_tables = sorted(
            {raw_table for name in pending for raw_table in TABLES[name].reads}
        )
        self.sources.validate(raw_tables)
        fingerprints = self.sources.fingerprints(raw_tables)
        while pending:
            ready = sorted(
                name for name in pending if pending.isdisjoint(TABLES[name].needs)
            )
            # Write all dimensions before facts so that readers never see an orphaned foreign key.
            batch = [name for name in ready if not TABLES[name].is_fact] or ready
            with use_small_partitions(self.sources.spark), use_low_broadcast_threshold(
                self.sources.spark
            ):
                run_in_parallel(
                    self.sources.spark,
                    lambda name: self._store_table(name, fingerprints),
                    batch,
                )
            pending -= set(batch)

    def test(self) -> DataFrame:
        """Run the delivery and HR data quality checks on the stored tables and save the results. Failures don't raise."""
        checks = DELIVERY_CHECKS + HR_CHECKS
        checked_tables = get_checked_tables(checks)
        results_table = self.warehouse.test_results()
        metadata = {"tables": self._versions(checked_tables)}
        if self.force or results_table.notes != metadata:
            with use_low_broadcast_threshold(self.sources.spark):
                results_table.replace(
                    run_checks(
                        {name: self.warehouse.read(name) for name in checked_tables},
                        checks,
                    ),
                    metadata,
                )
        return results_table.read()

    def summary(
        self, table_names: Iterable[str], total_type: str = AMOUNT_TYPE
    ) -> DataFrame:
        """Return each stored table's mart, schema, row count, maximum numeric key and, for facts, control total."""
        table_specs = [TABLES[name] for name in table_names]
        combined_df = union_by_name(
            self.warehouse.read(spec.name).selectExpr(
                f"'{spec.name}' AS table_name",
                f"bigint({spec.numeric_key or 'NULL'}) AS key",
                f"cast({spec.control_column or 'NULL'} AS {total_type}) AS amount",
            )
            for spec in table_specs
        )
        stats_df = combined_df.groupBy("table_name").agg(
            F.count("*").alias("row_count"),
            F.max("key").alias("max_key"),
            sum_or_zero("amount", total_type).alias("amount"),
        )
        tables_df = create_literal_df(
            self.sources.spark,
            "table_name string, mart string, schema_name string, is_fact boolean",
            [(spec.name, spec.mart, spec.schema, spec.is_fact) for spec in table_specs],
        )
        return (
            tables_df.join(stats_df, "table_name", "left")
            .fillna(0, ["row_count", "amount"])
            .withColumn("control_total", F.when(F.col("is_fact"), F.col("amount")))
            .drop("is_fact", "amount")
        )

    def _versions(self, table_names: Iterable[str]) -> dict[str, int]:
        return {name: self.warehouse.table(name).version for name in table_names}

    def _store_table(self, name: str, fingerprints: Mapping[str, str]) -> None:
        spec = TABLES[name]
        marts = Marts(
            self.sources, self.as_of, self.warehouse, spec.needs, spec.gathers_months
        )
        if name == HISTORY_TABLE:
            # History can't be rebuilt once old extracts are deleted, so it is only updated incrementally.
            self.warehouse.history().catch_up(marts.staged.project_extracts)
            log.info("%s is up to date", name)
            return
        metadata = {
            "as_of": self.as_of.isoformat() if spec.follows_as_of else None,
            "layout": spec.partition_by,
            "sources": {raw_table: fingerprints[raw_table] for raw_table in spec.reads},
            "tables": self._versions(spec.needs),
        }
        table = self.warehouse.table(name)
        if table.notes == metadata and not self.force:
            log.info("%s is up to date", name)
            return
        if name == "fact_project_financial_snapshot":
            marts.monthly_ledger = self._stored_ledger(
                marts, {"sources": metadata["sources"]}
            )
        self.warehouse.replace(
            name, getattr(marts, name), metadata, gathered=spec.gathers_months
        )
        log.info("%s is stored as version %d", name, table.version)

    def _stored_ledger(self, marts: Marts, metadata: CommitMetadata) -> DataFrame:
        """Return the stored monthly ledger, rebuilding it if stale or forced.

        Pricing the time entries dominates the snapshot's runtime and doesn't depend on the as-of date.
        """
        ledger = self.warehouse.monthly_ledger()
        if self.force or ledger.notes != metadata:
            return ledger.replace(marts.monthly_ledger, metadata)
        return ledger.read()


def _resolve_dependencies(table_names: Iterable[str]) -> set[str]:
    return {
        table
        for name in table_names
        for table in (name, *_resolve_dependencies(TABLES[name].needs))
    }
