"""Import jobs for external data: playlist log dumps and counts from other installations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.operators.history import newest_versions
from airtally.operators.quality import count_rejection_reason
from airtally.plans.staging import checkpointed, run_concurrently
from airtally.schemas import DUMP_LINES_SCHEMA, LOAD_KEY
from airtally.sources.dumps import REJECTED_OUTCOMES, mark_duplicates, parse_dump_lines
from airtally.sources.store import Store
from airtally.sources.table import Table


def ingest_dumps(store: Store, lines: DataFrame) -> DataFrame:
    """Insert new loads into the log, quarantine invalid lines and return each line's outcome.

    Dumps do not record arrival times, so ``landed_at`` is set to the event time.
    """
    outcomes = checkpointed(mark_duplicates(checkpointed(parse_dump_lines(lines))))
    outcome = col("outcome")
    loads = outcomes.filter(outcome == "loaded").select(
        *LOAD_KEY, col("ts").alias("landed_at")
    )
    rejected = outcomes.filter(outcome.isin(*REJECTED_OUTCOMES))
    run_concurrently(
        store.spark,
        partial(store.loads.insert_new, loads),
        partial(
            _quarantine_rows,
            store.rejected_lines,
            rejected.select(*DUMP_LINES_SCHEMA.names, outcome.alias("reason")),
        ),
    )
    return outcomes.drop("raw_line")


def import_counts(store: Store, incoming: DataFrame) -> None:
    """Upsert the latest version of each valid incoming count and quarantine invalid rows."""
    validated = incoming.withColumn("reason", count_rejection_reason())
    is_valid = col("reason").isNull()
    latest_counts = checkpointed(newest_versions(validated.filter(is_valid)))
    run_concurrently(
        store.spark,
        partial(store.history.upsert, latest_counts),
        partial(_quarantine_rows, store.rejected_counts, validated.filter(~is_valid)),
    )


def _quarantine_rows(quarantine: Table, rows: DataFrame) -> None:
    """Append rows not already quarantined. Nulls rule out a key, so whole rows are compared."""
    quarantine.append(rows.subtract(quarantine.read()) if quarantine.exists() else rows)
