"""Test that streaming tables match their SQL definitions after a mid-batch crash and restart."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql_definition
from tests.odd_extract import FILES_PER_TABLE
from wardhouse import ENCOUNTER, OBSERVATION, PATIENT, RESOURCES
from wardhouse.resources import AUDIT_COLUMNS
from wardhouse.scratch import scratch_folder
from wardhouse.sources.datasets import Dataset, records_schema
from wardhouse.sources.tables import Database
from wardhouse.streaming import live_marts, monitors, silver

# SQL definition name -> (update function, table whose second write crashes, optional write method).
STREAMING_TABLES = {
    "silver_observation_history": (
        lambda database, bronze, _: silver.keep_history(
            database, OBSERVATION, bronze[OBSERVATION]
        ),
        "silver_observation",
        "write_idle",
    ),
    "stream_current_encounters": (
        lambda database, bronze, _: silver.upsert_latest(
            database, ENCOUNTER, bronze[ENCOUNTER]
        ),
        "current_encounter",
    ),
    "change_only_history": (
        lambda database, bronze, _: silver.merge_change_only_history(
            database, PATIENT, bronze[PATIENT], ["updated_at", *AUDIT_COLUMNS]
        ),
        "silver_patient",
    ),
    "stream_encounter_master": (
        lambda database, bronze, _: live_marts.update_encounter_master(
            database, bronze
        ),
        "live_master_condition",
    ),
    "stream_observation_enrichment": (
        lambda database, bronze, dataset: live_marts.update_observation_feed(
            database, bronze[OBSERVATION], dataset.current(PATIENT)
        ),
        "observation_feed",
    ),
    "stream_hourly_update_counts": (
        lambda database, bronze, _: monitors.update_hourly_counts(database, bronze),
        "hourly_tallies",
    ),
    "stream_drift_alerts": (
        lambda database, bronze, _: monitors.update_drift_register(database, bronze),
        "drift_register",
    ),
}
JOBS_MERGED_BEFORE_CRASH = {
    "stream_current_encounters",
    "change_only_history",
    "stream_encounter_master",
}


class CrashingDatabase(Database):
    """Database that raises after the second write to a target table, before the batch commits."""

    def __init__(self, spark, target_table, method_name="show_in_catalog"):
        super().__init__(spark, scratch_folder(spark, "live"))
        self.victim = target_table
        self.step = method_name
        self.writes = 0

    def table(self, name, *table_args):
        return self._watched(name, super().table(name, *table_args), "write")

    def switched_table(self, name, *table_args):
        return self._watched(name, super().switched_table(name, *table_args), self.step)

    def _watched(self, name, table, method_name):
        def crash_after_second_write(*args, **kwargs):
            getattr(type(table), method_name)(*args, **kwargs)
            self.writes += 1
            if self.writes == 2:
                raise OSError("made-up crash")

        crashing_cls = type(
            "Crashing", (type(table),), {method_name: crash_after_second_write}
        )
        return crashing_cls(**vars(table)) if name == self.victim else table


@pytest.fixture(scope="module")
def kept_through_a_crash(spark, odd_dir):
    def read_bronze_stream(resource):
        reader = spark.readStream.schema(records_schema(resource)).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(f"{odd_dir}/{resource.slug}_records.parquet")

    def crash_and_restart(name):
        update_table, *crash_args = STREAMING_TABLES[name]
        bronze = {resource: read_bronze_stream(resource) for resource in RESOURCES}
        database = CrashingDatabase(spark, *crash_args)
        dataset = Dataset(spark, odd_dir)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            update_table(database, bronze, dataset)
        # Expect one write per batch, plus one for the replay unless its rows are already merged.
        expected_writes = FILES_PER_TABLE + (name not in JOBS_MERGED_BEFORE_CRASH)
        for _ in ("restart", "run without new rows"):
            table = update_table(database, bronze, dataset)
            assert database.writes == expected_writes
        return table.read()

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(crash_and_restart, name) for name in STREAMING_TABLES}


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_streaming_table_is_correct_after_batch_replay(
    name, kept_through_a_crash, odd_dir
):
    result_df = kept_through_a_crash[name].result()
    assert_matches_sql_definition(result_df.drop("condition_id"), name, odd_dir)
