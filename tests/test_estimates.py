"""Compare sketch estimates with exact results and evaluate models on held-out stays."""

import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_python as plain
from tests.comparing import assert_same_rows, run_sql_definition, collect_rows
from wardhouse import ENCOUNTER, PATIENT
from wardhouse.functions.times import DAY, shift_timestamp
from wardhouse.jobs import estimates
from wardhouse.jobs.defaults import MODEL_CUTOFF
from wardhouse.models.segments import MEASURES
from wardhouse.models.stays import predict_length_of_stay, predict_readmission
from wardhouse.sources.datasets import Dataset

CUTOFF = MODEL_CUTOFF.replace(tzinfo=None)


def parametrize_job(name):
    return pytest.mark.parametrize("job", [name])


def get_expected_rows(name, data_dir):
    columns, rows = run_sql_definition(name, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def actual_days(stay):
    has_valid_discharge = (
        stay["discharge_time"] and stay["discharge_time"] >= stay["admission_time"]
    )
    return stay["length_of_stay_days"] if has_valid_discharge else None


@parametrize_job("approx_distinct_patients")
def test_distinct_patient_counts_are_within_five_percent(job, result_of, any_dir):
    patient_ids = defaultdict(list)
    for row in get_expected_rows("current_observations", any_dir):
        if (
            row["patient_id"]
            and row["effective_timestamp"]
            and row["observation_name"] is not None
        ):
            for period in (f"{row['effective_timestamp']:%Y-%m}", "all"):
                patient_ids[row["observation_name"], period].append(row["patient_id"])
    rows = collect_rows(result_of(job))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(ids)) for key, ids in patient_ids.items()],
    )
    for name, period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(patient_ids[name, period])), rel=0.05)


@parametrize_job("approx_value_percentiles")
def test_percentile_rank_error_is_within_one_percent(job, result_of, any_dir):
    values = defaultdict(list)
    for row in get_expected_rows("current_measurements", any_dir):
        values[row["observation_name"]].append(row["value_numeric"])
    rows = collect_rows(result_of(job))
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, len(group)) for name, group in values.items()],
    )
    for name, count, *quantiles in rows:
        for level, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert (
                sum(value < estimate for value in values[name])
                <= (level + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values[name])
                >= (level - 0.01) * count - 1
            )


@parametrize_job("approx_heavy_patients")
def test_reports_all_heavy_hitters_and_no_infrequent_references(
    job, result_of, any_dir
):
    rows = collect_rows(result_of(job))
    for resource_type in ("Encounter", "Condition", "Observation"):
        subjects = (
            row["subject"]
            for row in plain.read_rows(any_dir, f"{resource_type.lower()}_records")
        )
        counts = Counter(subject["reference"] for subject in subjects if subject)
        del counts[None]
        total = counts.total()
        reported = {row[1]: row[2:] for row in rows if row[0] == resource_type}
        assert {ref for ref, count in counts.items() if count >= total / 100} <= set(
            reported
        )
        for reference, (estimate, total_rows) in reported.items():
            assert total_rows == total
            assert abs(estimate - counts[reference]) <= total / 200 <= counts[reference]


@parametrize_job("length_of_stay_model")
def test_predicts_length_for_every_holdout_stay(job, result_of, any_dir):
    holdout_stays = [
        stay
        for stay in get_expected_rows("inpatient_stays", any_dir)
        if stay["admission_time"] >= CUTOFF
    ]
    rows = collect_rows(result_of(job))
    assert_same_rows(
        [row[:2] for row in rows],
        [(s["encounter_id"], actual_days(s)) for s in holdout_stays],
    )
    assert all(0 <= predicted < float("inf") for *_, predicted in rows)


@parametrize_job("readmission_risk_model")
def test_predicts_risk_for_every_holdout_discharge(job, result_of, any_dir):
    holdout_discharges = [
        (stay["encounter_id"], stay["discharge_time"], stay["readmitted"])
        for stay in get_expected_rows("readmissions_30_day", any_dir)
        if stay["discharge_time"] >= CUTOFF
    ]
    rows = collect_rows(result_of(job))
    assert_same_rows([row[:3] for row in rows], holdout_discharges)
    assert all(0 <= risk <= 1 for *_, risk in rows)


@parametrize_job("patient_segments")
def test_segments_use_exact_medians_and_halve_the_variance(job, result_of, any_dir):
    measurements_by_patient = defaultdict(lambda: defaultdict(list))
    for row in get_expected_rows("current_measurements", any_dir):
        measurements_by_patient[row["patient_id"]][row["observation_name"]].append(
            row["value_numeric"]
        )
    expected = [
        (
            patient_id,
            *(statistics.median(measurements[name]) for name in MEASURES.values()),
        )
        for patient_id, measurements in measurements_by_patient.items()
        if patient_id and all(name in measurements for name in MEASURES.values())
    ]
    rows = collect_rows(result_of(job))
    assert_same_rows([row[:4] for row in rows], expected)
    segments = np.array([row[4] for row in rows])
    assert set(segments) <= set(range(5))
    if len(rows) >= 100:
        medians = np.array([row[1:4] for row in rows])
        percentile_ranks = (medians[:, None] > medians[None]).mean(axis=1)
        clusters = [percentile_ranks[segments == segment] for segment in range(5)]
        assert all(map(len, clusters))
        sums_of_squares = [
            ((group - group.mean(axis=0)) ** 2).sum()
            for group in (percentile_ranks, *clusters)
        ]
        assert sum(sums_of_squares[1:]) <= sums_of_squares[0] / 2


def test_stay_model_beats_mean_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    completed_stays = [
        stay
        for stay in get_expected_rows("inpatient_stays", data_dir)
        if actual_days(stay) is not None
    ]
    training_mean = statistics.fmean(
        actual_days(stay) for stay in completed_stays if stay["discharge_time"] < CUTOFF
    )
    predictions = collect_rows(estimates.length_of_stay_model(spark, data_dir).dropna())
    absolute_error = sum(
        abs(actual - predicted) for _, actual, predicted in predictions
    )
    assert absolute_error <= 0.85 * sum(
        abs(actual - training_mean) for _, actual, _ in predictions
    )


def test_both_models_learn_high_cardinality_reason_feature(spark):
    """Use synthetic stays where only odd reason codes last nine days, with readmission a week later."""
    visits_df = spark.range(2000 * 4).selectExpr(
        "id",
        "id % 2 AS is_odd",
        "explode(sequence(0, id % 2)) AS is_return",
        "id < 2000 AS is_later",
    )
    admission_day = F.expr("IF(is_later, 20160, 19900) + 16 * is_return")
    encounters_df = visits_df.select(
        F.concat_ws("-", "id", "is_return").alias("encounter_id"),
        F.concat(F.lit("Patient/"), "id").alias("patient_reference"),
        F.lit("inpatient encounter").alias("encounter_class"),
        F.expr("IF(is_return = 1, 'return', string(id % 2000))").alias(
            "primary_reason"
        ),
        F.timestamp_seconds(86400 * admission_day.cast("long")).alias("admission_time"),
        F.timestamp_seconds(86400 * (admission_day + 9 * F.col("is_odd"))).alias(
            "discharge_time"
        ),
    ).to(ENCOUNTER.flat_schema())
    patients_df = spark.createDataFrame([], PATIENT.flat_schema())
    is_index_stay = "encounter_id LIKE '%-0'"
    lengths_df = predict_length_of_stay(
        encounters_df, patients_df, MODEL_CUTOFF
    ).filter(is_index_stay)
    assert lengths_df.filter("abs(predicted_days - actual_days) < 1").count() == 2000
    risks_df = predict_readmission(encounters_df, patients_df, MODEL_CUTOFF).filter(
        is_index_stay
    )
    assert risks_df.filter("(risk > 0.5) = readmitted").count() == 2000


def test_stay_model_has_no_discharge_time_leakage(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    encounters_df = dataset.current(ENCOUNTER)
    patients_df = dataset.current(PATIENT)
    shifted_discharge = F.when(
        F.col("admission_time") >= MODEL_CUTOFF,
        shift_timestamp("discharge_time", 40 * DAY),
    )
    shifted_df = encounters_df.withColumn(
        "discharge_time", shifted_discharge.otherwise(F.col("discharge_time"))
    )
    original_predictions_df, shifted_predictions_df = (
        predict_length_of_stay(stays_df, patients_df, MODEL_CUTOFF).drop("actual_days")
        for stays_df in (encounters_df, shifted_df)
    )
    assert_same_rows(original_predictions_df, collect_rows(shifted_predictions_df))


def test_risk_model_ranks_readmitted_stays_higher(spark, data_root):
    predictions_df = estimates.readmission_risk_model(spark, str(data_root / "sf0.1"))
    uncensored_rows = predictions_df.filter(
        F.col("discharge_time") < datetime(2025, 5, 25, tzinfo=UTC)
    ).collect()
    positive_scores, negative_scores = (
        np.array([row.risk for row in uncensored_rows if row.readmitted == label])
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores[None]).mean() + 1
    ) / 2 >= 0.6
