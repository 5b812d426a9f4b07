"""Inpatient stay models with a temporal split: train only on earlier stays, score later ones."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.clinical import length_of_stay_days, reference_id
from wardhouse.functions.times import DAY
from wardhouse.models.features import age_band, build_feature_encoder, feature_tokens
from wardhouse.operators.rows import filter_not_null
from wardhouse.plans.encounters import inpatient_stays, readmissions
from wardhouse.plans.marts import with_demographics
from wardhouse.scratch import materialize


def predict_length_of_stay(
    encounters: DataFrame, patients: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict length of stay in days for admissions at or after ``cutoff``.

    Fits a ridge regression on stays discharged before ``cutoff``, using only features known at
    admission. The label is log-transformed so a few very long stays do not inflate all predictions.
    """
    has_valid_discharge = F.col("discharge_time") >= F.col("admission_time")
    patient_stays = inpatient_stays(encounters).withColumn(
        "patient_id", reference_id("patient_reference")
    )
    stays = materialize(
        with_demographics(patient_stays, patients).select(
            "encounter_id",
            "admission_time",
            "discharge_time",
            F.when(has_valid_discharge, length_of_stay_days()).alias("actual_days"),
            feature_tokens(
                reason=F.col("primary_reason"),
                source=F.col("admit_source"),
                type=F.col("encounter_type"),
                gender=F.col("gender"),
                age=age_band("admission_time"),
            ),
        ),
        "stays",
    )
    history_df = filter_not_null(stays, "actual_days").filter(
        F.col("discharge_time") < cutoff
    )
    scoring_df = stays.filter(F.col("admission_time") >= cutoff)
    predicted_days, has_label_variance = _label_summary(history_df, "actual_days")
    if has_label_variance:
        regression = LinearRegression(solver="l-bfgs", regParam=0.02, tol=1e-4)
        train_df = history_df.withColumn("label", F.log1p("actual_days"))
        scoring_df = (
            Pipeline(stages=[build_feature_encoder(), regression])
            .fit(train_df)
            .transform(scoring_df)
        )
        predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scoring_df.select(
        "encounter_id",
        "actual_days",
        F.lit(predicted_days).cast("double").alias("predicted_days"),
    )


def predict_readmission(
    encounters: DataFrame,
    patients: DataFrame,
    cutoff: datetime,
    horizon: timedelta = 30 * DAY,
) -> DataFrame:
    """Predict the risk of readmission within ``horizon`` for discharges at or after ``cutoff``.

    Fits a logistic regression on discharges whose outcome window closed before ``cutoff``. The
    L-BFGS solver supports any number of categories.
    """
    stays = materialize(
        with_demographics(readmissions(encounters, horizon), patients).select(
            "encounter_id",
            "discharge_time",
            "readmitted",
            feature_tokens(
                reason=F.col("primary_reason"),
                source=F.col("admit_source"),
                disposition=F.col("discharge_disposition"),
                length=F.floor(F.log2(length_of_stay_days() + 1)),
                gender=F.col("gender"),
                age=age_band("discharge_time"),
            ),
        ),
        "discharges",
    )
    train_df = stays.filter(F.col("discharge_time") < cutoff - horizon).withColumn(
        "label", F.col("readmitted").cast("double")
    )
    scoring_df = stays.filter(F.col("discharge_time") >= cutoff)
    risk, has_label_variance = _label_summary(train_df, "label")
    if has_label_variance:
        regression = LogisticRegression(regParam=0.01, tol=1e-4)
        scoring_df = (
            Pipeline(stages=[build_feature_encoder(), regression])
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array("probability")[1]
    return scoring_df.select(
        "encounter_id",
        "discharge_time",
        "readmitted",
        F.lit(risk).cast("double").alias("risk"),
    )


def _label_summary(train_df: DataFrame, label_col: str) -> tuple[float | None, bool]:
    """Return the mean label and whether labels vary. Constant labels need only the mean."""
    mean, has_variance = train_df.agg(
        F.avg(label_col), F.min(label_col) < F.max(label_col)
    ).first()
    return mean, bool(has_variance)
