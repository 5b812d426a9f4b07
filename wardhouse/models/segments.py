"""Patient segmentation based on median measurements."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.ranking import exact_medians, with_fraction_below
from wardhouse.plans.observations import (
    SERIES_KEYS,
    filter_series_observations,
    filter_measurements,
)
from wardhouse.scratch import materialize

# Maps each output column to the observation it summarises.
MEASURES = {
    "heart_rate": "Heart rate",
    "body_weight": "Body weight",
    "blood_glucose": "Blood glucose",
}


def segment_patients(
    observations: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means clustering on patients who have all ``MEASURES``.

    Features are the percentile ranks of each patient's medians across all patients. Medians and
    ranks prevent decimal-point errors and mismatched units from forming their own clusters.
    """
    observation_name = F.col("observation_name")
    measurements = filter_series_observations(filter_measurements(observations)).filter(
        observation_name.isin(*MEASURES.values())
    )
    medians = materialize(
        exact_medians(measurements, SERIES_KEYS, "value_numeric")
        .withColumn("measures", F.count("*").over(Window.partitionBy("patient_id")))
        .filter(F.col("measures") == len(MEASURES)),
        "medians",
    )

    def pivot_measures(value_col: str) -> list:
        return [
            F.max(F.when(observation_name == source_name, F.col(value_col))).alias(
                measure
            )
            for measure, source_name in MEASURES.items()
        ]

    features_df = materialize(
        with_fraction_below(medians, ["observation_name"], "median", "rank")
        .groupBy("patient_id")
        .agg(*pivot_measures("median"), F.array(pivot_measures("rank")).alias("ranks")),
        "points",
    ).withColumn("features", array_to_vector(F.col("ranks")))
    if features_df.isEmpty():
        return features_df.select("patient_id", *MEASURES, F.lit(0).alias("segment"))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=5e-3, predictionCol="segment"
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select("patient_id", *MEASURES, "segment")
    )
