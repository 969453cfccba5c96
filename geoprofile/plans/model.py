"""Crime-index model: learn the index from ZIP profile figures and predict
it for seeded ZIPs that have no index.

Training is Spark ML's linear regression (normal equations accumulated over
the partitions), so it runs over any number of ZIPs without collecting them;
features are figures every validated profile holds, standardised first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprofile.sources.storage import cut_lineage

# Figures read from the current profile; every validated profile has them.
FEATURES = {
    "cost_of_living": "profile.cost_of_living",
    "population_2016": "profile.population_info.total.y2016",
    "household_income": "profile.household_info.detail.household_income.zip",
    "median_house_condo_value": "profile.household_info.detail.median_house_condo_value.zip",
    "median_resident_age": "profile.household_info.detail.median_resident_age.zip",
    "avg_household_size": "profile.household_info.detail.avg_household_size.zip",
    "unemployment": "profile.unemployment",
    "residents_below_poverty": "profile.household_info.detail.residents_below_poverty.zip",
    "population_density": "profile.density_info.population_density",
}


def profile_features(zip_current: DataFrame) -> DataFrame:
    return zip_current.select("zip_code", *[F.col(p).cast("double").alias(n)
                                            for n, p in FEATURES.items()])


def fit_and_predict(rows: DataFrame, features: list[str], label: str = "label",
                    reg_param: float = 0.0):
    """Fit on rows with a label, predict for all rows.

    Returns ``(model, predictions)``; predictions keep the input columns and
    add ``prediction``.  Rows with a NULL feature are skipped.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="prediction",
                          regParam=reg_param, solver="normal")
    train = rows.where(F.col(label).isNotNull())
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    return model, model.transform(rows).drop("_raw", "_features")


def crime_index_model(seeds: DataFrame, zip_current: DataFrame, crime_index: DataFrame
                      ) -> DataFrame:
    """Observed and predicted crime index per seeded ZIP with a profile.

    ``crime_index`` has ``state, zip_code, crime_index`` (typed, conflicts
    NULL); ``seeds`` has ``zip_code, state``.  ``role`` is ``train`` for
    ZIPs with an observed index and ``predict`` for the rest.
    """
    feats = profile_features(zip_current)
    rows = (seeds.select("zip_code", "state").join(feats, "zip_code")
            .join(crime_index.select("zip_code", "state", F.col("crime_index").alias("label")),
                  ["zip_code", "state"], "left"))
    # Fitting makes several passes over the rows; the small feature table is
    # checkpointed once so no pass re-reads and re-parses the archive.
    rows = cut_lineage(rows)
    _, pred = fit_and_predict(rows, list(FEATURES), "label", reg_param=0.01)
    return pred.select("zip_code", "state", F.col("label").alias("crime_index"),
                       F.col("prediction").alias("predicted_index"),
                       F.when(F.col("label").isNotNull(), F.lit("train"))
                       .otherwise(F.lit("predict")).alias("role"))
