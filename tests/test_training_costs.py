"""The size of the results that training passes send to the driver does not depend on the input query."""

from pyspark.sql.functions import col, sin

from lagwise import BoostSettings, SeriesFrame, Settings
from lagwise.models import training
from lagwise.models.passes import boost_in_passes
from lagwise.models.pooled import ColumnModels
from lagwise.operators.preprocess import Preprocessed
from tests.job_costs import job_costs


def test_training_passes_do_not_report_input_query_metrics(
    spark, set_group_limit, monkeypatch
):
    result_sizes = []

    def boost_and_measure(batches, n_models, settings):
        partitions = batches.glom().collect()
        shuffle_only_rdd = spark.range(100).repartition(len(partitions)).rdd.glom()
        baseline_rdd = shuffle_only_rdd.mapPartitionsWithIndex(
            lambda index, _: partitions[index]
        )
        for source in (baseline_rdd, batches):
            with job_costs(spark) as costs:
                learners = boost_in_passes(source, n_models, settings)
            result_sizes.append(costs["collected"])
        return learners

    set_group_limit(400)
    monkeypatch.setattr(training, "boost_in_passes", boost_and_measure)
    df = spark.range(900).select(
        "id", (col("id") % 3 == 0).alias("key"), sin("id").alias("value")
    )
    settings = Settings(2, boosting=BoostSettings(max_iter=3, max_depth=2))
    ColumnModels.train(Preprocessed.fit(SeriesFrame.of(df, ["id"], ["key"]), settings))
    assert result_sizes[1] < 1.5 * result_sizes[0]
