"""Test that boosted trees score rows in batches and are not inlined in the query plan."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from stockwright.models.boosting import BoostedTrees
from tests.support import assert_rows_equal


def make_step_function_trees(num_steps):
    """Build decision stumps that count the thresholds in range(num_steps) the first feature exceeds."""
    trees = [
        {"terms": [0], "edges": [float(n)], "leaves": [0.0, 1.0]}
        for n in range(num_steps)
    ]
    return BoostedTrees(1, trees)


def test_trees_are_not_interpreted_row_by_row(spark, capsys):
    features_df = spark.range(500).withColumn(
        "_features", array_to_vector(expr("array(double(id))"))
    )
    predictions_df = make_step_function_trees(400).transform(features_df)
    predictions_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert_rows_equal(
        predictions_df["id", "_prediction"], [(n, min(n, 400.0)) for n in range(500)]
    )
    assert (
        make_step_function_trees(3).transform(features_df.filter("id < 0")).collect()
        == []
    )
