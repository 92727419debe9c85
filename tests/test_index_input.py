"""Test that building a search index evaluates its input DataFrame only once."""

from pyspark.sql.functions import udf

from bistrolake.operators.tfidf import TfidfIndex


def test_index_build_runs_upstream_shuffle_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_text(doc_id: int) -> str:
        udf_calls.add(1)
        return f"dish number{doc_id}"

    documents_df = (
        spark.range(0, 6, 1, 1)
        .select("id", make_text("id").alias("text"))
        .repartition("text")
    )
    assert TfidfIndex.build(documents_df, [], "id", "text").texts.count() == 6
    assert udf_calls.value == 6
