"""Tests that slicing a batch does not drop, duplicate or reorder rows."""

from billweave.llm.batches import SLICE_BYTES, make_row_udf


def test_row_udf_processes_every_row_across_batch_slices(spark):
    length_expr = f"CASE WHEN id = 7 THEN {3 * SLICE_BYTES} WHEN id % 10 > 0 THEN int(id) * 100 END"
    df = spark.range(500, numPartitions=1).selectExpr(
        "struct(id) AS key", f"repeat('x', {length_expr}) AS text"
    )
    length_udf = make_row_udf(
        lambda key, text: (key["id"], text and len(text)), "id long, length int"
    )
    result_df = df.select("*", length_udf("key", "text").alias("measured"))
    assert (
        result_df.filter(
            "measured.id = key.id AND measured.length <=> length(text)"
        ).count()
        == 500
    )
