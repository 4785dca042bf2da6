from hopweave.operators.joins import bloom_prefilter
from tests.helpers import plan, values


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_row_shuffle(
    spark, many_tasks
):
    wide_df = spark.range(-15_000, 15_000).selectExpr("id", "string(id) AS text")
    keys_df = spark.range(-15_000, 15_000, 3).selectExpr("int(id) AS id")
    filtered_df = bloom_prefilter(wide_df, "id", keys_df)
    assert not any(
        "text#" in node
        for node in plan(filtered_df).split("\n\n")
        if ") Exchange" in node
    )
    retained_ids = set(values(filtered_df, "id"))
    assert retained_ids >= set(values(keys_df, "id")) and len(retained_ids) < 10_100
