"""Test the join and span helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, configured
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from wavetally.llm.frames import document_key, join_documents, join_salted
from wavetally.llm.spans import merge_spans, replace_spans
from wavetally.sinks.warehouse import materialise


def test_salted_join_spreads_skewed_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_pdf = (
            join_salted(skewed_df, lookup_df, "key", "id", "left")
            .withColumn("part", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf["id"]) == list(range(30_000))
    assert (
        joined_pdf["value"].fillna(1)
        == (-joined_pdf["key"]).where(joined_pdf["key"] % 2 == 0, 1)
    ).all()
    assert joined_pdf["part"].value_counts().max() < 30_000 / 5


def test_joins_decisions_to_documents_without_broadcast(
    odd_documents, nothing_is_small
):
    selected_df = odd_documents.where("doc_id IS NULL OR doc_id = 8")
    decisions_df = materialise(
        selected_df.select(*document_key(), F.lit(True).alias("is_chosen")).distinct()
    )
    joined_df = join_documents(odd_documents, decisions_df, "left")
    assert joined_df.select("row.*").dtypes == odd_documents.dtypes
    expected = [
        (doc_id, text, doc_id in (None, 8) or None)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(joined_df.select("row.doc_id", "row.text", "is_chosen"), expected)


def test_handles_overlapping_nested_adjacent_and_unsorted_spans(spark):
    rows = [
        ("0123456789", [(8, 10), (1, 5), (2, 3), (5, 6)]),
        ("é😀", [(0, 1)]),
        ("as is", []),
        (None, None),
    ]
    input_df = make_documents_df(
        spark, rows, "text string, spans array<struct<start:int,end:int>>"
    )
    result_df = input_df.select(
        replace_spans(F.col("text"), F.col("spans"), "_"), merge_spans(F.col("spans"))
    )
    assert result_df.collect() == [
        ("0_67_", [(1, 6), (8, 10)]),
        ("_😀", [(0, 1)]),
        ("as is", []),
        (None, None),
    ]
