import os
from fieldwork.sources.catalog import describe_table
from fieldwork.sources.tables import read_table


def test_describe_table_lists_types_and_rows(spark, sf0001):
    rows = describe_table(read_table(spark, sf0001, "venues"), "venues").collect()
    types = {r.column_name: r.data_type for r in rows}
    assert types["categories"] == "array<string>" and types["review_count"] == "bigint"
    assert {r.rows for r in rows} == {read_table(spark, sf0001, "venues").count()}
