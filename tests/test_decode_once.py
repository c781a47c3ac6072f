"""Messages are decoded once, whatever is asked of the outcome. All messages are made up for these tests."""

import json

from pyspark.sql import functions as F
from small_venue import dictionaries, message
from fixledger.operators.decode import classify, decoded_rows
from fixledger.sources.lines import csv_field


def _classified(spark, texts, **wanted):
    rows = spark.createDataFrame([(k, t, "UTF-8", "/d/news.xml") for k, t in enumerate(texts)], "k int, fixMessage string, charset string, dictKey string")
    return classify(rows, dictionaries(spark).plan_for([("/d/news.xml",)]), **wanted)


def test_filters_do_not_repeat_the_decode(spark, capsys):
    c = _classified(spark, [message("a"), "x"])
    for rows in (decoded_rows(c, "k", "jsonData"), c.where("reason = 'TRUNCATED'").groupBy("reason").agg(F.count("*"))):
        capsys.readouterr()
        rows.explain("simple")
        assert capsys.readouterr().out.count("MapInArrow") == 1


def test_fields_of_messages_that_can_be_cut(spark):
    grouped = message("a", "0453=1|448=A|")
    found = _classified(spark, [grouped, message("b", "9999=z|"), "8=FIX.4.4"], with_paths=True).orderBy("k").collect()
    assert [r.reason for r in found] == [None, "UNKNOWN_TAG", "TRUNCATED"]
    assert found[0]._tags == [8, 9, 35, 58, 453, 448, 10] and found[0]._paths == [[], [], [], [], [], [1], []]
    assert found[1]._unknown == [9999] and found[1]._values[3:5] == ["b", "z"] and found[2]._tags is None


def test_each_csv_record_is_parsed_once(spark):
    lines = spark.createDataFrame([('a,b,"x ""y"""', 2), ("a,b", 2), ('a,b,""', 2), ("a,b,c", 0)], "value string, place int")
    read = lines.select(csv_field(F.col("value"), F.col("place"), 2).alias("field"))
    assert [r.field for r in read.collect()] == ['x "y"', None, "", "a"]
    assert read._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
