"""Unusual input: odd characters, empty folders, deep and circular dictionaries. All of it is made up."""

import uuid

from pyspark.sql import functions as F

from fixledger.functions.text import json_quoted_sql
from fixledger.operators import sinks
from fixledger.operators.dictionary import Dictionaries
from fixledger.sources.files import scan_text


def test_json_strings_keep_unusual_line_ends(spark):
    rows = spark.createDataFrame([(["a\u0085b", "c d"],)], "a array<string>")
    assert rows.select(F.expr(json_quoted_sql("a"))).first()[0] == ['"a\u0085b"', '"c d"']


def test_scan_keeps_plus_in_names_and_allows_empty_folders(spark, tmp_path):
    (tmp_path / "a+b c.log").write_text("one\ntwo\n")
    assert {r.fileName for r in scan_text(spark, str(tmp_path)).collect()} == {"a+b%20c.log"}
    assert scan_text(spark, f"{tmp_path}/none/*/").count() == 0


def test_compact_keeps_partitioning(spark):
    table = f"t_{uuid.uuid4().hex[:8]}.parts"
    spark.sql(f"CREATE DATABASE {table.split('.')[0]}")
    spark.range(20).withColumn("day", F.col("id") % 3).write.partitionBy("day").saveAsTable(table)
    assert sinks.compact(spark, table).first().rowsAfter == 20
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["day"]


def _dictionary(components: str) -> str:
    return f"""<fix major="4" minor="4"><header/><trailer/>
        <messages><message name="M" msgtype="M" msgcat="app"><component name="C0" required="Y"/></message></messages>
        <components>{components}</components><fields><field number="58" name="Text" type="STRING"/></fields></fix>"""


def test_components_nest_deeply_and_cycles_stay_in_their_file(spark):
    chain = "".join(f'<component name="C{k}"><component name="C{k + 1}" required="Y"/></component>' for k in range(30))
    chain += '<component name="C30"><field name="Text" required="Y"/></component>'
    circle = ('<component name="C0"><field name="Text" required="N"/><group name="Text"><component name="C1"/></group></component>'
              '<component name="C1"><component name="C0"/><component name="C0"/></component>')
    rows = [(path, bytearray(_dictionary(xml).encode())) for path, xml in (("/deep.xml", chain), ("/circle.xml", circle))]
    found = Dictionaries(spark.createDataFrame(rows, "dict_path string, content binary"))
    assert {(r.dictPath, r.tag): r.required for r in found.message_layouts().collect()} == {
        ("/deep.xml", 58): True, ("/deep.xml", 10): True, ("/circle.xml", 10): True}
    assert [tuple(r) for r in found.audit().collect()] == [("/circle.xml", "circular_component", "error", "C0,C1")]
