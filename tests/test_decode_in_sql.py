"""The decoder as an SQL function gives what the decode of message tables gives."""

from small_venue import dictionaries, message

from fixledger.operators.decode import register_decoder
from fixledger.plans import landing_jobs as jobs
from fixledger.plans.context import LandingContext


def test_any_text_column_decodes(spark):
    known = dictionaries(spark)
    register_decoder(spark, "decode_news", known.plan_for([("/d/news.xml",)]), "/d/news.xml")
    good = message("it's é \\ \"quoted\"", "453=2|448=A|802=1|523=x|448=B|")
    texts = [good, good.replace("453=2", "453=3"), None, "", " ", "some | text", "8=FIX.4.4", message("wrong").replace("wrong", "wr0ng"), good]
    spark.createDataFrame(list(enumerate(texts)), "k int, line string").createOrReplaceTempView("some_lines")
    found = spark.sql("SELECT k, decode_news(line) AS j FROM some_lines WHERE decode_news(line) IS NOT NULL").collect()
    assert {r.k for r in found} == {0, 8}
    assert found[0].j == found[1].j and found[0].j.startswith('{"BeginString":"FIX.4.4","BodyLength":"')
    assert '"Text":"it\'s é \\\\ \\"quoted\\"","NoParties":[{"Party":"A","NoSubs":[{"Sub":"x"}]},{"Party":"B"}]' in found[0].j


def test_all_landed_lines_decode(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ctx = LandingContext.open(spark, folder)
    p = next(p for p in ctx.usable_profiles() if not p.is_csv)
    found = {r.line_id: r.jsonData for r in jobs.decode_from_sql(spark, folder, p.exchange).collect()}
    assert len(found) == ctx.tables.lines.count()
    table = ctx.classified([p], with_json=True).select("line_id", "jsonData").collect()
    assert table and all(found[r.line_id] == r.jsonData for r in table)
