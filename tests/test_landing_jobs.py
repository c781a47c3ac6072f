"""Jobs over a small landing folder, with results written by hand. All venues and messages are made up."""

import json

import pytest
from landing_folder import landing_folder, profile
from small_venue import DICTIONARY, message

from fixledger.plans import landing_jobs as jobs

PARTIES = "453=2|448=A|802=2|523=x|523=y|448=B|"
NESTED = message("deep", PARTIES)
PIPED = message("piped").replace("\x01", "|")
UNKNOWN = message("odd", "77=1|5001=2|")
OLDER = message("older").replace("FIX.4.4", "FIX.4.2")
CHANGED = message("wrong").replace("wrong", "wr0ng")
# A file of another dialect, with one field that replaces the first file's and a type of its own.
OTHER = """<fix type="FIX" major="4" minor="2"><header><field name="BeginString" required="Y"/></header>
  <messages><message name="Venue" msgtype="U1" msgcat="app"><field name="Own" required="N"/></message></messages><components/>
  <fields><field number="8" name="BeginString" type="CHAR"/><field number="5002" name="Own" type="INT"/></fields></fix>"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = {
        "/acorn/1/a b.log": [message("one"), NESTED, "", PIPED, UNKNOWN],  # lines 101 to 105
        "/acorn/2/a b.log": [message("one"), OLDER, UNKNOWN],  # 201 to 203
        "/acorn/2/same.log": [CHANGED], "/acorn/3/same.log": [CHANGED],  # 301 and 401
        "/acorn/3/notes.txt": [message("not selected")], "/birch/1/b.log": [message("one")], "/cedar/1/c.log": [message("one")]}
    profiles = [
        profile(1, " acorn ", source_path="/acorn/*/", fix_version="4.4"), profile(2, "BIRCH", transport_dict_path="/d/broken.xml", fix_version="4.4"),
        profile(3, "CEDAR", dictionary_mode="dual", application_dict_path="/d/gone.xml", target_table=" "),
        profile(4, "DOGWOOD", fix_version="4.2"), profile(5, "ELDER", dictionary_mode="dual", application_dict_path="/d/other.xml")]
    return landing_folder(spark, tmp_path_factory.mktemp("landing"), profiles, files, {"/d/broken.xml": "<fix", "/d/other.xml": OTHER})


@pytest.fixture
def rows(spark, folder):
    return lambda job, *columns, **more: sorted(
        (tuple(r) for r in (lambda df: df.select(*columns) if columns else df)(job(spark, folder, **more)).collect()), key=str)


def test_pipes_become_separators(rows):
    found = {line: (repaired, text) for line, repaired, text in rows(jobs.normalize_pipe_delimiter)}
    assert len(found) == 10 and found[104] == (True, message("piped"))
    assert found[101] == (False, message("one")) and found[103] == (False, "")
    assert [line for line, (repaired, _) in found.items() if repaired] == [104]


def test_fields_are_listed_in_order(rows):
    fields = [r for r in rows(jobs.explode_fields) if r[0] == 105]
    assert [r[1:] for r in sorted(fields)] == [
        (1, 8, "FIX.4.4", "BeginString"), (2, 9, "24", "BodyLength"), (3, 35, "B", "MsgType"), (4, 58, "odd", "Text"), (5, 77, "1", None),
        (6, 5001, "2", None), (7, 10, UNKNOWN[-4:-1], None)]


def test_fields_know_their_group_instances(rows):
    found = sorted(r for r in rows(jobs.resolve_groups) if r[0] == 102)
    inside = [(453, []), (448, [1]), (802, [1]), (523, [1, 1]), (523, [1, 2]), (448, [2])]
    assert [r[2:] for r in found] == [(8, []), (9, []), (35, []), (58, []), *inside, (10, [])]


def test_payloads_are_read_by_name(rows):
    assert rows(jobs.with_variant) == [(101, "B", 5, 0), (102, "B", 6, 1), (201, "B", 5, 0)]
    assert rows(jobs.extract_fields, "line_id", "msgType", "symbol", "price") == [(k, "B", None, None) for k in (101, 102, 201)]


def test_rows_go_to_one_of_two_tables(rows):
    good = rows(jobs.route_success, "fixMessage", "fileName", "rowNumber", "exchange")
    assert good == sorted([(message("one"), "a%20b.log", 1, "ACORN")] * 2 + [(NESTED, "a%20b.log", 2, "ACORN")], key=str)
    bad = rows(jobs.route_quarantine, "fileName", "rowNumber", "reason")
    assert bad == [("a%20b.log", 2, "VERSION_MISMATCH"), ("a%20b.log", 3, "EMPTY"), ("a%20b.log", 3, "UNKNOWN_TAG"),
                   ("a%20b.log", 4, "BAD_DELIMITER"), ("a%20b.log", 5, "UNKNOWN_TAG"), ("same.log", 1, "BAD_CHECKSUM"), ("same.log", 1, "BAD_CHECKSUM")]


def test_views_give_the_decoded_rows(spark, folder):
    jobs.register_decoded_view(spark, folder)
    found = spark.sql("SELECT line_id, jsonData FROM fix_acorn_decoded WHERE reason IS NULL ORDER BY line_id").collect()
    assert [r.line_id for r in found] == [101, 102, 201]
    assert json.loads(found[1].jsonData)["NoParties"] == [{"Party": "A", "NoSubs": [{"Sub": "x"}, {"Sub": "y"}]}, {"Party": "B"}]


def test_dictionaries_become_tables(rows):
    assert [r for r in rows(jobs.load_dictionaries) if r[0] == "/d/other.xml"] == [
        ("/d/other.xml", 5002, "Own", "INT"), ("/d/other.xml", 8, "BeginString", "CHAR")]
    assert rows(jobs.dictionary_message_types) == [("/d/news.xml", "B", "News", "app"), ("/d/other.xml", "U1", "Venue", "app")]
    combined = {tag: more for tag, *more in rows(jobs.combine_dictionaries)}
    assert combined[8] == ["BeginString", "STRING", "transport"] and combined[5002] == ["Own", "INT", "application"]
    assert len(combined) == DICTIONARY.count("<field number") + 1


def test_stated_versions_are_compared(rows):
    found = {r[1]: r[2:] for r in rows(jobs.profile_version_check)}
    assert found["ACORN"] == ("4.4", "FIX.4.4", None, True) and found["DOGWOOD"] == ("4.2", "FIX.4.4", None, False)
    assert found["BIRCH"] == ("4.4", None, None, None) and "CEDAR" not in found


def test_failures_are_summed_up(rows):
    assert [r for r in rows(jobs.quarantine_patterns) if r[0] == "ACORN"] == [
        ("ACORN", "BAD_CHECKSUM", 2, 2, 28.6), ("ACORN", "BAD_DELIMITER", 1, 1, 14.3), ("ACORN", "EMPTY", 1, 1, 14.3),
        ("ACORN", "UNKNOWN_TAG", 2, 2, 28.6), ("ACORN", "VERSION_MISMATCH", 1, 1, 14.3)]
    assert [r for r in rows(jobs.file_quality) if r[1] == "ACORN"] == [
        ("/acorn/1/a b.log", "ACORN", 5, 3, 40.0, "BAD_DELIMITER"), ("/acorn/2/a b.log", "ACORN", 3, 2, 33.3, "UNKNOWN_TAG"),
        ("/acorn/2/same.log", "ACORN", 1, 1, 0.0, "BAD_CHECKSUM"), ("/acorn/3/same.log", "ACORN", 1, 1, 0.0, "BAD_CHECKSUM")]
    assert rows(jobs.unknown_tag_census) == [("ACORN", 5001, 2, False), ("ACORN", 77, 2, False)]
    assert rows(jobs.message_type_counts) == [("ACORN", "B", "News", 3, 0)]
    assert ("ACORN", "FIX.4.2", "FIX.4.4", 1, 1) in rows(jobs.version_mismatch_report)


def test_onboarding_is_tried_out(rows):
    assert rows(jobs.onboarding_trial, fraction=1.0) == [("ACORN", 10, 30.0), ("DOGWOOD", 0, None), ("ELDER", 0, None)]
    assert rows(jobs.onboarding_trial_by_venue) == [
        (1, "ACORN", "ok", [], 4, 10, 3, 30.0, "BAD_CHECKSUM"),
        (2, "BIRCH", "rejected", ["/d/broken.xml: not_well_formed"], None, None, None, None, None),
        (3, "CEDAR", "rejected", ["target_table is required", "/d/gone.xml: missing"], None, None, None, None, None),
        (4, "DOGWOOD", "ok", [], 0, 0, 0, None, None), (5, "ELDER", "ok", [], 0, 0, 0, None, None)]


def test_dictionaries_are_ranked(rows):
    assert sorted(rows(jobs.pick_dictionary), key=lambda r: r[5]) == [
        ("/d/news.xml", 10, 3, 30.0, "BAD_CHECKSUM", 1), ("/d/broken.xml", 10, 0, 0.0, None, 2), ("/d/other.xml", 10, 0, 0.0, "VERSION_MISMATCH", 3)]


def test_files_are_counted_and_compared(rows):
    assert rows(jobs.file_counts) == [("a%20b.log", 8), ("same.log", 2)]
    assert rows(jobs.colliding_file_names) == [
        ("ACORN", "a%20b.log", 2, ["/acorn/1/a b.log", "/acorn/2/a b.log"], False),
        ("ACORN", "same.log", 2, ["/acorn/2/same.log", "/acorn/3/same.log"], True)]
