"""Dictionary tables from a small hand-written dictionary with components and nested groups."""

from fixledger.operators.dictionary import Dictionaries

# A made-up dictionary for the test: header, a component holding a group with a nested group.
DICT = b"""<?xml version="1.0" encoding="UTF-8"?>
<fix type="FIX" major="4" minor="4" servicepack="0">
  <header>
    <field name="BeginString" required="Y"/><field name="BodyLength" required="Y"/>
    <field name="MsgType" required="Y"/>
  </header>
  <messages>
    <message name="ExecutionReport" msgtype="8" msgcat="app">
      <field name="OrderID" required="Y"/>
      <component name="Parties" required="N"/>
      <field name="Ghost" required="Y"/>
    </message>
    <message name="VenueAck" msgtype="U1" msgcat="app"><field name="VenueRef" required="Y"/></message>
  </messages>
  <components>
    <component name="Parties">
      <group name="NoPartyIDs" required="Y">
        <field name="PartyID" required="Y"/>
        <group name="NoPartySubIDs" required="N"><field name="PartySubID" required="Y"/></group>
      </group>
    </component>
  </components>
  <fields>
    <field number="8" name="BeginString" type="STRING"/><field number="9" name="BodyLength" type="LENGTH"/>
    <field number="35" name="MsgType" type="STRING"/><field number="37" name="OrderID" type="STRING"/>
    <field number="448" name="PartyID" type="STRING"/><field number="453" name="NoPartyIDs" type="NUMINGROUP"/>
    <field number="523" name="PartySubID" type="STRING"/><field number="802" name="NoPartySubIDs" type="NUMINGROUP"/>
    <field number="5001" name="VenueRef" type="STRING"><value enum="A" description="X"/></field>
  </fields>
</fix>
"""
BROKEN = b"<fix major='4'><fields>"
BOM = b"\xef\xbb\xbf" + DICT.replace(b'major="4" ', b"")


def _dicts(spark):
    df = spark.createDataFrame([("/d/ok.xml", DICT), ("/d/broken.xml", BROKEN), ("/d/bom.xml", BOM)],
                               "dict_path string, content binary")
    return Dictionaries(df)


def test_layout_expands_components_and_groups(spark):
    d = _dicts(spark)
    rows = {(r.msgType, r.tag): r for r in d.message_layouts().where("dictPath = '/d/ok.xml'").collect()}
    assert rows[("8", 453)].isCounter and rows[("8", 453)].groupPath == [] and not rows[("8", 453)].required
    assert rows[("8", 448)].isDelimiter and rows[("8", 448)].groupPath == [453]
    assert rows[("8", 523)].groupPath == [453, 802] and rows[("8", 523)].isDelimiter
    assert rows[("8", 448)].required is False
    assert rows[("8", 10)].section == "trailer" and rows[("8", 10)].required
    assert ("8", "Ghost") not in rows


def test_audit_and_versions(spark):
    d = _dicts(spark)
    findings = {(r.dictPath, r.check): r for r in d.audit().collect()}
    assert ("/d/broken.xml", "not_well_formed") in findings
    assert ("/d/bom.xml", "bom") in findings and ("/d/bom.xml", "no_major") in findings
    assert findings[("/d/ok.xml", "undefined_field")].detail == "Ghost"
    versions = {r.dictPath: r.beginString for r in d.versions().collect()}
    assert versions == {"/d/ok.xml": "FIX.4.4", "/d/bom.xml": None}
    ext = {(r.kind, r.code) for r in d.venue_extensions().where("dictPath = '/d/ok.xml'").collect()}
    assert ext == {("field", "5001"), ("message", "U1")}
