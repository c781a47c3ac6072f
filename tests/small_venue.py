"""A made-up venue with a small dictionary, for tests that write their own log files."""

import os

from fixledger.operators.dictionary import Dictionaries
from fixledger.sources.profiles import profile_from_settings

DICTIONARY = """<fix type="FIX" major="4" minor="4" servicepack="0">
  <header><field name="BeginString" required="Y"/><field name="BodyLength" required="Y"/><field name="MsgType" required="Y"/></header>
  <messages>
    <message name="News" msgtype="B" msgcat="app"><field name="Text" required="Y"/>
      <group name="NoParties" required="N"><field name="Party" required="Y"/>
        <group name="NoSubs" required="N"><field name="Sub" required="Y"/></group></group></message>
  </messages><components/>
  <fields><field number="8" name="BeginString" type="STRING"/><field number="9" name="BodyLength" type="LENGTH"/>
    <field number="35" name="MsgType" type="STRING"/><field number="58" name="Text" type="STRING"/>
    <field number="453" name="NoParties" type="NUMINGROUP"/><field number="448" name="Party" type="STRING"/>
    <field number="802" name="NoSubs" type="NUMINGROUP"/><field number="523" name="Sub" type="STRING"/></fields></fix>"""


def message(text, more=""):
    """A valid message with its length and checksum; ``more`` holds further fields, split by ``|``."""
    body = f"35=B\x0158={text}\x01" + more.replace("|", "\x01")
    head = f"8=FIX.4.4\x019={len(body.encode())}\x01{body}"
    return f"{head}10={sum(head.encode()) % 256:03d}\x01"


def dictionaries(spark, **more):
    files = {"/d/news.xml": DICTIONARY, **more}
    return Dictionaries(spark.createDataFrame([(p, bytearray(x.encode())) for p, x in files.items()], "dict_path string, content binary"))


def venue(namespace, name="ACORN", **more):
    return profile_from_settings({
        "profile_id": 1, "exchange_name": name, "transport_dict_path": "/d/news.xml", "source_format": "text",
        "source_path": f"/{name.lower()}/*/", "file_glob": "*.log", "target_table": f"{namespace}.messages",
        "quarantine_table": f"{namespace}.quarantine"} | more)


def land(root, path, lines, time=None):
    """Write a log file below ``root``, with ``time`` (seconds since 1970) as its age."""
    os.makedirs(os.path.dirname(f"{root}{path}"), exist_ok=True)
    with open(f"{root}{path}", "w") as f:
        f.writelines(line + "\n" for line in lines)
    if time is not None:
        os.utime(f"{root}{path}", (time, time))
