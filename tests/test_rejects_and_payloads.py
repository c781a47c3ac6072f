"""Refused messages, and stored payloads as a list of values. All messages are made up."""

import uuid

from landing_folder import landing_folder, profile
from small_venue import dictionaries
from fixledger.plans.trading_reports import rejected_messages


def sent(sender, receiver, number, kind="B", more=""):
    return f"8=FIX.4.4\x019=5\x0135={kind}\x0149={sender}\x0156={receiver}\x0134={number}\x0152=20260302-10:00:00\x01{more}10=000\x01"


def test_rejects_find_the_message_behind_them(spark, tmp_path):
    reject = sent("V", "A", 7, "3", "45=05\x01373=1\x0158=no | such \x01")
    lines = [
        sent("A", "V", 5, "D", "11=order\x01"), reject, reject,
        sent("V", "A", 5, "D"), sent("A", "V", 6), sent("V", "A", 8, "3", "45=99\x01"), sent("V", "A", 9, "3", "45=x\x01"), sent("V", "A", 10, "3"),
        sent("A", "V", 5, "D", "11=order\x01"), None, ""]
    folder = landing_folder(spark, tmp_path, [profile(1, "ACORN")], {"/acorn/1/a.log": lines, "/acorn/1/b.log": [sent("A", "V", 99)]})
    found = sorted(map(tuple, rejected_messages(spark, folder).collect()), key=lambda r: r[5])
    session = ("ACORN", "a.log", "20260302", "V", "A")
    assert found == [(*session, 7, 5, "1", "no | such ", "D", "order", "BAD_BODY_LENGTH"), (*session, 8, 99, None, None, None, None, None)]
