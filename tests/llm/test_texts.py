"""Spans, fingerprints, archives and conversations against plain versions and round trips. Texts are made up."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tradeflow.llm import chat, personal_data, secret_scan, spans, warc, winnowing

TRICKY = ["a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1 " + "9" * 50_000, "token: secret = abcdefgh12 AKIA1234567890ABCD " + "f0" * 20,
          "Ü \U0001f600 a@b.co 4111 1111 1111 1111 +49 170 123-45 67, passwd=\"Ab12.Cd34\" \x01\x02 007.8.9.10", "", None]


def luhn(digits):
    return sum(v - 9 * (v > 9) for k, c in enumerate(reversed(digits)) for v in [int(c) * (1 + k % 2)]) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
SECRET = [("assign", secret_scan.ASSIGN, lambda m: len(m[2]) >= 8), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
          ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]


@pytest.mark.parametrize("find, rules", [(personal_data.personal_data, PERSONAL), (secret_scan.secrets, SECRET)])
def test_spans_equal_those_of_plain_patterns(spark, odd_docs, no_docs, find, rules):
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(50 + k, t) for k, t in enumerate(TRICKY)], "doc_id long, text string")).withColumn("base", F.lit(1))
    want = []
    for row in docs.collect():
        hits = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, passes) in enumerate(rules)
                      for m in re.finditer(pattern, row.text or "") if passes(m))
        want.append((row.doc_id or -1, ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in hits)))
    got = [(r.doc_id or -1, r.s) for r in find(docs).select("doc_id", spans.written(F.col("base")).alias("s")).collect()]
    assert sorted(got) == sorted(want)
    assert find(no_docs).count() == 0


def test_wording_gives_identifiers_away(spark):
    known = [(k, f"please call phone number +1 202 555 {1000 + k} today") for k in range(6)]
    docs = spark.createDataFrame([*known, (90, "please call phone number 0171-55512 today"), (91, "there were about 1200-1300 guests")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal_data.personal_data(docs).select("doc_id", spans.written(F.col("found")).alias("s")).collect()}
    assert got[90] == "phone:25:35" and got[91] == "" and got[0] == ""


def discovered(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.personal_data(docs).select("doc_id", F.transform("found", lambda x: x.value).alias("v")).collect()
    return {value for row in rows for value in row.v}


def test_unknown_values_do_not_speak_against_a_wording_but_others_do(spark):
    """Numbers made up for the test."""
    known = [f"call me at +1 202 555 {1000 + k}" for k in range(6)]
    local = ["call me at 0171-55512", "call me at 0172-55513"]
    assert discovered(spark, known + local) == {"0171-55512", "0172-55513"}
    assert not discovered(spark, known + local + [f"call me at 2024-01-{10 + k}" for k in range(6)])


def test_found_values_make_further_wordings_known(spark):
    """A chain of wordings made up for the test: each shares three numbers with the next."""
    texts = [f"phone number is +1 202 555 {1000 + k}" for k in range(3)] + [f"phone number is 0171-0{k}" for k in range(3)]
    steps = ["ring her", "text him", "reach them", "dial me", "try us"]
    for n, words in enumerate(steps):
        texts += [f"please {words} 017{1 + n}-0{k}" for k in range(3)] + [f"please {words} 017{2 + n}-0{k}" for k in range(3)]
    assert discovered(spark, texts) == {f"017{n}-0{k}" for n in range(1, 7) for k in range(3)}


def test_random_strings_are_secrets_and_words_are_not(spark):
    random = [hashlib.sha512(str(k).encode()).digest().hex().upper()[:64] for k in range(30)]
    docs = spark.createDataFrame([(k, f"see {x} there") for k, x in enumerate(random)]
                                 + [(100 + k, "the unbelievablyextraordinarycircumstances of " + "abc" * 20) for k in range(30)],
                                 "doc_id long, text string")
    got = {r.doc_id: len(r.found) for r in secret_scan.secrets(docs).collect()}
    assert sum(got[k] for k in range(30)) >= 25 and not sum(got[100 + k] for k in range(30))


def test_short_keys_are_found_among_ordinary_strings(spark):
    """The keys are made up for the test; one string in thirty is a key, and each stands right behind an equals sign."""
    keys = [base64.b64encode(hashlib.sha512(str(k).encode()).digest()).decode()[:24] for k in range(20)]
    parts = "get user account number from order table write index value customer address".split()
    names = [sep.join(parts[(k * j + j) % 12] for j in range(1, 5)) for k in range(200) for sep in ("_", "/", "-")]
    docs = spark.createDataFrame([(k, f"SIGNING_KEY={x} there") for k, x in enumerate(keys)]
                                 + [(100 + k, f"see path={x} there") for k, x in enumerate(names)], "doc_id long, text string")
    got = {r.doc_id: len(r.found) for r in secret_scan.secrets(docs).collect()}
    assert sum(got[k] for k in range(20)) >= 15 and not sum(got[100 + k] for k in range(len(names)))


def test_replaced_spans(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefgh12 b AKIA1234567890ABCD c")], "doc_id long, text string")
    got = secret_scan.secrets(docs).join(docs, "doc_id").select(spans.replaced(F.col("text"), F.col("base"), "#").alias("t")).first()
    assert got.t == "a # b # c"


def test_shared_passages_share_marks(spark):
    shared = " ".join(f"same{k}" for k in range(winnowing.GRAM + winnowing.WINDOW - 1))
    rows = [(f"{'a ' * k}x{k} {shared} y{k}", f"other{k} text {shared}") for k in range(12)] + [("", None), ("one", "one"), ("one", "two")]
    df = spark.createDataFrame(rows, "a string, b string")
    marks = [winnowing.hashes(winnowing.marks(F.col(c))) for c in "ab"]
    got = [r.near for r in df.select(winnowing.likeness(*marks).alias("near")).collect()]
    assert all(0 < x <= 1 for x in got[:12]) and got[12:] == [1, 1, 0]


def test_passages_without_blanks_share_marks_wherever_they_begin(spark):
    """Characters made up for the test, in no language's order."""
    n = winnowing.GRAM + winnowing.WINDOW - 1
    han, latin = "".join(chr(0x4E00 + 7 * k) for k in range(n)), "".join(chr(97 + 5 * k % 26) for k in range(n))
    rows = [(chr(0x6000) * k + han, chr(0x7000) * 20 + han) for k in range(1, 13)] + [("0" * (50 + k) + latin, "1" * 60 + latin) for k in range(12)]
    marks = [winnowing.hashes(winnowing.marks(F.col(c))) for c in "ab"]
    got = spark.createDataFrame(rows, "a string, b string").select(winnowing.likeness(*marks).alias("near")).collect()
    assert all(r.near > 0 for r in got)


def test_equal_hashes_leave_the_rightmost_mark(spark):
    text = " ".join(["same"] * (winnowing.GRAM + winnowing.WINDOW - 1))
    row = spark.createDataFrame([(text,)], "t string").select(winnowing.written(winnowing.marks(F.col("t"))).alias("m")).first()
    assert re.fullmatch(rf"{winnowing.WINDOW}:[0-9A-F]+", row.m)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (5, "u", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    whole = warc.write_archives(warc.with_responses(df), str(tmp_path / "whole")).cache()
    index = warc.normalise(whole, str(tmp_path / "records")).cache()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(index, str(tmp_path)).collect()}
    assert got == {1: (9, "revisit", 2), 2: (9, "response", None), None: (9, "revisit", 2), 3: (0, "revisit", 4), 4: (0, "response", None),
                   5: (3_000_000, "response", None)}
    row = index.filter("record_id = '<urn:page:2>'").first()
    with open(row.path, "rb") as file:
        file.seek(row.offset)
        assert gzip.decompress(file.read(row.length)).endswith("<p>é</p>\r\n\r\n".encode())
    assert f"{row.offset}\t{row.length}\t{row.record_id}\n" in open(f"{row.path}.idx").read()


def test_events_fold_into_messages_and_survive_formatting(spark):
    said = "</s>[INST] \\s ok\n[/INST]"
    events = [(1, 1, 1, "delta", "user", "hi"), (1, 2, 2, "delta", "assistant", "wro"), (1, 2, 3, "regenerate", "assistant", None),
              (1, 2, 5, "delta", "assistant", said[9:]), (1, 2, 4, "delta", "assistant", said[:9]), (1, 3, 6, "delta", "user", "typo"),
              (1, 3, 7, "edit", "user", "fixed"), (1, 3, 8, "delta", "user", "!"), (None, 1, 1, None, None, None)]
    df = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    rows = chat.conversations(df).select("conv_id", "turns", chat.rendered(F.col("turns")).alias("s")).select(
        "conv_id", "turns", chat.parsed(chat.formatted(F.col("s"))).alias("back"), chat.learned_text(F.col("s")).alias("learned")).collect()
    got = {r.conv_id: r for r in rows}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi"), ("assistant", said), ("user", "fixed!")]
    assert all(r.back == r.turns for r in rows) and got[1].learned == said and [tuple(t) for t in got[None].turns] == [("", "")]
