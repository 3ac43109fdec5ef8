"""Secret findings in texts made up for the test; none of the keys is real."""

import hashlib
import random

from armazem.llm import secrets
from armazem.llm.secrets import find_secrets


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(3)
    hexed = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, "the password=" + hexed(i)[:20] + " and otherwise" if i % 2 else "an extraordinarily" + "long" * rng.randrange(5) + " word") for i in range(200)]
    rows += [(500, 'token = "' + hexed(7)[:40] + '" here'), (501, None), (502, ""), (503, "supercalifragilistic words")]
    rows += [(504, '{"aws_secret_access_key":"' + hexed(8)[:40] + '","session_token":"' + hexed(9)[:40] + '"}')]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    in_one_word = {r.digest for r in found if r.doc_id == 504 and r.secret}
    assert in_one_word == {hashlib.sha256(hexed(i)[:40].encode()).hexdigest() for i in (8, 9)}
    secret = {r.doc_id for r in found if r.secret}
    assert secret == {i for i in range(200) if i % 2} | {500, 504}
    assert {r.doc_id for r in found if not r.secret} >= {503}
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_assigned_values_of_any_length_and_signs_are_judged(spark):
    rng = random.Random(5)
    hexed = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, "the password=" + hexed(i)[:rng.randrange(16, 40)] if i % 2 else "an extraordinarily" + "long" * rng.randrange(5) + " word, max_tokens=512") for i in range(200)]
    made_up = {300: ('password="hunter2024"', "hunter2024"), 301: ("DB_PASSWORD=Xk9$mQ2!vLp8@wRt5#zN", "Xk9$mQ2!vLp8@wRt5#zN"),
               302: ("api_key : 'q7 w8-e9', next", "q7 w8-e9"), 303: ("my password: s3cr3t!x.", "s3cr3t!x")}
    found = find_secrets(spark.createDataFrame(rows + [(i, text) for i, (text, _) in made_up.items()], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.digest) for r in found if r.doc_id >= 300 and r.secret} == {
        (i, hashlib.sha256(value.encode()).hexdigest()) for i, (_, value) in made_up.items()}
    assert not any(r.secret for r in found if r.doc_id < 200 and r.doc_id % 2 == 0)


def test_public_values_are_no_secrets_and_passwords_need_no_digit(spark):
    rng = random.Random(6)
    hexed = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, "the password=" + hexed(i)[:20] + " and otherwise" if i % 2 else "an extraordinarily" + "long" * rng.randrange(5) + " word") for i in range(200)]
    public = [f"sha256 {hexed(1)}", f"tokenizer checksum {hexed(2)}", f"md5: {hexed(3)[:32]}", f"commit {hexed(4)[:40]} fixes it",
              f"id {hexed(5)[:8]}-{hexed(5)[:4]}-4{hexed(5)[:3]}-a{hexed(5)[:3]}-{hexed(5)[:12]}", "passwords: https://example.test/reset/2024",
              f"see https://example.test/token/{hexed(6)[:24]}/page"]
    private = ['password="CorrectHorseBatteryStaple"', 'password="correct horse battery"', "'api_key': 'abcdefghijklmnopqrstuvwx'", f"token = '{hexed(7)[:40]}'"]
    rows += [(300 + i, text) for i, text in enumerate(public)] + [(400 + i, text) for i, text in enumerate(private)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.secret and r.doc_id >= 300} == {400, 401, 402, 403}
    assert {r.doc_id for r in found if r.secret and r.doc_id < 300} == {i for i in range(200) if i % 2}


def test_dictionary_words_are_found_in_values(spark):
    docs = spark.createDataFrame([("über lange Wörter " * 3,), (None,)], "text string")
    values = spark.createDataFrame([("LangeWörter99über",), ("xqzLange",), ("12345",)], "value string")
    assert {r.value: r.covered for r in secrets.dictionary_cover(docs, values).collect()} == {"LangeWörter99über": 15, "xqzLange": 5}
