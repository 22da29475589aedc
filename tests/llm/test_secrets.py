"""Secrets are found at exact places; every credential here is made up."""

import time

from beatline.llm.secrets import find_secrets, mask_secrets, secret_spans, secrets_by_document

HEX = "0123456789abcdef0123"
KEY = "AKIA" + "Q7" * 8


def test_known_shapes_and_positions():
    text = f'é token = "{HEX}" and {KEY}. password: short'
    start = text.index("token")
    assert secret_spans(text) == [
        ("assign", start, text.index(HEX) + len(HEX)),
        ("hex", text.index(HEX), text.index(HEX) + len(HEX)),
        ("access", text.index(KEY), text.index(KEY) + len(KEY)),
    ]


def test_failing_match_is_consumed():
    assert secret_spans("password = token=shorter") == [("assign", 0, 24)]
    assert secret_spans("AKIA123 0123456789abcde") == []


def test_constants_reach_sensitive_names():
    literal = "pX9#kd82!mQz"
    text = f'k = "{literal}"\ncolour = "{literal}x"\ndb.password = k\n'
    at = text.index(literal)
    assert secret_spans(text) == [("named", at, at + len(literal))]
    assert secret_spans('db_pwd = "changeme-please"') == []


def test_declared_types():
    literal = "pX9#kd82!mQz"
    for start in ("token: string =", "api_token: str =", "secret: string | null =", "pwd: Optional[str]=", "let token: &'static str ="):
        text = f'{start} "{literal}"'
        assert secret_spans(text) == [("named", text.index(literal), text.index(literal) + len(literal))]
    assert secret_spans("pwd: kd82=Qz7mXp4w") == [("named", 5, 18)]


def test_masking_merges_overlaps():
    assert mask_secrets(f"a token={HEX} b") == "a [SECRET] b"
    assert mask_secrets(None) is None and mask_secrets("") == ""


def test_columns_on_odd_rows(table):
    rows = secrets_by_document(table([None, "", f"x {HEX}", f"x {HEX}"]).withColumn("spans", find_secrets("text")))
    found = {r.doc_id: r for r in rows.collect()}
    assert [found[i].spans for i in range(4)] == ["", "", "hex:2:22", "hex:2:22"]
    assert found[0].base_sha256 == found[1].base_sha256
    assert secrets_by_document(table([])).count() == 0


def test_time_grows_with_length_only():
    literal = "pX9#kd82!mQz"
    runs = ["a" * 10**6, "a-" * 10**6, "a." * 10**6, "x:" + "a<b>|" * 10**5, "token" + " " * 10**6, 'a="' * 10**5]
    start = time.monotonic()
    for run in runs:
        text = f'{run}!\npwd = "{literal}"'
        at = text.index(literal)
        assert ("named", at, at + len(literal)) in secret_spans(text)
    assert len(secret_spans(f'pwd = "{literal}"\n' * 50_000)) == 50_000
    assert time.monotonic() - start < 60


def test_options_and_numbered_names():
    literal = "kd82=Qz7mXp4w"
    for start in ("--db-pwd=", "-pwd=", "9pwd=", "a.b.pwd:", "$pwd = "):
        assert secret_spans(f"{start}{literal}") == [("named", len(start), len(start) + len(literal))], start
