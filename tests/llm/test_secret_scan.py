"""Secret spans on made-up credentials; none of them was ever valid."""

from __future__ import annotations

import base64
import random

import pytest

from railpulse.llm.secret_scan import ALPHABETS, encoding_of, find_secrets, randomness, redact, scan_documents


def kinds(text):
    return [(kind, text[start:end]) for start, end, kind in find_secrets(text)]


def test_assignments_take_the_whole_value_and_are_leftmost():
    assert kinds('my PassWord" : "hunter22" ok') == [("assign", 'PassWord" : "hunter22')]
    assert kinds("api_key=abcdef, apikey = 12345") == [("assign", "api_key=abcdef")]
    assert kinds("token: token: abcdefgh") == []  # the short first value uses up the second name
    assert kinds("token==abcde") == [("assign", "token==abcde")]
    assert kinds("token:\tabcdefgh") == []


def test_known_formats_and_code_points():
    key, digest = "AKIA" + "B7" * 8, "0123456789abcdef" * 2
    text = f"\U0001f600 {key} é {digest}g {key[:-1]}"
    assert find_secrets(text) == [(2, 22, "access"), (25, 57, "hex")]
    assert kinds("secret=" + digest) == [("assign", "secret=" + digest), ("hex", digest)]


def test_random_strings_are_found_and_words_are_not():
    rng = random.Random(5)
    found = 0
    for _ in range(300):
        key = base64.b64encode(rng.randbytes(30)).decode()
        found += ("random", key) in kinds(f"use {key} here")
    assert found >= 270
    for clean in (
        "InternationalBusinessMachinesCorporation2024",
        "this_is_a_rather_long_snake_case_identifier_2",
        "1234567890123456789012",
        "https://example.org/some/ordinary/path/to/articles/2023",
        "=" * 60,
        "Donaudampfschifffahrtselektrizitaetenhauptbetriebswerk1",
        "abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    ):
        assert kinds(clean) == [], clean


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("HEX", 20), ("HEX", 32), ("HEX", 40), ("base32", 20), ("base32", 32), ("base36", 25), ("BASE36", 25), ("base62", 24), ("base64url", 43)],
)
def test_random_strings_are_found_in_every_encoding_alone_and_in_long_texts(encoding, length):
    rng = random.Random(7)
    words = "InternationalBusinessMachines annual_report_of_the_company docs/guides/getting/started BUILD_NUMBER_OF_RELEASE_20".split()
    for others in (0, 9, 99):
        text, found = " ".join(rng.choice(words) for _ in range(others)), 0
        for _ in range(100):
            key = "".join(rng.choices(ALPHABETS[encoding], k=length))
            spans = kinds(f"{text} {key}")
            found += any(key in span for _, span in spans)
            assert all(span in key for _, span in spans)
        assert found >= 90, others


def test_random_strings_are_found_inside_assignments_and_addresses():
    rng = random.Random(9)
    found = dict.fromkeys(
        (
            "STRIPE_KEY={}",
            "https://example.org/files?sig={}&page=2",
            "auth={}",
            "https://example.org/reset-password/{}",
            "https://example.org/some-long/download_page/of/the/company/{}/view-online",
            "name+of-the+file/{}",
        ),
        0,
    )
    for _ in range(100):
        for around in found:
            key = base64.urlsafe_b64encode(rng.randbytes(32)).decode()
            found[around] += kinds(around.format(key)) == [("random", key)]
    assert min(found.values()) >= 90, found
    assert kinds("NAME_OF_THE_LONG_SETTING=the_ordinary_value_of_the_setting") == []


def test_battery_sees_runs_and_serial_correlation():
    rising = "".join(sorted("0123456789abcdef" * 3))
    assert encoding_of(rising) == "hex"
    uniform, runs, serial, _ = randomness(rising)
    assert uniform > 0.5 and runs < 1e-3 and serial < 1e-3


def test_redaction():
    digest = "0123456789abcdef" * 2
    assert redact(f"a token = {digest} b {digest} c") == "a token = [SECRET] b [SECRET] c"
    assert redact(None) is None and redact("") == "" and redact("clean text") == "clean text"


def test_documents_with_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "secret: abcdefg " * 20_000), (3, "x"), (None, "secret: abcdefg")]
    got = scan_documents(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_assign) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 0), (3, 20_000)]
    assert scan_documents(documents(rows).limit(0)).count() == 0
