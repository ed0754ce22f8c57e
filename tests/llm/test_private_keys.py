"""Private keys in the forms that files and programs write them in. All keys here are made up and open nothing."""

from __future__ import annotations

import base64
import json

import pytest

from cairnflow.llm.secret_scan import find_spans


def der(tag, body):
    return bytes([tag, 0x82]) + len(body).to_bytes(2) + body


def pem(name, data, headers=""):
    text = base64.b64encode(data).decode()
    lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    return f"-----BEGIN {name}-----\n{headers}{lines}\n-----END {name}-----"


PLAIN = pem("PRIVATE KEY", der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x03")) + der(4, bytes(range(200)))))
SCHEME = der(0x30, b"\x06\x09" + bytes.fromhex("2a864886f70d01050d") + der(0x30, b""))
LOCKED = der(0x30, SCHEME + der(4, bytes(range(200))))
OLD = pem("RSA PRIVATE KEY", bytes(range(160)), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n")


@pytest.mark.parametrize("key", [PLAIN, pem("ENCRYPTED PRIVATE KEY", LOCKED), OLD])
@pytest.mark.parametrize("quote", [str, lambda k: json.dumps(k)[1:-1], lambda k: json.dumps(json.dumps(k))[3:-3],
                                   lambda k: json.dumps(k)[1:-1].replace("/", "\\/").replace("=", "\\u003d")])
def test_whole_key_is_found(key, quote):
    text = quote(key)
    assert (4, 4, 4 + len(text)) in find_spans(f"key {text} end")


def test_only_encrypted_keys_may_hold_octets_after_the_algorithm():
    digest = der(0x30, der(0x30, b"\x06\x09" + bytes.fromhex("608648016503040201")) + der(4, bytes(range(32))))
    assert [k for _, k, _ in find_spans(base64.b64encode(LOCKED).decode())] == [4]
    assert find_spans(base64.b64encode(digest).decode()) == []
