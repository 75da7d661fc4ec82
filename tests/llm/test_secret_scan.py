import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from reelmark.llm import checksums, queries
from reelmark.llm.secret_scan import find_secrets, redact_secrets

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
GENERIC_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def brute_force(text):
    """Find secret spans by running each pattern over the full text."""
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in GENERIC_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, count: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(count))
    )


def collect_secret_spans(docs_df):
    return [
        list(map(tuple, row.secrets))
        for row in find_secrets(docs_df).orderBy("doc_id").collect()
    ]


def test_prefilter_has_no_false_negatives(documents):
    rng = random.Random(9)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "akia",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
    ]
    fragments += [HEX, HEX[1:], HEX.upper(), "abc", "XYZ123XYZ", "\n"]
    texts = [None, "", "a" * 200_000, "token=token:" + "x" * 12]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(800)]
    assert collect_secret_spans(documents(texts)) == [
        brute_force(text) for text in texts
    ]


def test_detects_only_tokens_with_valid_checksums(documents):
    body = "MadeUpForThisTest".ljust(30, "z")
    body += encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)
    payload = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key = encode_base_n(
        int.from_bytes(payload + sha256(sha256(payload).digest()).digest()[:4]),
        checksums.BASE58,
        111,
    )
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    tokens = {
        "github": f"ghp_{body}",
        "npm": f"npm_{body}",
        "wallet": wallet_key,
        "age": age_key,
    }
    texts = [f"é {token} {token[:-9]}7{token[-8:]}" for token in tokens.values()]
    assert collect_secret_spans(documents(texts)) == [
        [(kind, 2, 2 + len(token))] for kind, token in tokens.items()
    ]


def test_redaction_preserves_edge_case_rows_and_colliding_columns(table):
    row_with_secrets = (1, f'a token = "{HEX}" b {HEX}', None)
    rows = [
        row_with_secrets,
        row_with_secrets,
        (None, None, None),
        (2, "", 0),
        (3, "clean", 99),
    ]
    docs_df = table(
        "doc_id long, text string, n_chars long, _redacted int, secrets int",
        [(*row, 7, 8) for row in rows],
    )
    expected = [(1, 'a [SECRET]" b [SECRET]', 22)] * 2 + rows[2:]
    redacted_df = redact_secrets(docs_df, length="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, redacted_df.collect())) == Counter(
        (*row, 7, 8) for row in expected
    )
    assert collect_secret_spans(redacted_df) == [[]] * 5


def test_handles_empty_table(documents):
    assert (
        find_secrets(documents([])).collect()
        == redact_secrets(documents([])).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample, sample_documents):
    actual = {
        row.doc_id: tuple(row[1:])
        for row in queries.document_secrets(spark, sample).collect()
    }
    for row in sample_documents:
        spans = brute_force(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in GENERIC_PATTERNS
        ]
        assert actual[row["doc_id"]] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
