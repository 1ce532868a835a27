"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from farmtally.llm import jobs
from farmtally.llm.secret_scan import find_secrets, scan_secrets
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sample_rows

# Secret kind -> (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        text[span.start : span.end] for span in find_secrets(text) if not span.by_rule
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "not real 1!"', ["not real 1!"]),
        ('{"user": "ann", "clientCredentials": "fake\\"42"}', ['fake\\"42']),
        ("export PGPASSWORD=fak3\nPORT=54321", ["fak3"]),
        ("signing_key: str = 'made-up'", ["made-up"]),
        ('var authPwd string = "made-up"', ["made-up"]),
        ("config['pwd'] => 'made-up'", ["made-up"]),
        (
            "define('DB_PASSWORD', 'made-up'); client.setPassword(\"fake\")",
            ["made-up", "fake"],
        ),
        ('<pwd>fak3</pwd> <add key="Password" value="made-up"/>', ["fak3", "made-up"]),
        ('dsn = "Server=db;Pwd=fak3;Port=1234"', ["fak3"]),
        ("url = https://host/?user=ann&pwd=fak3&page=2", ["fak3"]),
        ("private_key: |\n  made\n  up 1\nother: value1", ["made\n  up 1"]),
        ('pwd = os.getenv("DB_PWD", "made-up")', ["made-up"]),
        ('const pwd = env["PWD"] || "made-up";', ["made-up"]),
        ('pwd = ("made"\n       "up")', ["made", "up"]),
        (
            'user, pwd = "admin", "made-up"\npwd, user := "fake", "admin"',
            ["made-up", "fake"],
        ),
        ('const [pwd, port] = ["made-up", 5432];', ["made-up"]),
        ('connect(\n    host, pwd="made-up", user=name\n)', ["made-up"]),
        ('api_keys = [\n  "made-up",\n  "fake",\n]', ["made-up", "fake"]),
        ('environment: ["PWD=fak3", "USER=ann1", "HOST=db12"]', ["fak3"]),
        ('#define DB_PASS "made-up-1"\nchar pwd[32] = "fake";', ["made-up-1", "fake"]),
        ("ENV DB_PWD fak3\nENV PORT 54321", ["fak3"]),
        ("run --pwd fak3 --port 54321 --env DB_PWD=m4de", ["fak3", "m4de"]),
        (
            'URL=postgres://ann:fake@db/x\nurl = "redis://:made-up@db:6379"',
            ["fake", "made-up"],
        ),
        ("Authorization: Bearer made-up-1", ["made-up-1"]),
        ('variable "db_pwd" {\n  type = string\n  default = "made-up"\n}', ["made-up"]),
        ('"pwd":\n    "made-up"\npwd <- "fake"', ["made-up", "fake"]),
        (
            'pwd = new String("made-up"); pwd = base64.b64decode("ZmFrZQ==")',
            ["made-up", "ZmFrZQ=="],
        ),
        ('pwd = "made-up" if stage == "live" else "fake"', ["made-up", "fake"]),
    ],
)
def test_detects_secret_literals_across_syntaxes(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "ma"\nb = a + "de"\nc = "other"\npwd = b + "up"', ["ma", "de", "up"]),
        ('a = "first"\na = "second"\nconnect(user="ann", pwd=a)', ["second"]),
        ('a = "made"\na += "up"\nself.pwd = a', ["made", "up"]),
        ('HEAD=fak3\nPWD="${HEAD}-tail"', ["fak3", "-tail"]),
        ("$a = 'made'; $pwd = $a . 'up';", ["made", "up"]),
        ("shared: &x fak3\npwd: *x", ["fak3"]),
        ('a, b = "first", "second"\na, b = b, a\npwd = b', ["first"]),
        ('a = "made-up"\nb = str(a)\npwd = b.encode("utf-8")', ["made-up"]),
        ('a = "made-up"\nurl = f"postgres://ann:{a}@db"', ["made-up"]),
    ],
)
def test_constant_propagation_finds_source_literals(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "It isn't a pwd: nothing here is. The key: patience.",
        'if pwd == "made-up" or pwd != "fake1": pass',
        'pwd_file = "/etc/made/up1"\npwd_length = 1234\ntitle = "Long title 12"',
        'pwd = "${FROM_ELSEWHERE}"\npwd = $ELSEWHERE\npwd = "<your password>"\npwd = "****"\npwd = None',
        "pwd = self.pwd.encode('utf-8')\npwd = pwd.replace('old1', 'new1')\nauth = Handler2(make(),\n)",
        'pwd = getpass("Your password 1: ")\npwd = os.environ["DB_PWD1"]\nsort_key = "name"\ntokenizer = "gpt2"',
        "postgres://user:password@db postgres://ann:${PWD}@db http://host:8080/ann@home ssh://git@host:2222",
        "run --password PASSWORD --token --verbose1 --password-file /etc/made/up1 --proxy http://ann:passwd@host",
        'class Password:\n    """Holds 1 hash."""\nsecret:\n  "nested-1": true',
    ],
)
def test_benign_text_has_no_secret_literals(text):
    assert literals(text) == []


def test_rule_spans_match_reference_on_random_text():
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        *'" \n🙂',
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "x.",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(2_000)):
        assert [
            span[:3] for span in find_secrets(text) if span.by_rule
        ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "line",
    [
        *(
            "a = a + a\n",
            "a=",
            'a="',
            "a=`",
            "a=f(",
            "<a>",
            "a = 'x' + ",
            "a: |\n ",
            "a=${",
            "a.b",
        ),
        *(
            "--a",
            " --a",
            "://a:",
            "a, b = 'x', ",
            "a=['x', ",
            "a='x' if b else ",
            "#define a ",
        ),
    ],
)
def test_scans_adversarial_input_in_linear_time(line):
    start_time = time.process_time()
    find_secrets('a = "made-up"\n' + line * 20_000 + "\npwd = a")
    assert time.process_time() - start_time < 5


def test_scan_preserves_edge_case_rows_and_redacts_secrets(spark):
    secret_text = "🙂 " * 200_000 + f'token = "{"0a" * 20}"; x = "fa" + "ke"; pwd = x'
    scanned_df = scan_secrets(
        make_documents_df(
            spark, [*make_edge_case_rows(), (60, secret_text)], "spans redacted other"
        )
    )
    expected = [
        (doc_id, "[HEX]" if doc_id == 10 else text, "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    redacted_text = (
        "🙂 " * 200_000 + '[ASSIGN]"; x = "[LITERAL]" + "[LITERAL]"; pwd = x'
    )
    assert_rows(
        scanned_df.select("doc_id", "redacted", "other"),
        [*expected, (60, redacted_text, "extra")],
    )
    assert_rows(scan_secrets(make_documents_df(spark, [])), [])


def test_secret_findings_job_matches_reference_on_sample_data(spark, data_root):
    def summarize_spans(text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        (doc_id, *summarize_spans(text)) for doc_id, text in sample_rows(data_root)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.secret_findings(spark, str(data_root / "sf0.01")), expected)
