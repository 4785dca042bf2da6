import json
from decimal import Decimal

from tests.worked import day

MARCH = day(1, 3)


def _pulse(pulse_id: str, name: str, *indicators: tuple, **fields) -> dict:
    records = [
        dict(zip(("id", "indicator", "type"), indicator, strict=True))
        for indicator in indicators
    ]
    return {"id": pulse_id, "name": name, "public": 1, "indicators": records, **fields}


_CVSS_METRICS = {
    "cvssMetricV31": [{"cvssData": {"baseScore": 9.8}}, {"cvssData": {"baseScore": 1}}]
}
_CVE_REVISIONS = [
    {"id": "X", "lastModified": "2025-03-01T00:00:00", "metrics": _CVSS_METRICS},
    {"id": "X"},
    {"id": ""},
]
_ATTRIBUTES = [
    {"type": "link", "value": "page"},
    {"type": "ip-dst", "value": "192.0.2.1", "to_ids": True},
]
_SOURCE_FILES = [
    ("pulse", None, _pulse("a", "old", (1, "first", "URL"))),
    (
        "pulse",
        None,
        _pulse("b", "SpearPhishing", (1, "second", "URL"), (1, "third", "URI")),
    ),
    (
        "pulse",
        None,
        _pulse(
            "a",
            "phishing",
            (2, "x", "odd"),
            (3, "y", "CVE"),
            author_name="ZOVAQ_labs",
            modified=MARCH.isoformat(),
        ),
    ),
    ("pulse", None, _pulse("a", "broken", (None, "z", "URL"))),
    (
        "cve",
        None,
        {"vulnerabilities": [{"cve": revision} for revision in _CVE_REVISIONS]},
    ),
    (
        "malware_event",
        "origin",
        {
            "Event": {
                "info": "worm",
                "Attribute": _ATTRIBUTES,
                "Tag": [{"name": "tlp:red"}],
            }
        },
    ),
    (
        "detail",
        "host",
        {"type": "", "plugins": {"clamav": {"detection": "bad"}}, "rules": []},
    ),
]

TABLES = {
    "intel_files": (
        "file_id bigint, kind string, subject string, body string, fetched_at timestamp",
        [
            (i, kind, subject, json.dumps(body), day(1))
            for i, (kind, subject, body) in enumerate(_SOURCE_FILES)
        ],
    )
}

EXPECTED = {
    "pulse_indicator_export": [("a", 2, MARCH, 3, "y", "CVE", None)],
    "pulse_top_by_indicators": [
        ("a", 1, "phishing", None, 3, 2, 3),
        ("b", 2, "SpearPhishing", None, 1, 2, 3),
    ],
    "pulse_shared_indicators": [
        (1, "a", "third", "URI", "phishing", 2),
        (1, "b", "third", "URI", "SpearPhishing", 2),
    ],
    "pulse_search": [
        ("a", 1, "phishing", MARCH, 2),
        ("b", 2, "SpearPhishing", None, 2),
    ],
    "malware_event_to_pulse": [
        (5, 2, "192.0.2.1", "IPv4", "", "", "worm", "red", None, ["origin", "page"])
    ],
    "cve_feed_load": [
        (
            "X",
            None,
            None,
            MARCH,
            None,
            None,
            None,
            Decimal("9.8"),
            None,
            None,
            None,
            None,
            None,
        )
    ],
    "indicator_detail_flatten": [
        (6, "host", "", None, "bad", None, None, None, None, None, None, None, "[]")
    ],
}
