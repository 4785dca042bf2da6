import json

from tests.worked import Part, day

FIRST = day(1, 2, 2017)
_BUCKET = {"bucketName": "b", "acl": None}


def _record(
    event_id: str,
    event_time: str,
    session_attrs: dict | None,
    request_params: dict | None = None,
) -> dict:
    identity = {
        "arn": "ann",
        "accountId": "1",
        "sessionContext": {"attributes": session_attrs},
    }
    event_fields = {
        "eventID": event_id,
        "eventTime": event_time,
        "eventSource": "s3",
        "eventName": "Put",
    }
    return {
        **event_fields,
        "sourceIPAddress": "192.0.2.1",
        "userIdentity": identity,
        "requestParameters": request_params,
    }


# Event "plain" is delivered twice, and only the second record is marked as MFA-authenticated.
_AUDIT_RECORDS = [
    _record("plain", "2017-02-01T00:00:00Z", {"creationDate": "x"}, _BUCKET),
    _record(
        "plain", "2017-02-02T00:00:00Z", {"creationDate": "x", "mfaAuthenticated": True}
    ),
    _record(
        "safe",
        "2017-03-01T00:00:00Z",
        {"creationDate": "y", "mfaAuthenticated": "TRUE"},
        _BUCKET,
    ),
    _record("loose", "2017-02-30T00:00:00Z", None),
]
_THREAT_INDICATOR = {"id": 1, "indicator": "192.0.2.1", "type": "IPv4", "is_active": 1}

TABLES = {
    "audit_files": (
        "file_id bigint, body string, file_name string",
        [(1, json.dumps({"Records": _AUDIT_RECORDS})), (2, '{"Records": [')],
    ),
    "intel_files": (
        "file_id bigint, kind string, body string",
        [
            (
                1,
                "pulse",
                json.dumps(
                    {
                        "id": "p",
                        "name": "n",
                        "public": 1,
                        "indicators": [_THREAT_INDICATOR, _THREAT_INDICATOR],
                    }
                ),
            )
        ],
    ),
}

_EXPECTED_PATH_PREFIX = "Account[1] HasIdentity Identity[ann] HasSession Session[ann_x] RecordsEvent Event[plain] OperatesOn"

EXPECTED = {
    "audit_log_load": Part(
        "session_id = ''",
        [("loose", None, "s3", "Put", "192.0.2.1", "", "{}", "{}", "ann", "", "1")],
    ),
    "audit_event_validation": [(1, 4, "event_time"), (2, 0, "file")],
    "audit_sessions": [
        ("ann_x", "ann", None, False, 2, "", "", "", "1"),
        ("ann_y", "ann", None, True, 1, "", "", "", "1"),
    ],
    "audit_event_resources": [
        (1, 1, 1, "plain", "b", "S3Bucket", "", "", True, "S3Bucket"),
        (1, 3, 1, "safe", "b", "S3Bucket", "", "", False, "S3Bucket"),
    ],
    "audit_resource_paths": [
        (
            event_id,
            "b",
            "1",
            "ann",
            session_id,
            "S3Bucket",
            f"Account[1]>Identity[ann]>Session[{session_id}]>Event[{event_id}]>Resource[b]",
        )
        for event_id, session_id in (("plain", "ann_x"), ("safe", "ann_y"))
    ],
    "audit_no_mfa_paths": [
        (
            "plain",
            "b",
            "1",
            "ann_x",
            "S3Bucket",
            "Put",
            "192.0.2.1",
            FIRST,
            [*_EXPECTED_PATH_PREFIX.split(), "Resource[b]"],
        )
    ],
    "audit_events_per_account": [("1", 1)],
    "audit_mfa_exposure": [("1", "S3Bucket", 1, 1, 1, 1)],
    "audit_threat_matches": [("1", "192.0.2.1", 3, FIRST, day(1, 3, 2017), 1)],
}
