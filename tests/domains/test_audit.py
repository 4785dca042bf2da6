"""Tests for audit log ingestion, using synthetic log records."""

import json

import pytest

from hopweave.domains.audit import load, records
from tests.helpers import rows, values


def record(event_id: str, account: str = "1", **fields) -> dict:
    session = {
        "attributes": {"creationDate": "2017-02-01T00:00:00Z", "mfaAuthenticated": True}
    }
    identity = {"arn": "arn:made-up", "accountId": account, "sessionContext": session}
    defaults = {
        "eventTime": "2017-02-01T01:00:00Z",
        "eventSource": "s",
        "eventName": "n",
    }
    return {"eventID": event_id, "userIdentity": identity, **defaults, **fields}


@pytest.fixture
def logs(frame):
    def build_logs(*bodies):
        texts = [
            body if isinstance(body, str) else json.dumps({"Records": body})
            for body in bodies
        ]
        return frame(
            "file_id bigint, file_name string, body string",
            [(n, f"{n}.json", t) for n, t in enumerate(texts, 1)],
        )

    return build_logs


def test_infers_resource_type_from_request_parameters(logs):
    cases = [
        ({"name": "a", "s3BucketName": None, "limit": 1}, "CloudTrailTrail"),
        ({"bucketName": "b", "policy": []}, "S3Bucket"),
        ({"bucketName": "c", "policy": "[]"}, None),
        ({"name": "", "instanceId": "d", "imageId": "ami-1"}, "AMI"),
        ({"name": "e", "imageId": "aki-1", "nextToken": ""}, "GenericQuery"),
        ({"name": "f", "roleName": "r"}, None),
        ({"vpcId": "no name"}, None),
    ]
    files = logs(
        [
            record(str(n), requestParameters=request)
            for n, (request, _) in enumerate(cases)
        ]
    )
    actual = dict(
        rows(
            records.namings(
                records.with_resource_refs(records.parse_log_records(files))
            ),
            "int(event_id)",
            "named_type",
        )
    )
    assert [actual.get(n) for n in range(len(cases))] == [
        expected for _, expected in cases
    ]


def test_dimension_tables_keep_first_occurrence_and_are_overwritten_on_rerun(
    logs, store
):
    response = {
        "instancesSet": {
            "items": [{"instanceId": "i-1", "currentState": {"name": "running"}}, {}]
        }
    }
    files = logs(
        [record("e1", responseElements=response), 7],
        '{"Records": [',
        [record("e2", account="2", requestParameters={"name": "i-1", "vpcId": "v"})],
    )
    for _ in range(2):
        load.load_logs(files, store)
    assert values(store["event"], "event_id") == ["e1", "e2"]
    assert values(store["account"], "account_id") == ["1", "2"]
    assert rows(store["identity"], "identity_id", "account_id") == [
        ("arn:made-up", "1")
    ]
    assert values(store["session"], "mfa_authenticated") == [True]
    assert rows(store["resource"], "resource_name", "resource_type") == [
        ("i-1", "EC2Instance")
    ]
    event_resources = store["event_resource"].join(store["resource"], "resource_id")
    assert rows(event_resources, "event_id", "post_state") == [
        ("e1", "running"),
        ("e2", ""),
    ]
    assert rows(store["unreadable_files"]) == [(2, "2.json")]


def test_every_record_is_accepted_or_quarantined(logs, store):
    load.load_valid_events(
        logs([record(" "), record("", eventTime="2017-02-30T00:00:00Z")], [], "{}"),
        store,
    )
    assert values(store["event"], "event_id") == [" "]
    assert rows(store["quarantine"], "file_id", "record_no", "failed") == [
        (1, 2, "event_id,event_time"),
        (3, 0, "file"),
    ]
