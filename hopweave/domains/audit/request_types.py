"""Infer the type and name of a request's target resource from its parameters.

The rules are SQL expressions over `request_params` (the parameters as JSON) and `request` (a map of their top-level
fields).
"""


def _has_any_key(*keys: str) -> str:
    return (
        "(" + " OR ".join(f"map_contains_key(request, '{key}')" for key in keys) + ")"
    )


_HAS_TRAIL_SETTINGS = _has_any_key("s3BucketName", "enableLogFileValidation")
_HAS_BUCKET_SETTINGS = _has_any_key(
    "CreateBucketConfiguration",
    "bucketPolicy",
    "logging",
    "replication",
    "website",
    "acl",
    "tagging",
    "versioning",
)
_POLICY_IS_A_LIST = "try_variant_get(try_parse_json(request_params), '$.policy', 'array<variant>') IS NOT NULL"
_IMAGE_IS_AN_AMI = "startswith(request['imageId'], 'ami-')"

# Resource types and the request parameters that identify them, in order of precedence.
REQUEST_TYPE_RULES = {
    "CloudTrailTrail": f"{_has_any_key('trailNameList')} OR {_has_any_key('name')} AND {_HAS_TRAIL_SETTINGS}",
    "S3Bucket": f"{_has_any_key('bucketName')} AND ({_HAS_BUCKET_SETTINGS} OR {_POLICY_IS_A_LIST})",
    "EC2Instance": _has_any_key("instancesSet"),
    "AMI": f"{_has_any_key('imagesSet')} OR {_IMAGE_IS_AN_AMI}",
    "Volume": _has_any_key("volumeSet", "volumeId"),
    "Snapshot": _has_any_key("snapshotSet", "snapshotId"),
    "AvailabilityZone": _has_any_key("availabilityZoneSet"),
    "SecurityGroup": _has_any_key(
        "securityGroupSet", "securityGroupIdSet", "ipPermissions"
    ),
    "Subnet": _has_any_key("subnetSet", "subnetId"),
    "VPC": _has_any_key("vpcSet", "vpcId"),
    "IAMRole": f"{_has_any_key('roleName')} AND {_has_any_key('assumeRolePolicyDocument', 'policyDocument')}",
    "IAMPolicy": _has_any_key("policyName", "policyArn"),
    "IAMInstanceProfile": _has_any_key("instanceProfileName"),
    "LambdaFunction": f"{_has_any_key('functionName')} AND {_has_any_key('handler')}",
    "APIGateway": _has_any_key("restApiId"),
    "CloudFormationStack": _has_any_key("stackStatusFilter"),
    "AWSConfig": _has_any_key("configurationRecorder", "deliveryChannel"),
    "CustomerGateway": _has_any_key("customerGatewaySet"),
    "DHCPOptions": _has_any_key("dhcpOptionsSet"),
    "NetworkAcl": _has_any_key("networkAclIdSet"),
    "ReservedOrSpotInstances": _has_any_key(
        "reservedInstancesSet", "spotInstanceRequestIdSet"
    ),
    "CodeCommit": _has_any_key("repositoryNames"),
    "ACMCertificate": _has_any_key("certificateStatuses"),
    "MFADevice": _has_any_key("virtualMFADeviceName", "serialNumber"),
    "GenericQuery": _has_any_key(
        "maxResults", "nextToken", "filterSet", "pageSize", "limit"
    ),
}

# Request parameters that hold the resource name, in order of precedence.
NAME_KEYS = ("name", "bucketName", "instanceId")

REQUEST_TYPE_EXPR = (
    "CASE "
    + " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in REQUEST_TYPE_RULES.items()
    )
    + " END"
)
REQUEST_NAME_EXPR = (
    "coalesce(" + ", ".join(f"nullif(request['{key}'], '')" for key in NAME_KEYS) + ")"
)
