WITH requests AS (
    SELECT *, json_keys(request) AS k FROM audit_records
), items AS (
    SELECT *, unnest(listed) AS item, generate_subscripts(listed, 1) AS item_no
    FROM (SELECT file_id, record_no, event_id, response -> '$.instancesSet.items[*]' AS listed FROM audit_records)
), candidates AS (
    SELECT file_id, record_no, item_no, event_id, item ->> 'instanceId' AS resource_name, 'EC2Instance' AS named_type,
           coalesce(item ->> '$.previousState.name', '') AS pre_state,
           coalesce(item ->> '$.currentState.name', '') AS post_state
    FROM items
    UNION ALL
    SELECT file_id, record_no, NULL, event_id,
           coalesce(nullif(request ->> 'name', ''), nullif(request ->> 'bucketName', ''), request ->> 'instanceId'),
           CASE
               WHEN 'trailNameList' IN k OR ('name' IN k AND k && ['s3BucketName', 'enableLogFileValidation'])
                   THEN 'CloudTrailTrail'
               WHEN 'bucketName' IN k AND (json_type(request, '$.policy') = 'ARRAY' OR k && [
                   'CreateBucketConfiguration', 'bucketPolicy', 'logging', 'replication', 'website', 'acl', 'tagging',
                   'versioning']) THEN 'S3Bucket'
               WHEN 'instancesSet' IN k THEN 'EC2Instance'
               WHEN 'imagesSet' IN k OR starts_with(request ->> 'imageId', 'ami-') THEN 'AMI'
               WHEN k && ['volumeSet', 'volumeId'] THEN 'Volume'
               WHEN k && ['snapshotSet', 'snapshotId'] THEN 'Snapshot'
               WHEN 'availabilityZoneSet' IN k THEN 'AvailabilityZone'
               WHEN k && ['securityGroupSet', 'securityGroupIdSet', 'ipPermissions'] THEN 'SecurityGroup'
               WHEN k && ['subnetSet', 'subnetId'] THEN 'Subnet'
               WHEN k && ['vpcSet', 'vpcId'] THEN 'VPC'
               WHEN 'roleName' IN k AND k && ['assumeRolePolicyDocument', 'policyDocument'] THEN 'IAMRole'
               WHEN k && ['policyName', 'policyArn'] THEN 'IAMPolicy'
               WHEN 'instanceProfileName' IN k THEN 'IAMInstanceProfile'
               WHEN 'functionName' IN k AND 'handler' IN k THEN 'LambdaFunction'
               WHEN 'restApiId' IN k THEN 'APIGateway'
               WHEN 'stackStatusFilter' IN k THEN 'CloudFormationStack'
               WHEN k && ['configurationRecorder', 'deliveryChannel'] THEN 'AWSConfig'
               WHEN 'customerGatewaySet' IN k THEN 'CustomerGateway'
               WHEN 'dhcpOptionsSet' IN k THEN 'DHCPOptions'
               WHEN 'networkAclIdSet' IN k THEN 'NetworkAcl'
               WHEN k && ['reservedInstancesSet', 'spotInstanceRequestIdSet'] THEN 'ReservedOrSpotInstances'
               WHEN 'repositoryNames' IN k THEN 'CodeCommit'
               WHEN 'certificateStatuses' IN k THEN 'ACMCertificate'
               WHEN k && ['virtualMFADeviceName', 'serialNumber'] THEN 'MFADevice'
               WHEN k && ['maxResults', 'nextToken', 'filterSet', 'pageSize', 'limit'] THEN 'GenericQuery'
           END, '', ''
    FROM requests
)
SELECT file_id, record_no,
       (row_number() OVER (PARTITION BY file_id, record_no ORDER BY item_no NULLS LAST))::INTEGER AS naming_no,
       event_id, resource_name, named_type, pre_state, post_state,
       row_number() OVER sightings = 1 AS first_sighting,
       first_value(named_type) OVER sightings AS resource_type,
       sha256(resource_name) AS resource_id
FROM candidates
WHERE resource_name != '' AND named_type IS NOT NULL
WINDOW sightings AS (PARTITION BY resource_name ORDER BY file_id, record_no, item_no NULLS LAST)
