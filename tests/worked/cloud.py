import json
from decimal import Decimal

from tests.worked import Part, csv_lines, day

_SOURCE_FILES = [
    ("cve", None, {"vulnerabilities": [{"cve": {"id": "X"}}, {"cve": {"id": "Y"}}]}),
    ("detail", "host", {"type": "domain", "validation": [{"source": "list"}]}),
    (
        "detail",
        "host",
        {
            "type": "domain",
            "pulse_info": {"pulses": [{"name": "p"}, {}, {"name": "p"}]},
        },
    ),
    (
        "detail",
        "safe",
        {"type": "IPv4", "validation": [{}], "pulse_info": {"pulses": [{"name": "p"}]}},
    ),
    (
        "detail",
        "link",
        {"type": "URL", "url_list": [{"matches": {"avast": "bad", "clamav": ""}}]},
    ),
    (
        "detail",
        "f" * 40,
        {
            "type": "file",
            "plugins": {"avg": {"detection": "worm"}},
            "rules": [{"name": "A TROJAN"}],
        },
    ),
]

# VM 1 is publicly exposed. Its role (1) and role 2 can assume each other, forming a cycle.
TABLES = csv_lines(
    "cloud",
    Users="1,ann,active, | 2,,locked,",
    InternetGateways="1,gw,east | 2,idle,",
    VPCs="1,vpc",
    Subnets="1,1,net",
    SecurityGroups="1,sg",
    NetworkInterfaces="1,1,1,guarded | 2,1,9,open | 3,,,spare",
    VMInstances="1,1,1,web,z1 | 2,2,2,db,",
    Roles="1,r1 | 2,r2",
    Resources="1,files,,pii | 2,,,secret | 3,logs,,PII",
    PublicIPs="1,192.0.2.1,1",
    IngressRules="1,1,tcp,22,0.0.0.0/0 | 2,1,tcp,20-30,0.0.0.0/0 | 3,1,tcp,3389,10.0.0.0/8",
    InternetGatewayVPC="1,1 | 1,1",
    RoleResourceAccess="2,1 | 2,1 | 2,2 | 2,3 | 2,3 | 1,1 | 1,9",
    UserRoleAssumption="1,1, | 1,2, | 2,2,",
    RoleAssumeRole="1,2 | 2,1",
    IngressRuleInternetGateway="1,1 | 1,2 | 2,2 | 3,9",
    UserInternetGatewayAccess="1,1,admin, | 1,1,admin, | 2,1,Admin, | 9,1,admin,",
    UserInternetGatewayAccessLog="1,2,1,2024-12-01 00:00:00 | 2,2,1,2025-04-01 00:00:00 | 3,2,1, | 4,9,1,",
    Findings="1,1,CRITICAL,2025-06-01 00:00:00,X | 2,2,CRITICAL,2025-03-01 00:00:00,X | 3,2,HIGH,2025-06-01 00:00:00,Z",
) | {
    "intel_files": (
        "file_id bigint, kind string, subject string, body string, fetched_at timestamp",
        [
            (file_id, kind, subject, json.dumps(body), day(1))
            for file_id, (kind, subject, body) in enumerate(_SOURCE_FILES)
        ],
    )
}

EXPECTED = {
    "cloud_graph_build": Part(
        "edge_label IN ('GATEWAY_TO', 'PROTECTS')",
        [
            ("GATEWAY_TO", "InternetGateway[1]", "VPC[1]", 2),
            ("PROTECTS", "SecurityGroup[1]", "NetworkInterface[1]", 1),
        ],
    ),
    "cloud_graph_integrity": Part(
        "label IN ('NetworkInterface', 'PROTECTS', 'ALLOWS_ACCESS_TO')",
        [
            ("NetworkInterface", "vertex", 3, 0, 1, 0, 0),
            ("PROTECTS", "edge", 1, 0, 0, 1, 1),
            ("ALLOWS_ACCESS_TO", "edge", 6, 2, 0, 0, 1),
        ],
    ),
    "cloud_vertex_properties": Part(
        "element_id = 'User[2]'",
        [
            ("User[2]", "id", "User", "2"),
            ("User[2]", "account_status", "User", "locked"),
        ],
    ),
    "cloud_admin_access": [(1, "ann", "active", None, 1, "gw", "east")] * 2,
    "cloud_access_history": [(2, 2, 1, day(1, 4), 1)],
    "cloud_top_access_users": [(2, 1, None, 1), (1, 2, "ann", 0)],
    "cloud_access_by_region": [("east", 1, 3, 3), (None, 1, 0, 0)],
    "cloud_unprotected_interfaces": [(2, 2, "open", "db"), (3, None, "spare", None)],
    "cloud_public_exposure": [(1, 1, 1, "web", "192.0.2.1", "vpc", "gw", 2, 2, 4)],
    "cloud_open_management_ports": [(1, 1, 1, "22", 1, "web")],
    "cloud_attack_paths": [(1, 1, "22", "web", "192.0.2.1", "r1", 2, ["files"])],
    "cloud_excessive_roles": [
        (2, 2, "r2", 5, Decimal(resource_id), name)
        for resource_id, name in [(2, None), *[(1, "files"), (3, "logs")] * 2]
    ],
    "cloud_overprivileged_users": [
        (1, 1, "ann", "active", 2, ["files"]),
        (2, 2, None, "locked", 2, ["files"]),
    ],
    "cve_severe_findings": [(1, 1, 1, "z1", "CRITICAL", "X", day(1))],
    "cve_subnet_exposure": [(1, "X", 1, 1)],
    "cve_risky_neighbours": [(2, 1, 1, 1, 1)],
    "cve_critical_by_zone": [("z1", 1), (None, 1)],
    "cve_affected_machines": [
        ("X", 1, 1, "z1", 1, day(1)),
        ("X", 2, 1, None, 1, day(1, 3)),
    ],
    "indicator_reputation": [
        ("host", "domain", ["In pulse: p"] * 2, True),
        ("safe", "IPv4", [], False),
        ("link", "URL", ["avast: bad"], True),
        ("f" * 40, "FileHash-SHA1", ["avg: worm", "suricata: A TROJAN"], True),
    ],
}
