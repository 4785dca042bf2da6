from tests.worked import csv_lines

TABLES = csv_lines(
    "network",
    servicenode="1,n1,failed | 2,n2,ok | 3,n3,Failed",
    loadbalancer="1,b1",
    request="1,1,1 | 2,1,1 | 3,2,1 | 4,3,9",
    distribute="1,1,2 | 2,1,1",
)

EXPECTED = {
    "network_failure_paths": [
        ("servicenode[1]", 1, "servicenode[1]", 0, 1),
        ("servicenode[1]>loadbalancer[1]", 1, "loadbalancer[1]", 1, 2),
        ("servicenode[1]>loadbalancer[1]>servicenode[2]", 1, "servicenode[2]", 2, 2),
    ],
    "network_failure_distance": [
        ("servicenode[1]", "servicenode", "n1", 0),
        ("loadbalancer[1]", "loadbalancer", "b1", 1),
        ("servicenode[2]", "servicenode", "n2", 2),
    ],
    "network_element_counts": [
        ("servicenode", "vertex", 3),
        ("loadbalancer", "vertex", 1),
        ("request", "edge", 3),
        ("distribute", "edge", 2),
    ],
}
