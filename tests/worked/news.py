import hashlib

from tests.worked import Part, csv_lines, day

_ACQUISITION_RELATION = (
    " Acme ",
    "Organization",
    "acquired ",
    "Zed",
    "Acme bought Zed.",
)

TABLES = csv_lines("qa", questions="1,Post,Times,Reply ONLY yes | 2,Post,,why") | {
    "articles": (
        """fetch_id bigint, url string, outlet string, body string,
        extractions array<struct<entity: string, entity_type: string, relation: string, target: string, fact: string>>,
        published_at timestamp, author string, category string, title string""",
        [
            (1, "z", "Old", "draft"),
            (
                2,
                "a",
                "Times",
                None,
                [
                    ("ACME", "Team", None, None, "Unsaid."),
                    (" ", None, None, "Zed", None),
                ],
            ),
            (
                3,
                "z",
                "Post",
                "😀\n\n\nAcme bought Zed.",
                [_ACQUISITION_RELATION, _ACQUISITION_RELATION],
                day(1),
                " ",
            ),
        ],
    )
}

EXPECTED = {
    "article_metadata_graph": [
        ("article_00000", "PUBLISHED_BY", "Source[Post]", "z", day(1)),
        ("article_00001", "PUBLISHED_BY", "Source[Times]", "a", None),
    ],
    "article_chunks": [("z", 1, 2, 19, "😀\n\nAcme bought Zed.")],
    "article_entity_mentions": [
        ("z", "acme", "Acme", "Organization", 2),
        ("z", "zed", "Zed", "Other", 2),
        ("a", "acme", "ACME", "Other", 1),
    ],
    "article_fact_edges": [
        ("z", "acme", "ACQUIRED", "zed", "Acme bought Zed.", 4, 20),
        ("a", "acme", "CLAIM", None, "Unsaid.", None, None),
    ],
    "article_graph_quality": Part(
        "figure > 0 AND metric != 'span_pct'",
        [
            *[
                (metric, 2.0)
                for metric in ("articles", "entities", "relations", "label:ACQUIRED")
            ],
            *[("claims", 1.0), ("violations_per_1000", 500.0), ("coverage_pct", 100.0)],
        ],
    ),
    "article_outlet_bridges": [("Post", "Times", "acme", 1, 1, 1, "z", "a")],
    "article_incremental_refresh": Part(
        "url = 'a'", [("a", 1, 1, 2, hashlib.sha256(b"").hexdigest(), 2)]
    ),
    "question_evidence": [
        (1, 1, False, "acme", ["reply only"]),
        (2, 0, True, None, []),
    ],
}
