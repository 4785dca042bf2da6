from decimal import Decimal

from tests.worked import csv_lines, day

TABLES = csv_lines(
    "shop",
    customers="c2,ann,2,Rio,RJ | c1,ann,007,Natal,RN | c3,,3,Belem,PA",
    sellers="s1,Ri,RJ | s2,,SP | s3,Idle,SP",
    products="p1,toy | p2,",
    orders="o1,c2,sent,2017-01-01 00:00:00 | o2,c3,sent,2018-01-01 00:00:00 | o3,nobody,sent, | o4,c1,open,",
    order_items="o1,10,p1,s1,0.10 | o1,2,p2,s1,0.20 | o2,1,p1,s2,5.00 | o2,2,gone,s1, | o3,1,p1,s3,9.00",
    order_payments="o1,1,0.30",
    order_reviews="r1,o1,5, | r2,o2,2, | r3,o2,,",
)

EXPECTED = {
    "shop_tables_build": [
        (
            "o1",
            "sent",
            day(1, 1, 2017),
            "ann",
            "007",
            "Natal",
            "RN",
            ["o1-2", "o1-10"],
            ["o1-1"],
        ),
        ("o2", "sent", day(1, 1, 2018), None, None, None, None, ["o2-1", "o2-2"], []),
        ("o4", "open", None, "ann", "007", "Natal", "RN", [], []),
    ],
    "shop_sales_rankings": [
        ("location", "Ri, RJ", 1, 3),
        ("location", "unknown, SP", 2, 1),
        ("category", "toy", 1, 2),
    ],
    "shop_seller_scorecard": [
        ("s1", Decimal("0.30"), 3, 4.0, 1),
        ("s2", Decimal("0.00"), 1, 2.0, 2),
    ],
    "shop_city_products": [("Natal", "p1", 1, 1), ("Natal", "p2", 1, 2)],
}
