from tests.worked import Part, csv_lines

# Customers b and c share a phone number. The 16 idle customers bring the total to 20 numbers, so one is in the top 5%.
_IDLE_ROWS = " | ".join(f"idle{i},9{i},0" for i in range(16))

TABLES = csv_lines(
    "telecom",
    customers=f"a,1,1 | a,1,0 | b,2,1 | c,2,1 | d,3,0 | e,4, | {_IDLE_ROWS}",
    customer_calls="1,2,, | 1,2,, | 2,1,, | 3,2,, | 1,4,, | 1,777,, | 2,2,, | 1,3,n/a,",
    customer_support="t1,a,bill,true | t2,a,net,false | t3,b,net,TRUE | t4,d,net,true | t5,nobody,net,true",
    family_plans='p1,x,"a,b,a,nobody" | p2,x,"b,c,d" | p3,x,"d,e" | p4,x,',
)

EXPECTED = {
    "csv_folder_load": Part(
        "loaded < data_lines",
        [
            ("telecom", "customers", 22, 0, 1, 21, 1),
            ("telecom", "customer_calls", 8, 1, 0, 7, 14),
        ],
    ),
    "telecom_churn_contacts": [("a", 4, 2, 6), ("d", 2, 0, 2)],
    "telecom_top_caller_tickets": [
        ("t1", "a", "1", 3, "bill"),
        ("t2", "a", "1", 3, "net"),
    ],
    "telecom_escalated_pairs": [("a", "b", 1, 3), ("a", "d", 1, 0), ("b", "d", 1, 1)],
    "telecom_family_plan_calls": [
        ("p1", 2, 3, 0, False),
        ("p2", 3, 4, 0, False),
        ("p3", 2, 0, 2, True),
        ("p4", 0, 0, 0, True),
    ],
}
