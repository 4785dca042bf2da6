import json
from datetime import date
from decimal import Decimal

from tests.worked import Part, day

JUNE, JULY = day(1, 6, 2022), day(1, 7, 2022)


def _record(label: str, key: int, created_at=JUNE, **fields) -> str:
    return json.dumps(
        {
            "label": label,
            f"{label.lower()}Id": key,
            "createTime": created_at.isoformat(),
            **fields,
        }
    )


# Account 1 receives two deposits from one loan. Funds are then transferred to the person's account 2,
# and from there to account 3 in sub-cent amounts.
_PAYLOADS = [
    _record("Person", 1, personName="old name"),
    _record("Person", 1, personName="ann", birthday="1998-01-02", isBlocked="true"),
    _record("Company", 1, companyName="firm"),
    _record("Loan", 1, balance=7.5),
    *[
        _record("Account", key, accountType="plain", isBlocked=key == 3)
        for key in (1, 2, 3)
    ],
    _record("PersonOwnAccount", 1, personId=1, accountId=2),
    _record("CompanyOwnAccount", 1, companyId=1, accountId=1),
    _record("PersonInvestCompany", 1, investorId=1, companyId=1, ratio=0.5),
    *[
        _record("LoanDepositAccount", key, loanId=1, accountId=1, amount=1_000_000.004)
        for key in (1, 2, 2)
    ],
    _record("AccountTransferAccount", 1, fromId=1, toId=2, amount=1_000_000),
    _record("AccountTransferAccount", 2, fromId=2, toId=3, amount=0.004),
    _record("AccountTransferAccount", 3, JULY, fromId=2, toId=3, amount=0.004),
    _record("AccountTransferAccount", 4, JULY, fromId=3, toId=1),
    _record("AccountTransferAccount", 5, day(1, 1, 2024), fromId=2, toId=1, amount=9),
    _record("AccountRepayLoan", 1, accountId=2, loanId=1),
]

TABLES = {
    "finance_feed": (
        "feed_offset bigint, phase string, payload string",
        [(offset, "snapshot", payload) for offset, payload in enumerate(_PAYLOADS)],
    )
}

_OWNERSHIP_PATH = "Company[1]>CompanyOwnAccount[1]>Account[1]"

EXPECTED = {
    "finance_live_catalog": Part(
        "field IN ('personName', 'mediumType') OR table_name = 'accounttransferaccount' AND field = 'amount'",
        [
            ("person", "personName", 2, 2, 2),
            ("medium", "mediumType", 0, 0, 0),
            ("accounttransferaccount", "amount", 5, 4, 3),
        ],
    ),
    "finance_live_transfer_totals": [
        (1, 1, 1e6, 1e6, 1, 0.0, -1.0),
        (2, 2, 0.008, 0.004, 1, 1e6, 1e6),
        (3, 1, 0.0, -1.0, 2, 0.008, 0.004),
    ],
    "finance_account_type_flows": [
        (
            "plain",
            3,
            4,
            Decimal("1000000.00"),
            Decimal("333333.33"),
            Decimal("1000000.00"),
        )
    ],
    "finance_transfer_loan_paths": [
        (1, deposit_id, "1", 1, 2, 1, 1, 1) for deposit_id in (1, 2)
    ],
    "finance_loan_funds_gathered": [(1, 1, 1, 2, Decimal("2000000.01"))],
    "finance_fund_traces": [(1, "2>3", 1, 3, JUNE), (1, "2>3>1", 2, 1, JULY)],
    "finance_transfer_triangles": [(1, 2, 3, 5, 2, 0)],
    "finance_loan_round_trips": [
        (deposit_id, 1, 1, 1, 1, 2, None) for deposit_id in (1, 2)
    ],
    "finance_owner_paths": [
        (
            f"{_OWNERSHIP_PATH}>AccountTransferAccount[1]>Account[2]",
            "company_transfer",
            1,
            1e6,
            JUNE,
        ),
        (
            "Person[1]>PersonOwnAccount[1]>Account[2]>AccountRepayLoan[1]>Loan[1]",
            "young_repayment",
            1,
            None,
            JUNE,
        ),
    ],
    "finance_investment_pathways": [(1, 1, "ann", 2, 2_000_000.008, 1_000_000.004, 2)],
    "finance_pathway_listing": [
        (
            f"Person[1]>PersonInvestCompany[1]>{_OWNERSHIP_PATH}",
            f"Loan[1]>LoanDepositAccount[{deposit_id}]>Account[1]",
            (1, JUNE, "ann", True, None, date(1998, 1, 2), None, None),
            (1, JUNE, None, 7.5, None, None),
            0.5,
            1_000_000.004,
        )
        for deposit_id in (1, 2)
    ],
    "finance_top_borrowers": [(1, 1, "firm", 2, Decimal("15.00"))],
    "finance_blocked_accounts": [(3, "plain", 1, 2)],
}
