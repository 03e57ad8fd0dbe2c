"""A six-user case with hand-derived expected signals; every row is made up for the tests."""

from __future__ import annotations

USERS_CSV = """id_user,timestamp_reg,reg_country,email,traffic_type,is_fraud
1,2024-01-01T10:00:00Z,UA,anna.koval@example.com,ppc,0
2,2024-01-06T02:00:00.9Z,UA,x9@example.com,organic,1
3,2024-01-02T12:00:00Z,PL,idle@example.com,ppc,0
4,2024-01-03T12:00:00Z,,li@example.com,,1
5,2024-01-04T05:00:00Z,DE,,organic,0
6,2024-01-05T05:59:00Z,US,bob@example.com,cpa,
"""

TX_CSV = """id_user,timestamp_tr,amount,status,error_group,transaction_type,card_mask_hash,card_country,payment_country,card_holder
1,2024-01-01T10:05:00Z,10.0,success,,card_init,a,UA,UA,ANNA KOVAL
1,2024-01-01T11:00:00Z,20.0,fail,other,google-pay,a,,,
2,2024-01-06T02:01:00.1Z,5.0,fail,fraud,card_init,b,US,UA,John Smith
2,2024-01-06T02:02:00Z,5.0,fail,other,card_init,c,UA,GB,John Smith
2,2024-01-06T02:03:00Z,5.0,fail,other,card_init,d,UA,UA,Mary Major
2,2024-01-06T02:04:00Z,5.0,success,,card_init,d,UA,UA,Mary Major
4,2024-01-03T11:59:30Z,7.0,success,,card_init,e,FR,,Li Wu
4,2024-01-03T13:00:00Z,,success,,card_init,,FR,,Li Wu
5,2024-01-04T07:59:59+02:00,,success,,google-pay,,DE,DE,Max Muster
6,2024-01-05T06:00:00Z,3.0,,,card_init,f,US,US,Dot Com
99,2024-01-07T01:00:00Z,1.0,success,,card_init,g,US,US,No Body
"""

# id_user -> (is_fraud, instant, night, country, pay, total, cards, rate, failed, fraud_error, name, enc)
EXPECTED = {
    1: (0, 0, 0, 0, 0, 2, 1, 0.5, 1, 0, 1, 0.0),
    2: (1, 1, 1, 1, 1, 4, 3, 0.25, 3, 1, 0, 0.5),
    3: (0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0.0),
    4: (1, 1, 0, 1, 0, 1, 1, 2.0, -1, 0, 0, 0.4),
    5: (0, 0, 1, 0, 0, 0, 0, float("inf"), -1, 0, 0, 0.5),
    6: (None, 0, 0, 0, 0, 1, 1, 0.0, 1, 0, 1, 0.4),
}


def write_case(tmp: str) -> tuple[str, str]:
    """Write the case as CSV files and return (users path, transactions path)."""
    import os

    u = os.path.join(tmp, "users.csv")
    t = os.path.join(tmp, "transactions.csv")
    with open(u, "w") as f:
        f.write(USERS_CSV)
    with open(t, "w") as f:
        f.write(TX_CSV)
    return u, t
