"""Synthetic input tables for the tests. No row describes a real customer."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from churnledger.sources.schemas import BRANCH_FILE_SCHEMAS

PRICE_RULES = """
    Madrid,region,2.50
    Andalucía,region,0.00
    Galicia,region,-0.50
    Web,channel,-0.50
    Partner,channel,0.80
    Indoor Camera,addon,4.99
    Extra Sensors,addon,3.49
    Smoke Detector,addon,2.99
"""

# Seven customers covering the boundary values of the delay bands, the SLA and the date ranges.
SMALL_DATASET = {
    "customers": """
        1,2024-01-01,Madrid,25-34,Web,24
        2,2024-01-31,Andalucía,35-44,Phone,36
        3,2024-02-29,País Vasco,55+,Partner,24
        4,2024-03-01,Galicia,18-24,Referral,24
        5,2024-03-15,Valencia,45-54,In-store,36
        6,2024-05-31,Canarias,25-34,Web,24
        7,2024-06-15,Barcelona,35-44,Web,24
    """,
    "subscriptions": """
        1,1,2024-01-01,30.00,active,
        2,2,2024-01-31,40.00,cancelled,2024-03-01
        3,3,2024-02-29,25.50,cancelled,2024-04-10
        4,4,2024-03-01,19.90,active,
        5,5,2024-03-15,69.90,active,
        6,6,2024-05-31,35.00,active,
    """,
    "installations": """
        1,1,2024-01-02,2024-01-04,2,False,True
        2,2,2024-02-01,2024-02-04,3,False,True
        3,3,2024-03-01,2024-03-06,5,False,False
        4,4,2024-03-02,2024-03-08,6,False,True
        5,5,2024-03-16,2024-03-23,7,False,True
        6,6,2024-06-01,2024-06-09,8,True,True
    """,
    "support_tickets": """
        1,1,2024-03-01,Billing,True,10.0
        2,1,2024-03-02,App/Login,True,20.0
        3,3,2024-04-30,Sensor Issue,True,5.0
        4,4,2024-05-01,Connectivity,True,12.0
        5,4,2024-07-05,Billing,False,13.5
        6,5,2024-03-15,Installation Follow-up,True,96.0
    """,
    "upsells": """
        1,1,Indoor Camera,2024-02-01,4.99
        2,1,Smoke Detector,2024-03-01,2.99
        3,2,Extra Sensors,2024-05-01,3.49
    """,
    "payments": """
        1,1,2024-01-01,37.98,paid,2024-01-01T09:00
        2,1,2024-01-31,37.98,failed,2024-01-31T09:00
        3,2,2024-01-31,43.49,paid,2024-02-02T09:00
        4,2,2024-03-01,43.49,paid,2024-03-01T09:00
        5,3,2024-02-29,25.50,failed,2024-02-29T09:00
        6,4,2024-03-01,19.90,paid,2024-03-01T09:00
        7,99,2024-03-05,25.50,paid,2024-03-05T09:00
    """,
    "price_rules": PRICE_RULES,
}

# Synthetic CSV field values, deliberately corrupted.
MALFORMED_FIELDS = [
    *[
        '"',
        'a"b',
        '"a"b',
        '""',
        '"a,""b"""',
        " 7",
        "7 ",
        "+7",
        "-0",
        "007",
        "1e3",
        "٣",
        "1.",
        ".5",
    ],
    *[
        '"12,50"',
        "1.234",
        "12345678901",
        "00000000001",
        "2147483648",
        "9223372036854775808",
    ],
    *[
        "-9223372036854775808",
        "2024-02-30",
        "2024-2-03",
        "0000-01-01",
        "2024-02-29",
        "TRUE",
        "yes",
    ],
    *["NaN", "9" * 400, "\\", '"' + 'x""' * 20_000 + '"'],
]


class _EdgeCaseSampler(random.Random):
    """Random sampler biased towards nulls, ties, boundary values and one heavily skewed account."""

    customers = [5_000_000_000 + 3 * n for n in range(150)] + [-5, 0]
    regions = [
        "Madrid",
        "Madrid",
        "Andalucía",
        "Galicia",
        "madrid ",
        "",
        "Web",
        'a,"b"\n\\',
    ]
    edges = [date(2024, 1, 1), date(2024, 1, 31), date(2024, 3, 31), date(2025, 11, 1)]
    edges += [
        date(2025, 6, 30),
        date(2025, 10, 1),
        date(2025, 12, 1),
        date(2025, 12, 31),
    ]

    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def money(self, *amounts):
        return self.pick(*map(Decimal, amounts))

    def day(self):
        if self.random() < 0.7:
            offset_days = self.choice([-30, -1, 0, 0, 1, 7, 30, 60, 61])
            return self.choice(self.edges) + timedelta(offset_days)
        return date(2023, 10, 1) + timedelta(self.randrange(900))

    def moment(self):
        return datetime.combine(
            self.day(), self.choice([time.min, time(2, 30), time(6), time.max])
        )

    def account(self):
        return self.choice([self.customers[0], self.choice(self.customers + [77, 78])])

    def profile(self, customer_id):
        return (
            customer_id,
            self.maybe(self.day()),
            self.pick(*self.regions),
            self.pick("18-24", "55+"),
            self.pick("Web", "Partner", "Partner", "it's ${x}"),
            self.pick(0, 1, 2, 24, 36),
        )

    def terms(self):
        return (
            self.maybe(self.day()),
            self.money("30.00", "30.00", "19.90", "69.90", "0.00", "-4.00"),
            self.pick("active", "active", "cancelled", "Cancelled"),
            self.pick(None, None, self.day()),
        )

    def addon(self):
        return self.pick(
            "Indoor Camera", "Extra Sensors", "Smoke Detector", "indoor camera", "Web"
        )

    def delivered(self, rows):
        """Add duplicates and shuffle, with one row making up about a third of the result."""
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed=0):
    """Generate all thirteen tables. The only guarantees are valid IDs, exact duplicates for
    repeated rows, and at most one subscription and installation per customer."""
    rng = _EdgeCaseSampler(seed)
    ids = rng.customers
    maybe = rng.maybe
    pick = rng.pick
    day = rng.day

    def make_installation(row_id, customer_id):
        delay = pick(-3, 0, 2, 3, 5, 6, 7, 8, 20, 45)
        flags = pick(True, False), pick(True, False)
        return row_id, customer_id, maybe(day()), maybe(day()), delay, *flags

    def make_ticket(row_id):
        issue = pick("Billing", "Billing", "billing", "Connectivity", "line\r\nbreak")
        hours = pick(-1.0, 0.0, 2.5, 1e12, round(rng.random() * 50, 1))
        return (
            row_id,
            maybe(rng.account()),
            maybe(day()),
            issue,
            pick(True, True, False),
            hours,
        )

    def make_upsell(row_id):
        fee = rng.money("4.99", "2.99", "0.00", "-2.99")
        return row_id, maybe(rng.account()), rng.addon(), maybe(day()), fee

    def make_payment(row_id):
        amount = rng.money("30.00", "30.00", "34.99", "0.00", "-30.00")
        status = pick("paid", "paid", "paid", "failed", "failed", "PAID", "paid ")
        return row_id, maybe(rng.account()), maybe(day()), amount, status, rng.moment()

    def make_signup(customer_id):
        delay = rng.money("-1.0", "0.5", "6.5", "7.5", "7.6", "44.0")
        return (
            *rng.profile(customer_id),
            rng.money("9.00", "30.00", "80.00"),
            pick(1, 5),
            delay,
        )

    def make_cancellation_request(row_id):
        fraction = rng.money("0", "1", "0.29", "0.5", "-0.1", "1.0001")
        return row_id, maybe(rng.account()), fraction, pick(None, "moving house")

    def make_subscription_change(row_id):
        account_id = rng.account()
        owner_id = rng.choice([account_id] * 9 + [rng.account()])
        return (
            row_id,
            account_id,
            owner_id,
            rng.moment(),
            rng.random() < 0.15,
            *rng.terms(),
        )

    def make_offer(row_id):
        flags = pick(True, False), pick(True, False)
        return row_id, maybe(rng.account()), maybe(day()), rng.addon(), *flags

    skewed_payment = (
        1,
        ids[0],
        date(2025, 10, 1),
        Decimal("30.00"),
        "paid",
        datetime(2025, 10, 2),
    )
    payments = [skewed_payment, *map(make_payment, rng.sample(range(2, 2**40), 1500))]
    signup_ids = ids[:5] + ids[90:] + [customer_id + 1 for customer_id in ids[:20]]
    tables = {
        "customers": [rng.profile(customer_id) for customer_id in ids[:120] + ids[-2:]],
        "subscriptions": [
            (customer_id + rng.choice([0, 0, 1]), customer_id, *rng.terms())
            for customer_id in ids[:110] + ids[-4:]
        ],
        "installations": [
            make_installation(n, c) for n, c in enumerate(ids[:100] + ids[105:125])
        ],
        "support_tickets": rng.delivered([make_ticket(n) for n in range(900)]),
        "upsells": rng.delivered([make_upsell(n) for n in range(160)]),
        "payments": rng.delivered(payments),
        "signups": rng.delivered(
            [make_signup(customer_id) for customer_id in signup_ids]
        ),
        "addon_orders": rng.delivered(
            [(n, maybe(rng.account()), rng.addon(), maybe(day())) for n in range(600)]
        ),
        "cancellation_requests": rng.delivered(
            [make_cancellation_request(n) for n in range(400)]
        ),
        "subscription_changes": rng.delivered(
            [make_subscription_change(n) for n in range(500)]
        ),
        "price_rules": PRICE_RULES,
    }
    tables["csv_lines"] = _generate_branch_lines(rng, tables)
    return tables | {"addon_offers": rng.delivered([make_offer(n) for n in range(500)])}


def _generate_branch_lines(rng, tables):
    def format_field(value):
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        if rng.random() < 0.06:
            return rng.choice(MALFORMED_FIELDS)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = []
    for table, schema in BRANCH_FILE_SCHEMAS.items():
        header = ",".join(schema.names)
        for branch, first_line in enumerate(
            ["\ufeff" + header, header, header.upper(), None]
        ):
            texts = [first_line, "", header, ","]
            for row in rng.choices(tables[table], k=10 if branch else 120):
                values = [row[0] + rng.choice([0, 0, 1]), *row[1 : len(schema)]]
                texts.append(",".join(map(format_field, values)))
            records = [
                (f"{branch}/{table}.csv", n, text) for n, text in enumerate(texts, 1)
            ]
            lines += [(table, *line) for line in records if line[2] is not None] * (
                1 + branch % 2
            )
    lines += [
        ("leads", "0/payments.csv", 2, "1,1,,,"),
        ("upsells", "0/payments.csv", 3, "1,1,,,"),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
