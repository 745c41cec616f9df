"""Generate random edge-case tables that are far dirtier than a real feed. All text is synthetic.

Values are drawn from small pools to produce key collisions, ties and frequent nulls in every field.
IDs are sparse, sometimes negative and uncorrelated with time.
"""

import json
import random
from datetime import date, datetime, timedelta

from feedsync.schemas import (
    CONTACT_FIELDS,
    MAPPED_FIELDS,
    MAPPED_JSON_NAMES,
    OPPORTUNITY_FIELDS,
    TOP_LEVEL_FIELDS,
    to_json_name,
)
from tests.rows import make_description

TEXTS = [None, "", " ", "nan", "None", "Nan", "NaN", "a", "A", " a"]
TEXTS += ["é", "x\ny", '"\\', "😀", "\t"]
NAMES = [
    None,
    "",
    " ",
    "ann lee",
    "ANN MARIE O'NEIL",
    "bob smith-jones ",
    " 3rd mcdonald",
    "Doe, Dee Jr.",
    "élan\tØSTER",
    "зоя ПЕТРОВА",
    "ルヴォa b",
    "one\ntwo three",
]
DATES = [
    None,
    "",
    "TBD",
    "2020-09-02",
    "2020-09-30",
    "2020-10-20",
    "2020-12-07",
    "2020-12-08",
    "2020-12-21",
    "2020-12-22",
    "2021-02-30",
    "2020-02-29",
    "9999-12-31",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "2020-9-2",
    "2020-09-02\n",
    " 2020-09-02",
    "2020-09-02T10:00\n:00",
    "2020-09-02 ",
    "09/02/2020",
    "09/02/2020 10:00",
    "13/01/2020",
    "２０２０-09-02",
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "@",
    "a@",
    "@x.example",
    "see notice",
    "nan",
    " ab@x.example",
    "ab@x.example ",
    "ab@x.example\n",
    "ab AT x.example",
    "<ab@x.example>.",
    "ab@x.example; AB@x.example, b@y.example",
    "a@x.example_b@y.example",
    "😀@x.example",
    "～@x.example",
]
VALUE_POOLS = {
    "title": [*TEXTS, "Roof repair", " roof REPAIR ", "Desks"],
    "department": [None, "", "D1", "D1", "D1", "D2", "d1"],
    "sub_tier": [None, "S1", "S2", "nan"],
    "office": [None, "O1", "O2"],
    "posted_date": DATES,
    "archive_date": DATES,
    "naics_code": [None, "", "5413", "541330", "541330\n", "541511", "012345", "٥٤١٣٣٠"]
    + [f"23816{digit}" for digit in range(6)],
    "active": ["Yes"] * 12 + ["No", "No", "yes", "Yes ", None],
    "business_phone": [
        None,
        "555-0100",
        "(100) 555-0100",
        "1005550100",
        "100.555.0101",
        "nan",
    ],
    "last_name": [
        None,
        "",
        "Lee",
        "LEE",
        "Lee ",
        "Nan",
        *[f"Name{i}" for i in range(20)],
    ],
    "primary_first_name": [None, "Nan", "None", "nan", "Ann"],
    "primary_last_name": [None, "Nan", "None", "nan", "Lee"],
}
ARCHIVE_DAYS = [
    date(2020, 8, 31) + timedelta(days=n) for n in (0, 1, 2, 9, 30, 31, 37, 92, 98, 99)
]
PAGE_DAYS = [
    date(2020, 12, 8),
    date(2020, 12, 20),
    date(2020, 12, 21),
    date(2020, 12, 22),
]
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "[]",
    '{"error": "x"}',
    '{"opportunitiesData": null}',
    '{"opportunitiesData": "[]"}',
    '{"opportunitiesData": {}}',
    '{"OpportunitiesData": []}',
    '{"opportunitiesData": [{"title": "cut"}, {"ti',
    '{"opportunitiesData": [{"title": "more"}]} trailing',
    '[{"opportunitiesData": [{}]}]',
]


class _TestDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-(10**12), 10**15), count)

    def email(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_EMAILS)
        local_part = "".join(self.choices("abé", k=self.randint(1, 5)))
        address = f"{local_part}@{self.choice('xy')}.example"
        return address.upper() if self.random() < 0.2 else address

    def number(self) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, None, None, "", "N/A", "nan", "s-1", "S 1", "ß1"])
        return f"S-{int(self.paretovariate(0.3)) % 400}"

    def value(self, column: str) -> str | None:
        if "email" in column:
            return self.email()
        if column == "solicitation_number":
            return self.number()
        if column == "ui_link":
            return self.choice(
                [None, "", *[f"https://example.org/{i}" for i in range(20)]]
            )
        return self.choice(VALUE_POOLS.get(column, TEXTS))

    def values(self, columns: list[str]) -> dict:
        return {column: self.value(column) for column in columns}

    def moment(self, posted_day: date) -> datetime:
        offset_hours = self.choice([-1, 0, 24, 24, 30, 47, 48, 96, 102, 500])
        day_start = datetime.fromordinal(posted_day.toordinal())
        return day_start + timedelta(
            hours=offset_hours, microseconds=self.choice([0, 0, 1, 999_999])
        )

    def entries(self) -> list | None:
        roles = (
            ["primary"] * 5
            + ["secondary"] * 3
            + ["Primary", "primary ", "technical", None]
        )
        contacts = [
            (
                {
                    "type": self.choice(roles),
                    "email": self.email(),
                    "phone": self.choice(TEXTS),
                    "title": self.choice(TEXTS),
                    "full_name": self.choice(NAMES),
                }
                if self.random() < 0.95
                else None
            )
            for _ in range(self.choice([0, 1, 1, 1, 2, 2, 4]))
        ]
        return contacts if self.random() < 0.95 else None

    def content(self) -> dict:
        address = self.values(["zipcode", "city", "state"])
        return {
            **self.values(TOP_LEVEL_FIELDS),
            "office_address": self.choice([None, {}, address, address]),
            "point_of_contact": self.entries(),
        }

    def fetch(self, days: list[date]) -> dict:
        posted_day = self.choice(days)
        ptype = self.choice("rrppookkaasgR")
        return {
            "posted_day": posted_day,
            "ptype": ptype,
            "fetched_at": self.moment(posted_day),
        }

    def notices(self) -> list[dict]:
        rows = [{**self.fetch(ARCHIVE_DAYS), **self.content()} for _ in range(900)]
        rows += [
            {**row, "active": self.value("active")} for row in self.sample(rows, 100)
        ]
        skewed_slice = {"posted_day": ARCHIVE_DAYS[6], "ptype": "k", "active": "Yes"}
        for _ in range(1100):
            solicitation = {"solicitation_number": f"S-{self.randrange(900)}"}
            rows.append(
                {
                    **self.fetch(ARCHIVE_DAYS),
                    **self.content(),
                    **skewed_slice,
                    **solicitation,
                }
            )
        return [{**row, "landing_id": i} for row, i in zip(rows, self.ids(len(rows)))]

    def raw_notice(self) -> dict | None:
        notice = {
            to_json_name(column): value for column, value in self.content().items()
        }
        for contact in filter(None, notice["pointOfContact"] or []):
            contact["fullName"] = contact.pop("full_name")
        edge_case_fields = {
            "naicsCode": 541330,
            "active": True,
            "subtier": "wrong case",
            "award": {"amount": -7, "awardee": {"place": {"city": None}, "none": {}}},
            "attachments": [1, [2], {"x": 3}],
            "": {"": False},
        }
        notice.update(
            self.sample(sorted(edge_case_fields.items()), self.choice([0, 0, 1, 2]))
        )
        notice = {key: value for key, value in notice.items() if self.random() < 0.95}
        return notice if self.random() < 0.97 else None

    def pages(self) -> list[dict]:
        rows = [{**self.fetch(PAGE_DAYS), "body": body} for body in BAD_BODIES]
        rows.append({**self.fetch([date(2020, 12, 15)]), "body": None})
        for _ in range(120):
            body = json.dumps(
                {
                    "opportunitiesData": [
                        self.raw_notice() for _ in range(self.randrange(9))
                    ]
                },
                indent=self.choice([None, 1]),
                ensure_ascii=self.random() < 0.5,
            )
            rows.append({**self.fetch(PAGE_DAYS), "body": body})
        rows += self.sample(rows, 20)
        return [
            {**row, "page_id": i, "http_status": self.choice([200, 500, None])}
            for row, i in zip(rows, self.ids(len(rows)))
        ]

    def award_pages(self) -> list[dict]:
        def make_award_notice() -> dict:
            amounts = [None, 5, 0.25, -2.5, True]
            amounts += ["12", "012.50", "12.", "1,200", "-3", "1e3", "7\n"]
            awardee = {
                "name": self.choice(
                    [None, 7, "", "Acme", "Acme", "acme", "Acme ", "Bolt", {}]
                ),
                "place": self.choice(
                    [None, "Town", {"city": "Town"}, {"city": 1}, {"City": "x"}]
                ),
            }
            award = {"amount": self.choice(amounts), "awardee": awardee}
            award_variants = [*[award] * 9, {}, None, [], 1]
            return {**(self.raw_notice() or {}), "award": self.choice(award_variants)}

        bodies = [
            {"opportunitiesData": [make_award_notice() for _ in range(6)]}
            for _ in range(25)
        ]
        return [
            {
                **self.fetch(PAGE_DAYS),
                "ptype": "a",
                "page_id": i,
                "body": json.dumps(body),
            }
            for body, i in zip(bodies, self.ids(len(bodies)))
        ]

    def feedback(self) -> list[dict]:
        reasons = [
            "opt_out",
            "opt_in",
            "opt_in",
            "hard_bounce",
            "soft_bounce",
            "Opt_out",
            None,
        ]
        rows = [
            {
                "feedback_id": i,
                "event_day": self.choice(PAGE_DAYS),
                "email_address": self.email(),
                "reason": self.choice(reasons),
            }
            for i in self.ids(300)
        ]
        return rows + self.sample(rows, 30)

    def uploads(self, columns: list[str]) -> list[dict]:
        rows = []
        for upload_id in self.ids(500):
            posted_day = self.choice(PAGE_DAYS + ARCHIVE_DAYS[:2])
            fields = self.values(columns)
            if rows and self.random() < 0.3:
                fields = self.choice(rows)
            metadata = {"upload_id": upload_id, "posted_day": posted_day}
            rows.append({**fields, **metadata, "queued_at": self.moment(posted_day)})
        return rows + self.sample(rows, 50)

    def stored_day(self) -> date | None:
        return self.choice([None, *PAGE_DAYS, *ARCHIVE_DAYS[-4:]])

    def descriptions(self) -> list[dict]:
        def make_fields() -> list:
            names = [*MAPPED_JSON_NAMES, None, "Title", "title ", 7]
            fields = [
                {"id": self.choice([None, 5, "06", "7"]), "name": self.choice(names)}
                for _ in range(40)
            ]
            return [*fields, None, {}]

        bodies = [json.dumps({"fields": make_fields()}) for _ in range(4)]
        bodies += [
            "",
            "{}",
            '{"fields": []}',
            '{"fields": [{"id": "1"',
            bodies[0] + "x",
        ]
        edge_case_rows = [
            {"object_id": str(i), "body": body} for i, body in enumerate(bodies)
        ]
        return [
            make_description(),
            make_description("59", without=["uiLink"]),
            *edge_case_rows,
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    notices = generator.notices()
    contact_ids = generator.ids(300)
    opportunities = [
        {"posted_day": generator.stored_day(), **generator.values(MAPPED_FIELDS)}
        for _ in range(250)
    ] + [
        {
            **row,
            **{
                f"office_{field}": value
                for field, value in (row["office_address"] or {}).items()
            },
        }
        for row in generator.sample(notices, 100)
    ]
    tables = {
        "notices": notices,
        "feed_pages": generator.pages(),
        "contact_uploads": generator.uploads(CONTACT_FIELDS),
        "opportunity_uploads": generator.uploads(OPPORTUNITY_FIELDS),
        "crm_contacts": [
            {
                "contact_id": i,
                "posted_day": generator.stored_day(),
                **generator.values(CONTACT_FIELDS),
            }
            for i in contact_ids[:250]
        ],
        "crm_opportunities": [
            {
                **row,
                "record_id": i,
                "contact_id": generator.choice([None] * 60 + contact_ids),
            }
            for row, i in zip(opportunities, generator.ids(len(opportunities)))
        ],
        "object_descriptions": generator.descriptions(),
        "mail_feedback": generator.feedback(),
    }
    tables["feed_pages"] += generator.award_pages()
    return tables
