"""Small random tables that cover the edge cases of the business rules.

All data is synthetic, including the deliberately corrupted text.
Values are sampled from short lists to produce duplicate and colliding keys. One VIN, one
document number and one phone number are hot keys.
"""

import random
from datetime import date

from tests.support import at
from vinledger.schema import CODE_FIELDS, CONSENTS, DATE_FIELDS, FEED_HEADERS

VALID_VINS = [f"0XSSNV62D2T2{number * 7:05d}" for number in range(90)]
EDGE_CASE_VINS = [
    *(
        None,
        "",
        " ",
        "PENDIENTE",
        "#1",
        "ÑANDÚ",
        VALID_VINS[1].lower(),
        VALID_VINS[2] + ";",
    ),
    *(
        VALID_VINS[3][1:],
        VALID_VINS[4] + "9",
        VALID_VINS[5] + "\n",
        VALID_VINS[6] + '"',
    ),
]
NUMBERS = [
    *(
        None,
        "",
        "412",
        "0412",
        " 412 ",
        "+412",
        "412.0",
        "412.7",
        "4.12E+2",
        "41200e-2",
        "77",
    ),
    *("-0.9", "-5.5", ".5", "5.", "0e30", "999999999999999999.9", "9007199254740993"),
]
INVALID_NUMBERS = [
    " ",
    "S/N",
    "412,0",
    "4 12",
    "1e18",
    "412\n",
    "٤١٢",
    "NaN",
    "-",
    ".",
    "1e",
    "0x1F",
]
DATES = [
    *(None, "", "30/06/2024", "01/07/2024", "31/05/2024", "30/05/2024", "01/04/2024"),
    *(
        "31/03/2024",
        "02/01/2024",
        "01/01/2024",
        "29/02/2024",
        "29/02/2023",
        "31/04/2024",
    ),
    *(
        "1/6/2024",
        "2024-06-01",
        "01/06/24",
        "01/06/2024\n",
        "01/06/2024 ",
        "29/02/1500",
    ),
]
TIMES = [
    *(None, "", "10/03/2024 02:30:00"),
    *("10/03/2024 24:00:00", "10/03/2024", "31/02/2024 10:00:00"),
]
REMARKS = [
    None,
    "",
    " padded ",
    "a;b",
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "😀",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "ANA",
        "ana ",
        "POR DEFINIR",
        "Por definir  ",
        " POR DEFINIR",
        "PÉREZ",
    ),
    *(
        "Ana pérez",
        "MU£OZ, ¥O",
        'A;"B"\r\n',
        "X S.A",
        "X SA",
        "x ltda  ",
        "X SAS\n",
        "Bancolía",
    ),
    *(
        "%",
        "A_A",
        "MARÍA FERNANDA",
        "MARI\u0301A FERNANDA",
        "MARIA FERNADA",
        "MARIO FERNANDO",
    ),
]
PHONES = [
    None,
    "",
    "0",
    "no tiene",
    "1234567",
    "123-4567",
    "(391) 2345678",
    "573912345678",
]
EMAILS = [
    None,
    "",
    "  ",
    ";",
    ",",
    '"\n',
    "none",
    "A@X.TEST",
    " a@x.test;",
    "b@x.test,c@x.test",
]
MODELS = [
    None,
    "LOGAN",
    "logan 1.6",
    " KWID",
    "Kwid Zen",
    "OROCH 4x4",
    "NEW K",
    "sandero x",
    "A B",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common: list, rare: list, common_prob: float = 0.85) -> object:
        return self.choice(common if self.random() < common_prob else rare)

    def vin(self) -> str | None:
        return (
            VALID_VINS[0]
            if self.random() < 0.1
            else self.mostly(VALID_VINS, EDGE_CASE_VINS)
        )

    def moment(self):
        day_offset = self.choice(
            [-61, -45, -38, -31, -30, -15, -14, -1, 0, 1, 15, 16, 22, 23, 29]
        )
        return at(
            day_offset, microseconds=self.choice([0, 0, 1, 1_500_000, 86_399_999_999])
        )

    def day(self) -> date | None:
        month_days = [(4, 1), (5, 1), (5, 30), (5, 31), (6, 16), (6, 30), (7, 1)]
        return self.choice(
            [None, *(date(2024, month, day) for month, day in month_days)]
        )

    def document(self) -> dict:
        number = self.mostly(
            [str(number) for number in range(90)], ["0", "0", None, ""], 0.7
        )
        return {
            "doc_number": number,
            "doc_type": self.mostly(["CC"], ["NIT", None, "cc"]),
        }

    def fields(self) -> dict:
        return {
            "vin": self.vin(),
            "vehicle_type": self.mostly(
                ["VP"], ["VU", "VU", None, "", "vp", "VP "], 0.6
            ),
            "last_update": self.choice(TIMES),
            **{field: self.choice(DATES) for field in DATE_FIELDS},
            **{
                field: self.mostly(NUMBERS, INVALID_NUMBERS, 0.96)
                for field in CODE_FIELDS
            },
            **dict.fromkeys(CONSENTS, self.mostly(["Y"], ["N"])),
            self.choice(CONSENTS): self.choice(["Y", "Y", "Y", "N", None, "", "y"]),
            "survey_ok": self.mostly(["Y", "N"], [None, "", " "]),
            "remarks": self.choice(REMARKS),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 4)

    def line(self, columns: list[str]) -> str | None:
        fields = {FEED_HEADERS[field]: value for field, value in self.fields().items()}
        cells = []
        for column in columns:
            value = (
                fields.get(column, self.choice(["red", "a=b", "NA"])) or ""
            ).replace("\n", "")
            value = self.mostly([value], ["NA", "null", "N/A", "na"], 0.98)
            quoted = '"' + value.replace('"', '""') + '"'
            cells.append(
                quoted if set(value) & set(';"') else self.mostly([value], [quoted])
            )
        line = ";".join(cells)
        malformed = [
            None,
            "",
            "\r",
            line + ";",
            line + '"',
            line.partition(";")[2],
            f'"x"y;{line}',
        ]
        return self.mostly([line, line + "\r"], malformed, 0.7)

    def files(self) -> dict[str, list[str | None]]:
        columns = list(FEED_HEADERS.values())
        layouts = [
            columns,
            columns[:-1],
            columns[::-1],
            ["z", *columns, "COLOR", "color", "vin", ""],
            [*columns[:-1], "COLOR", "COLOR.2"],
            columns[1:],
            [*columns, columns[3]],
            [",".join(columns)],
        ]
        files = {
            f"file {number}.csv": [
                ";".join(layout),
                *(self.line(layout) for _ in range(20)),
            ]
            for number, layout in enumerate(layouts)
        }
        header, *lines = files["file 0.csv"]
        return files | {
            "again.csv": [f"\ufeff{header}\r", "", *lines],
            "reordered.csv": [header, *lines[::-1]],
            "zero bytes.csv": [None],
            "header only.csv": [header, "\r"],
            "lost header.csv": [None, *lines],
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    vehicles = [
        {
            "vin": rng.vin(),
            **rng.document(),
            "model_code": rng.mostly(
                [str(code) for code in range(len(MODELS))], [None, "99"]
            ),
            "sold_on": rng.day(),
            "handed_over_at": rng.mostly([rng.moment()], [None]),
            "sale_code": rng.mostly(
                ["60000", "010", ""], [None, "10", "86200727"], 0.75
            ),
            "service": rng.choice(["PAR", "par ", "PUB", "pub", " PAR", "PAR\n", None]),
            "reason": rng.choice(REMARKS),
            "showroom_id": rng.choice([1, 1, 2, 3, 4, None]),
            "policy_code": rng.choice(["0", "1", "2", "3", None]),
        }
        for _ in range(220)
    ]
    buyers = [
        {
            "buyer_id": buyer_id,
            **rng.document(),
            "first_name": rng.choice(NAMES),
            "surname": rng.choice(NAMES),
            "phone": rng.mostly(PHONES, ["1234567"], 0.5),
            "mobile": rng.mostly(PHONES, [f"39100000{rng.randrange(40):02d}"], 0.7),
            "email": rng.mostly(EMAILS, [f"Ñ{rng.randrange(9)}@x.test"], 0.9),
            "person_type": rng.choice([1, 1, 2, 0, None]),
            "consent": rng.choice([0, 1, 1, 2, None]),
            "city_code": rng.mostly(["0", "0", "1"], ["2", "3", "4", None], 0.75),
        }
        for buyer_id in range(-5, 175)
    ]
    deals = [
        {
            "vin": rng.vin(),
            "contact_id": rng.choice([None, *range(12)]),
            "end_buyer_id": rng.mostly(list(range(-5, 180)), [None]),
        }
        for _ in range(110)
    ]
    contacts = [
        {"contact_id": rng.choice([None, *range(10)]), "email": rng.choice(EMAILS)}
        for _ in range(16)
    ]
    code_lists = {
        "model": [(label, None) for label in MODELS],
        "policy": [("De PROXIMIDAD", None), ("Renting", None), (None, None)],
        "city": [("A", "0"), ("B", "1"), ("C", "9"), ("D", None)],
        "department": [("North", None), (None, None)],
    }
    feed = rng.repeated([rng.fields() for _ in range(260)])
    return {
        "feed_rows": [
            {"row_id": 1000 - 7 * index, "arrived_at": rng.moment(), **fields}
            for index, fields in enumerate(feed)
        ],
        "feed_lines": [
            {
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
                "arrived_at": rng.moment(),
            }
            for name, lines in rng.files().items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "feed_ledger": rng.repeated(
            [{**rng.fields(), "state": rng.choice([0, 0, 1])} for _ in range(150)]
        ),
        "deliveries": rng.repeated(
            [
                {"vin": rng.vin(), "delivered_on": rng.day(), "loaded_at": rng.moment()}
                for _ in range(120)
            ]
        ),
        "resend_list": [{"vin": rng.vin()} for _ in range(70)],
        "excluded_vins": [
            {"vin": rng.mostly(VALID_VINS[1:], EDGE_CASE_VINS)} for _ in range(8)
        ],
        "vehicles": rng.repeated(vehicles),
        "buyers": buyers,
        "company_deals": rng.repeated(deals),
        "company_contacts": rng.repeated(contacts),
        "showrooms": [
            {"showroom_id": 1, "dealer_code": "412", "showroom_name": "Main; Street"},
            {"showroom_id": 2, "dealer_code": "77", "showroom_name": None},
            {"showroom_id": 3, "dealer_code": None, "showroom_name": "Harbour"},
        ],
        "code_lists": [
            {"kind": kind, "code": str(code), "label": label, "parent_code": parent}
            for kind, entries in code_lists.items()
            for code, (label, parent) in enumerate(entries)
        ],
    }
