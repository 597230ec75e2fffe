"""A small synthetic dataset with many edge-case values and duplicate keys."""

import random
from datetime import date, timedelta

from tests.helpers import make_timestamp, make_delivery_rows, write_tables

NAN = float("nan")
VINS = [
    *(
        None,
        "",
        " \u3000",
        "unknown",
        "\tUnKnown\x85",
        "n/a",
        "0" * 17,
        "short",
        "ab\u200b",
    ),
    *("TBD", " tbd", "tbd\xa0", "tbd", "Tbd", "\x1ftbd"),
    *(
        "1VAAAA0A0AA000001",
        "1vaaaa0a0aa000002 ",
        "1VAAAA0A0AA000012",
        "1VAAAA0A0AA000112",
    ),
    *("1VÄAAA0A0AA000001", "1V\U0001f697AAA0A0AA000001", "1VIAAA0A0AA999999"),
    *(f"2VBBBB0B0BB{number:03}{number:03}" for number in range(14)),
]
OPTIONS = [
    None,
    "",
    "A",
    "A",
    "A",
    "A",
    "a",
    " A",
    "B",
    "0085",
    "047D",
    "203E1",
    "ｚ",
    "\U0001d538",
]
MODELS = [None, "", "K412", "K412", "k412", "K412 ", "N268", "MY202", "Coachbuilt"]
MODEL_TEXTS = [
    *(None, "", "K412", "K412 Estate", "K4125 Tour", "New K412 replaces N268", "k412"),
    *("MY2024 K412", "Brevane (N268), Plus", "Coachbuilt", "Ｋ４１２"),
]
DESCRIPTIONS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NULL",
        "#1 seller",
        "Tow bar",
        "Tow bar",
        " padded ",
        '19" wheels',
    ),
    *(
        '"quoted"',
        "a,b",
        "back\\",
        '\\"x\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "取付" * 3000,
    ),
]
PRICES = [
    None,
    NAN,
    0.0,
    -100.0,
    -250.5,
    100.0,
    100.0,
    100.0,
    250.5,
    0.1 + 0.2,
    1e7,
    99.99,
    20.0,
]
COSTS = [None, NAN, 0.0, -5.0, 45.0, 45.0, 50.625, 100.0, 300.0, 12.34]
DEALERS = [None, 1, 1, 1, 2, 2**63 - 1, -7]
TIMES = [
    *(
        None,
        make_timestamp(),
        make_timestamp(),
        make_timestamp(microseconds=-1),
        make_timestamp(1),
        make_timestamp(2, microseconds=1),
        make_timestamp(-200),
        make_timestamp(-365),
    ),
    *(
        make_timestamp(31),
        make_timestamp(91, seconds=-1),
        make_timestamp(96, hours=13, minutes=30),
        make_timestamp(280),
        make_timestamp(340),
    ),
]

SALES_HEADER = "VIN,Options_Code,Option_Desc,Model_Text,Sales_Price,Dealer_Id,Sold_At"
VALID_LINES = [
    "v1,A,plain,K412,100,1,2024-01-01 10:00:00",
    " V1 ,A,plain,K412,1e2, 1 , 2024-01-01 10:00:00 ",
    'v2,0085,"a, ""b"" \\",K412 Estate," +250.50 ",+2,2024-02-30 10:00:00',
    '"  ",047D,"NA",<NA>,.5,1.0,2024-1-1 10:00:00',
    "v3,NULL,#N/A N/A,None,5.,99999999999999999999,2024-04-07 02:30:00",
    'v4," A", NA ,k412,-20,,',
    "unknown,A,x,K412,100",
    "v5,B",
    "",
    ",,,,,,",
    " ",
]
MALFORMED_LINES = [
    'v6,A,"cut off, in the',
    'v6,A,19" wheels,K412,100',
    'v6,A,"closed"early,K412,100',
    "v6,A,x,K412,100,1,2024-01-01 10:00:00,",
    'v6,A,x,K412,"1,250.00"',
    "v6,A,x,K412,047D",
    "v6,A,x,K412,Infinity",
    "v6,A,x,K412, ",
]
EXTRA_COLUMN_NAMES = 'Colour,colour,Profit,,Colour,"a.b, `ß`",delivery_id'
EXTRA_LINES = [
    f"{VALID_LINES[0]},{extra_fields}"
    for extra_fields in ("red", "blue", 'NA, x ,1,2,3,"a|b=""",4')
]
COSTS_FILE = (
    "Options_Code,Model,Material_Cost",
    "A,K412,30",
    "A,K412,10",
    ",,2",
    "0085,K412,NA",
)


def write_edge_case_tables(folder, seed=1):
    choice = random.Random(seed).choice
    values_by_column = {
        "vin": VINS,
        "options_code": OPTIONS,
        "option_desc": DESCRIPTIONS,
        "model_text": MODEL_TEXTS,
        "sales_price": PRICES,
        "dealer_id": DEALERS,
        "sold_at": TIMES,
    }
    base_rows = [
        {column: choice(values) for column, values in values_by_column.items()}
        for _ in range(1200)
    ]
    duplicates = [choice(base_rows) for _ in range(300)] + [base_rows[0]] * 100
    received_dates = [date(2024, 9, 1) + timedelta(days) for days in range(0, 180, 7)]
    sales = [
        {**row, "received_on": choice(received_dates)} for row in base_rows + duplicates
    ]

    def make_random_cost():
        key = {"options_code": choice(OPTIONS[:-2]), "model": choice(MODELS)}
        return {**key, "material_cost": choice(COSTS)}

    costs = [
        {
            "row_no": -3 * number,
            "option_desc": choice(DESCRIPTIONS),
            **make_random_cost(),
        }
        for number in range(70)
    ]
    costs.append(
        {
            "row_no": 5,
            "options_code": "never sold",
            "model": "K412",
            "material_cost": 1.0,
        }
    )
    changes = [
        {
            "change_id": change_id,
            "withdrawn": choice([None, False, False, False, True]),
            "effective_at": choice(TIMES),
            **make_random_cost(),
        }
        for change_id in range(120)
    ]
    vehicle_columns = ("nameplate_code", "brand", "platform", "nameplate_display")
    vehicle_lines = [
        dict(zip(vehicle_columns, row))
        for row in [
            ("K412", "Vorrane", None, "First"),
            ("K412", "Vorrane", "P1", None),
            ("K412", None, "P0", "Third"),
            ("N268", None, None, None),
            ("MY202", "Vorrane", None, "Year"),
            (None, "Ostrevan", "R2", "No code"),
        ]
    ]
    file_rows, line_rows = make_delivery_rows(
        (1, "sales", SALES_HEADER, *VALID_LINES, *VALID_LINES),
        (1, "options", *COSTS_FILE),
        (1, "mapping", None, "line,of,a,missing,file"),
        (2, "sales", SALES_HEADER, *VALID_LINES, *MALFORMED_LINES),
        (2, "options", *COSTS_FILE, "A,K412,tbc"),
        (
            3,
            "sales",
            '\ufeff"Sales_Price",VIN,vin,Model_Text,Options_Code,VIN',
            "9,v1,x,K412,A,y",
        ),
        (3, "options", "Material_Cost,Model,Options_Code", "4,K412,A"),
        (3, "mapping", '"broken', "a", 'b"'),
        (
            4,
            "sales",
            "vin,Options_Code,a.b,`c`,,_file_id,file_id,Größe m",
            "v,A,1,2,3,4,5,6",
            "v",
        ),
        (4, "options", *COSTS_FILE),
        (5, "sales", SALES_HEADER),
        (5, "options", *COSTS_FILE),
        (6, "sales", SALES_HEADER, "v1,A,x,K412,0", "v1,A,x,K412,-5"),
        (6, "options", COSTS_FILE[0]),
        (7, "sales", SALES_HEADER, *VALID_LINES),
        (
            8,
            "mapping",
            "code,since,size",
            "K412,2024-01-01 00:00:00,9223372036854775808",
            "1,,2",
        ),
        (9, "sales", 'VIN,"Options', "v1,A"),
        (
            10,
            "sales",
            f"{SALES_HEADER},{EXTRA_COLUMN_NAMES}",
            *VALID_LINES,
            *EXTRA_LINES,
            *EXTRA_LINES,
        ),
        (10, "options", f"{COSTS_FILE[0]},Note", "A,K412,25,new", ",,", "B,,1"),
    )
    line_rows.append({"line_id": -1, "file_id": 999, "line_text": "line,of,no,file"})
    return write_tables(
        folder,
        option_sales=sales,
        option_costs=costs,
        cost_changes=changes + changes[:20],
        vehicle_lines=vehicle_lines,
        source_files=file_rows,
        source_lines=line_rows,
    )
