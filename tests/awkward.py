"""Small input tables covering edge cases.

All data is synthetic, including the deliberately corrupted scripts, dumps and request bodies.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

# Daylight saving time starts on this date in some time zones, skipping an hour.
START = datetime(2024, 3, 10)

NAMES = [
    *(
        "Ada",
        "ada",
        "Ada ",
        " Ada",
        "",
        "Tolvane",
        "tolvane",
        "NULL",
        "O'Neil",
        "a, b); -- c",
    ),
    *(
        "\\N",
        "\\.",
        "\\",
        "\\\\n",
        "end\\",
        "tab\there",
        "two\nlines",
        "cr\r",
        "\b\f\v",
        '"q"',
    ),
    *("é", "e\u0301", "\ufeffmark", "line\u2028separator", "next\x85", "😀" * 100),
]
INCOMING_NAMES = [
    *NAMES,
    None,
    "x" * 100 + "  ",
    "x" * 101,
    "x" * 100 + "\xa0",
    "😀" * 101,
]

VALID_AMOUNTS = [
    "100",
    "0.005",
    "-0.005",
    " 7.2e4 ",
    "5.",
    ".5",
    "+5E+4",
    "99999999.994",
    "-0",
    "007",
]
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "NaN",
    "1d",
    "1,000",
    "5\n",
    "\t5",
    "５",
    "1e8",
    "99999999.995",
    ".",
]

DIGITS_38 = "9" * 38

NUMBER_LISTS = [
    *(
        "",
        "1,2,3",
        "1, 2,  3",
        " 1 ,\n2 ",
        "0.1,0.2,0.3",
        "2,-3,0.5",
        "1.0,2",
        "1e2,1",
        "3E2",
    ),
    *(
        "-0",
        "true,2,false",
        "true",
        "1e17,1,-1e17",
        "1e400,1",
        "1e308,1e308,-1e308",
        "1e-400,5",
    ),
    *(
        "4000000000,4000000000",
        "9007199254740992,1",
        "9007199254740993",
        "94906267,94906267",
    ),
    *(
        "9007199254740991,2,-9007199254740991",
        "9223372036854775807,1",
        "-9223372036854775808,-1",
    ),
    *(
        f"{DIGITS_38},1",
        f"{DIGITS_38},1,-1",
        f"-{DIGITS_38},-1,1",
        f"{DIGITS_38},{DIGITS_38},0",
    ),
    *(
        f"{DIGITS_38},{DIGITS_38},-{DIGITS_38}",
        f"1{DIGITS_38},-1{DIGITS_38}",
        f"-1{DIGITS_38},0",
    ),
    *(
        f"{10**19},{10**19}",
        f"{10**19},{10**19 - 1}",
        f"{10**37},-1",
        f"-{10**20 + 7},{10**19}",
    ),
    *(",".join([DIGITS_38] * 12 + ["0"]), "7" * 5000 + ",3", ",".join(["99"] * 3000)),
    *(
        "1,null",
        '"3",2',
        '"1:",2',
        '"true"',
        "[1],2",
        "{}",
        "1,",
        ",1",
        "01",
        "1.",
        ".5",
        "+1",
    ),
    *("NaN", "Infinity", "-Infinity", "1 2", "0x10", "1e", "-", "True", "tru", "１"),
]
REQUEST_BODIES = [
    *(f'{{"operation":"add","numbers":[{numbers}]}}' for numbers in NUMBER_LISTS),
    *(f'{{"operation":"multiply","numbers":[{numbers}]}}' for numbers in NUMBER_LISTS),
    *(
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "17",
        '"add"',
        "true",
        "{x",
        "[1,]",
        "1 2",
        "1,2",
    ),
    *(
        '"end"',
        '1,"end"',
        '1,"end"]}',
        '{},{"end":""}',
        '{},{"end":""}]}',
        '"open',
        "[1]]",
    ),
    '{"a":1}]',
    '{"numbers":[2,3],"operation":"multiply"}',
    '\t{ "operation" : "add" ,\r\n"numbers" : [ 1 , 2 ] }\n',
    '{"operation":"\\u0061dd","numbers":[1]}',
    '{"\\u006fperation":"add","numbers":[1]}',
    '{":operation":"add",":numbers":[1]}',
    '{"Operation":"add","Numbers":[1]}',
    '{"operation":"ADD","numbers":[1]}',
    '{"operation":":add","numbers":[1]}',
    '{"operation":"a\\"b\\n😀","numbers":[[1,2],{"a":[3]},"x,y",null]}',
    '{"operation":null,"numbers":[1]}',
    '{"operation":["add"],"numbers":[1]}',
    '{"operation":"divide","numbers":null}',
    '{"operation":"add","numbers":null}',
    '{"operation":"add","numbers":"[1]"}',
    '{"operation":"add","numbers":{}}',
    '{"operation":"add","numbers":7}',
    '{"operation":"divide","numbers":[9],"operation":"add","numbers":[1,2]}',
    '{"operation":"add","numbers":[1],"numbers":null}',
    '{"meta":{"operation":"add","numbers":[1]}}',
    '{"operation":"multiply","numbers":[2,3],"note":"add","end":"","corrupt":1}',
    '{"operation":"add","numbers":[1],"deep":' + "[" * 50 + "]" * 50 + "}",
    '{"operation":"add","numbers":[1],"note":"' + "x\\\\" * 20_000 + '"}',
    '{"operation":"add","numbers":[1]} trailing',
    '{"operation":"add","numbers":[1]}{}',
    '{"operation":"add","numbers":[1]},{}',
    '{"operation":"add","numbers":[1]},null',
    '{"operation":"add","numbers":[1]}],"x":[1',
    '{"operation":"add","numbers":[1],}',
    '{"operation":"add","numbers":[1],1:2}',
    '{"operation":"add","numbers":[1],null :2}',
    '{"operation":"add","numbers":[1],"x":[1,]}',
    '{"operation":"add","numbers":[1],"x":"\\q"}',
    '{"operation":"add","numbers":[1],"x":"\\u12"}',
    '{"operation":"add","numbers":[1],"x":"raw\ttab"}',
    '{"operation":"add","numbers":[1] /* note */}',
    '{"operation":"add",\x0c"numbers":[1]}',
    '\ufeff{"operation":"add","numbers":[1]}',
    "{'operation':'add','numbers':[1]}",
]

TOKENS = [
    *(
        "1",
        " 2.5 ",
        "",
        " ",
        "\xa012\u3000",
        "\ufeff7\n",
        "\u20287",
        "\x857",
        "\u200b7",
        "\x1c7",
    ),
    *(
        "+5",
        ".5",
        "5.",
        "007",
        "1E-3",
        "1e-400",
        "1e400",
        "-1e400",
        "-0",
        ".",
        "1e",
        "1 000",
        "1d",
    ),
    *(
        "NaN",
        "Infinity",
        "７",
        "0x1F",
        "0X1f",
        "0o17",
        "0b101",
        "0b12",
        "-0x10",
        "0x",
        "0x0",
    ),
    *(
        "0x1p3",
        "0x00000000000000000001",
        hex(2**53 + 1),
        hex(2**64 - 1),
        hex(2**100 + 2**47),
    ),
    *(hex(2**100 + 2**47 + 1), oct(2**100 + 2**47 + 1), bin(2**100 + 2**47 + 1)),
    *(hex(2**1024 - 2**970), hex(2**1024 - 2**970 - 1), hex(2**2000)),
]


def tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    department_ids = [-3, 1, 2, 5, 6, 7, 2**40]
    employee_ids = [-70, -1, *range(0, 130, 2), 2**62]

    def pick_department_id():
        return rng.choice([*department_ids[:-1] * 4, *[1] * 12, None, 99])

    def pick_employee_id():
        return rng.choice([*employee_ids, None, 1, 63, -2])

    def pick_timestamp():
        return START + timedelta(minutes=rng.randrange(0, 300, 20))

    def make_inserts(count, batch_id_limit, make_values):
        ids = rng.sample(range(-50, 10 * count), count)
        return [
            (row_id, rng.randrange(-2, batch_id_limit), *make_values())
            for row_id in ids
        ]

    def pick_name():
        return rng.choice(NAMES * 2 + INCOMING_NAMES)

    department_names = [
        "Treasury",
        "Field Service",
        "field service",
        "a\tb\\",
        "y" * 255,
        "",
        "Z",
    ]
    new_departments = [
        None,
        "Treasury",
        "y" * 255 + " ",
        "w" * 256,
        "w" * 255,
        "w" * 255 + "  ",
    ]
    new_departments += [f"Unit {number}" for number in range(40)]
    deletes = [
        (n, pick_timestamp(), rng.choice([None] * 9 + [5, 99]), pick_employee_id())
        for n in range(25)
    ]
    deletes.append((25, pick_timestamp(), 99, 1))
    requests = [
        (n, pick_timestamp(), rng.choice([1, 1, 2, None]), body)
        for n, body in enumerate(REQUEST_BODIES)
    ]
    form_inputs = [
        None,
        *TOKENS,
        *(",".join(rng.choices(TOKENS[:15], k=3)) for _ in range(30)),
    ]
    return {
        "departments": list(zip(department_ids, department_names)),
        "employees": [
            (
                (
                    key,
                    NAMES[n % len(NAMES)],
                    rng.choice(NAMES[5:7] + NAMES[10:12]),
                    pick_department_id(),
                )
                if n % 3
                else (key, "Twin", "Twin", rng.choice([1, None]))
            )
            for n, key in enumerate(employee_ids)
        ],
        "salaries": [
            (
                key,
                Decimal(
                    rng.choice(["0", "-0.03", "0.02", "5.55", "99999999.99", "-12.10"])
                ),
            )
            for key in [*rng.sample(employee_ids, 25), 1]
        ],
        "department_inserts": make_inserts(
            90, 45, lambda: [rng.choice(new_departments)]
        ),
        "employee_inserts": make_inserts(
            120, 40, lambda: [pick_name(), pick_name(), pick_department_id()]
        ),
        "salary_inserts": make_inserts(
            200,
            130,
            lambda: [
                rng.choice([None, pick_timestamp(), pick_timestamp()]),
                pick_employee_id(),
                rng.choice(VALID_AMOUNTS * 6 + INVALID_AMOUNTS),
            ],
        ),
        "delete_requests": deletes + deletes[:5],
        "script_lines": [
            (script_id, *line)
            for script_id in range(-1, 120)
            for line in _number_lines_with_gaps(rng, _generate_script(rng))
        ],
        "dump_lines": [
            (db_id, dump_no, *line)
            for db_id in range(-1, 50)
            for dump_no in rng.sample([-4, 1, 2, 7, 2**20, 2**40], rng.randint(1, 4))
            for line in _number_lines_with_gaps(rng, _generate_dump(rng))
        ],
        "calc_requests": requests + requests[::7] + requests[1:2] * 50,
        "calc_forms": [
            (4 * n + k, operation, text)
            for n, text in enumerate([*form_inputs, "1e308,1e308,", "2,3,"])
            for k, operation in enumerate(["add", "multiply", "Add", None])
        ],
        "host_files": _generate_host_files(),
        "documents": [
            (n, text, "", None, n or None) for n, text in enumerate(INCOMING_NAMES)
        ],
        "region": [(0, "ASIA"), (1, "asia"), (2, None)],
        "nation": [(0, "a", 0), (1, "b", 1), (2, "c", None), (3, "d", 9)],
        "customer": [(key, "c", rng.choice([0, 1, 2, None, 9])) for key in range(20)],
        "supplier": [(key, "s", rng.choice([0, 1, None, 9])) for key in range(8)],
        "orders": [(key, rng.choice([*range(22), None])) for key in range(40)],
        "lineitem": [
            (
                rng.randrange(44),
                1,
                rng.choice([*range(9), None]),
                rng.choice([1, 2, None]),
            )
            for _ in range(150)
        ],
    }


def write_tables(rows_by_table, schema_dir, folder):
    """Write Parquet tables using the schemas in ``schema_dir``, padding short rows with nulls."""
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _number_lines_with_gaps(rng, lines):
    """Number the lines, sometimes with gaps wide enough to spread them across many chunks."""
    start = rng.choice([1, 1, -30_000])
    step = rng.choice([1, 1, 5_000, 2**35])
    return [(start + index * step, line) for index, line in enumerate(lines)]


def _corrupt_lines(rng, lines, noise_lines):
    lines = list(lines)
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        i = rng.randrange(len(lines))
        noise_line = rng.choice(noise_lines)
        lines[i : i + 1] = rng.choice(
            [[], [lines[i]] * 2, *[[lines[i], noise_line]] * 3]
        )
    return lines[: rng.randint(1, len(lines))] if rng.random() < 0.1 else lines


def _generate_script(rng):
    def pick_quoted_name():
        name = rng.choice(
            [name for name in NAMES if "\n" not in name] + ["x" * 100 + "  "]
        )
        return "'" + name.replace("'", "''") + "'"

    def maybe_pick(rows):
        return [rng.choice(rows)] if rng.random() < 0.25 else []

    lines = [
        "-- INSERT INTO salaries (employee_id, salary) VALUES",
        "('before any statement'),",
        "INSERT INTO departments (department_name) VALUES",
        "('Dispatch'),",
        f"( '{'d' * 255}  ' ); ",
        *maybe_pick(
            [f"('{'d' * 255}'),", f"('{'e' * 256}'),", "(NULL),", "('dispatch'),"]
        ),
        "INSERT INTO employees (first_name, last_name, department_id) VALUES ",
        *(
            f"({pick_quoted_name()}, {pick_quoted_name()},{rng.choice([1, '02', 'NULL'])}),"
            for _ in range(3)
        ),
        *maybe_pick(
            ["('a', 'b', 0),", "('a', 'b', 3),", "(NULL, 'b', 1),", "('a', 'b', -1),"]
        ),
        "INSERT INTO memos (body) VALUES",
        "('not', 'staff', 1);",
        "INSERT INTO salaries (employee_id, salary) VALUES",
        *(
            f"({key}, {rng.choice(VALID_AMOUNTS)}),"
            for key in range(1, rng.randint(3, 6))
        ),
        *maybe_pick(
            [
                "(NULL, 5),",
                "(0, 5),",
                "(9, 1e30),",
                "(4, 1e30),",
                "(4, NULL),",
                "(01, 2),",
            ]
        ),
        "INSERT INTO employees VALUES",
        "('Late', 'Entry', 1);",
    ]
    noise_lines = [
        "",
        "-- (1, 2),",
        " (1, 2),",
        "(1, 2)",
        "(1, 2) ,",
        "(1, null),",
        "('it's'),",
    ]
    noise_lines += [
        "()",
        "INSERT INTO salaries",
        f"({'1' * 19}, 2),",
        "(1, '2'),",
        "(9, 2),",
    ]
    return _corrupt_lines(rng, lines, noise_lines)


def _generate_dump(rng):
    def pick_name():
        return rng.choice(
            ["Ada", "", "a\\tb\\\\n\\q", "\\\\N", "\\N\\", "\\😀", "x" * 100 + " "]
        )

    def make_copy_block(table, rows, edge_case_rows):
        extra = [rng.choice(edge_case_rows)] if rng.random() < 0.2 else []
        return [f"COPY public.{table} (a, b) FROM stdin;", *rows, *extra, "\\.", ""]

    def make_setval(table, key, value):
        return f"SELECT pg_catalog.setval('public.{table}_{key}_seq', {value}, true);"

    null = "\\N"
    employee_rows = [
        f"{key}\t{pick_name()}\tLee\t{rng.choice([1, '02', null])}" for key in (1, 2, 3)
    ]
    blocks = [
        make_copy_block(
            "departments",
            ["1\tDispatch", f"2\t{'d' * 255}"],
            [
                "1\tDispatch",
                "1\tOther",
                f"3\t{'d' * 255} ",
                f"3\t{'d' * 256}",
                "\\N\t\\N",
                "3",
            ],
        ),
        make_copy_block(
            "employees",
            employee_rows,
            [
                "1\ta\tb\t2",
                "4\t\\N\tb\t9",
                "-4\ta\tb\t1",
                f"{'1' * 19}\ta\tb\t1",
                "4\ta\tb\t1\t",
            ],
        ),
        make_copy_block(
            "salaries",
            [
                f"{key}\t{rng.choice(VALID_AMOUNTS)}"
                for key in range(1, rng.randint(1, 4))
            ],
            ["1\t5", "9\t5", "3\t\\N", "\\N\t5", "3\t1e8", "3\t", "3\tNaN"],
        ),
        make_copy_block(
            "memos",
            [
                "COPY public.employees (a) FROM stdin;",
                make_setval("employees", "employee_id", 99),
            ],
            ["\\\\."],
        ),
    ]
    rng.shuffle(blocks)
    lines = ["-- dump", *(line for block in blocks for line in block)]
    lines += [make_setval("departments", "department_id", rng.randint(1, 3))]
    lines += [
        make_setval("employees", "employee_id", value)
        for value in rng.sample(range(6), 2)
    ]
    return _corrupt_lines(
        rng, lines, ["", "\\.", "\\. ", "COPY public.salaries (a) FROM stdin; "]
    )


def _generate_host_files():
    paths = [
        "/etc/hosts",
        "/etc/hosts.old",
        "/etc/resolv.conf",
        "/var/www/html/a/index.html",
    ]
    paths += [
        "/etc/nginx/sites-available/a",
        "/etc/nginx/sites-available/b",
        "/var/www/html",
    ]
    contents = [
        None,
        "",
        "192.0.2.1 edge-dns edge-dns\r\n\n# hedge-dns2\n192.0.2.2\tEDGE-DNS\nedge-dns",
        "192.0.2.53 other edge-dns # spare\n192.0.2.53 edge-dns\n 192.0.2.9 other#edge-dns\n",
        "listen 80; listen 8080;\r\nlisten [::]:80;\n# listen [::]:801\nLISTEN 80\nlisten  80;",
        "server { listen 192.0.2.1:443 ssl; listen [::1]:81; }\nlisten unix:/run/a;\nunlisten 5;",
        "<title>Welcome to the server!Welcome to the server!</title>😀\nWelcome to the\nserver!",
    ]
    return [
        (len(paths) * n + k, f"host{n}.example", path, content)
        for n, content in enumerate(contents)
        for k, path in enumerate(paths)
    ]
