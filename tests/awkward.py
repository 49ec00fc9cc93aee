"""Generate a small catalog with many edge cases.

All data is synthetic, including the deliberately malformed feed and TSV lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from shelfword.operators.tsv import HEADER
from tests.support import write_tables

NOUNS = (
    "лампа лампы лампами сумка сумки чехол ремень ремни дом дома кухни платье".split()
)
ADJECTIVES = "новый синий тёплая теплая большое лёгкие злая".split()
EDGE_CASE_WORDS = [
    *"для ДЛЯ из и xl тв 100% 32\" a_b a.b ла%па Бело-синий, C:\\tmp\\ <br> 'да' #1 \\N".split(),
    "ча\N{CYRILLIC SMALL LETTER I}\N{COMBINING BREVE}ник",
    "л\N{LATIN SMALL LETTER A}мпа",
    "мяг\N{SOFT HYPHEN}кий",
    "\N{FIRE}\N{FIRE}\N{FIRE}а",
    "\N{MATHEMATICAL BOLD SMALL A}" * 3,
    "\N{FULLWIDTH LATIN SMALL LETTER A}" * 3,
]
SPACES = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\r"]
SPACES += ["\xa0", "\N{THIN SPACE}", "\N{LINE SEPARATOR}"]
CATEGORIES = [
    *["Лампы"] * 12,
    *(
        "лампы",
        "Сумки",
        "Платья",
        "Лампы для дома",
        "Лампы  для  дома",
        "Сумки для дома",
    ),
    *(
        "Ремни для сумки",
        "Сумки для сумки",
        "Для кухни",
        "Чехол и ремень",
        "Дом",
        " ",
        "",
        None,
    ),
]
STOP_WORDS = ["для", "Для", "ИЗ", "и", "и", "из-за", ""]
MALFORMED_LINES = [
    *(
        "",
        "  ",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"id":1}]',
        "{}",
        " {} ",
        "503 busy",
        "{broken",
    ),
    *(
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1,}',
        "{'id':1}",
        '{"id":01}',
    ),
    *('{"rating":NaN}', '{"id":1} x', '{"id":1,"id":2,"seller":{"id":3,"id":4}}'),
    *(
        '{"price_u":"9","price_u":900}',
        '{"price_u":900,"price_u":"9"}',
        '{"":1,"ID":2,"a.b":3}',
    ),
]
EDGE_CASE_VALUES = {
    "nm_id": [None, 0, "", " ", "12", "арт-1", False, [], 2**40, 2**70, 4.5],
    "subj_name": [None, "", " ", 0, False, [], {}, 7, "0", "false", "[]"],
    "imt_name": [None, "", " ", 0, 1034, 12.5],
    "description": [None, "", 0, " \t\xa0"],
    "brand_name": [None, "", False, "Лето", " ЛЕТО\n"],
    "price_u": [
        None,
        0,
        129950,
        99.5,
        -1,
        "",
        "0",
        " ",
        False,
        [],
        [1],
        {},
        {"sale": 1},
    ],
    "rating": [None, 5, 4.5, "4.5", "4,5", "", "NaN", False, []],
    "feedbacks": [None, 7, "12", "100+", 1.5, True],
    "colors": [
        None,
        [],
        [""],
        ["", ""],
        [" белый", "синий\t"],
        "red",
        {},
        ["a", None],
        [1],
        [[]],
    ],
}


def _random_text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " ", "12", "и"])
    words = rng.choices(
        NOUNS * 3 + ADJECTIVES * 2 + EDGE_CASE_WORDS, k=rng.randint(1, max_words)
    )
    text = "".join(word + rng.choice(SPACES) for word in words)
    return rng.choice(
        [text, text.strip(), text.strip().upper(), " " + text.capitalize()]
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        hours=rng.randrange(0, 72, 7)
    )
    return None if rng.random() < 0.1 else timestamp


def _random_product(rng: random.Random) -> tuple:
    return (
        None if rng.random() < 0.1 else rng.randint(-5, 150),
        rng.choice(CATEGORIES),
        _random_text(rng, 3),
        _random_text(rng, 12),
        rng.choice([None, "", "Лето", "ЛЕТО", '"Зима"', "\\"]),
        rng.choice([None, 0.0, -1.0, 99.5, 1e-9, 1.5e12, float("inf"), float("nan")]),
        rng.choice([None, 0.0, 4.5]),
        rng.choice([None, 0, 2**40]),
        rng.choice([None, "", "белый, синий", " "]),
    )


def _random_feed_line(rng: random.Random) -> str:
    record = {
        rng.choice(["nm_id", "id"]): rng.randint(-20, 200),
        rng.choice(["subj_name", "subjectName"]): rng.choice([*CATEGORIES, "Кухни"]),
        rng.choice(["imt_name", "name"]): _random_text(rng, 2),
        "description": _random_text(rng, 12),
    }
    for key in rng.sample(sorted(EDGE_CASE_VALUES), 3):
        record[key] = rng.choice(EDGE_CASE_VALUES[key])
    return json.dumps(record, ensure_ascii=rng.random() < 0.3)


def _random_tsv_line(rng: random.Random) -> str:
    cells = [
        "",
        "",
        "7",
        "-7",
        "4.5",
        "4,5",
        "7.",
        " 7",
        "1e3",
        str(2**63),
        "NaN",
        "текст",
        "\\",
    ]
    cells += ['"', '""', '"7"', '"TV 32"" HD"', 'a"b', '"open', " "]
    return "\t".join(rng.choices(cells, k=rng.choice([1, 4, 9, 9, 9, 12])))


def write_catalog(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    products = [_random_product(rng) for _ in range(400)]
    products += [*products[:40], (), (1, "ТВ", "ТВ 32"), (2, "Зонты", "Зонт", "зонты")]
    lines = [*MALFORMED_LINES, *(_random_feed_line(rng) for _ in range(400))]
    lines += lines[::9]
    rng.shuffle(lines)
    shards = ["a.json.zst"] * 5 + ["../b c+d.gz", "_hidden", "", "шард:*[1]%20" * 15]
    tsv_lines = [
        ("only header.tsv", HEADER),
        ("_empty%", ""),
        ("clean", "1\tА\tБ\t\t\t1.5\t5\t3\t"),
    ]
    for _ in range(150):
        line = rng.choices(
            [_random_tsv_line(rng), HEADER, "", "\t" * 8], [20, 1, 1, 1]
        )[0]
        tsv_lines.append(
            (rng.choice(["a+b.tsv", f"../{'выгрузка ' * 13}.gz", ""]), line)
        )
    phrases = [_random_text(rng, 4) for _ in range(200)]
    phrases += ["зонт", "телефон", "ампа", "для", "ла_па л.мпа"]
    return write_tables(
        folder,
        products=products,
        feed_lines=[
            (7 * n - 99, rng.choice(shards), _random_timestamp(rng), x)
            for n, x in enumerate(lines)
        ],
        tsv_lines=[(n, *entry) for n, entry in enumerate(tsv_lines)],
        phrases=[
            (n - 3, phrase, _random_timestamp(rng))
            for n, phrase in enumerate(phrases + phrases[:50])
        ],
        stop_words=[(word,) for word in STOP_WORDS],
    )
