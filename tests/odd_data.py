"""Generate a small test dataset with many nulls, ties, duplicates and hot keys. All values are synthetic.

Values are sampled from low-cardinality pools, so rows collide in almost every way the tables allow.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedmirror.schemas import PAYMENT_KEY
from feedmirror.sources.datasets import DECLARED_SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "Тестов",
    "ТЕСТОВ ",
    "Тестова",
    "Тест\tов",
    "Те́ст",
    "￭",
    "\U0001d54b",
    "a<b&c",
]
NUMBERS = [None, "", "None", "007", "7", " 7"]
KINDS = [None, "", "A1", "A1", "A1", "a1 ", "А1", "S2"]
DAYS = [
    None,
    "",
    "2020-11-15",
    "2021-01-15",
    "2021-01-15",
    "15.01.2021",
    "2021-02-30",
    "2021-04-15",
    "2021-4-15",
]
AMOUNTS = [0.0, -12.505, 100.0, 100.0, 100.005, 260.0, 1e17]
STAGED_DAYS = [f"2021-05-{day}" for day in (21, 22, 23, 24, 25, 25, 25)]
LOGGED_DAYS = [f"2021-05-{day:02d}" for day in (1, 1, 2, 10, 11, 13, 13, 20)]
MIRROR_STAMPS = [
    "2021-03-31 23:59:59",
    "2021-04-01 00:00:00",
    "2021-05-01 12:00:00",
    "2021-05-13 03:00:00",
    "2021-05-23 03:00:00",
    "2021-05-25 03:00:00",
    "2021-06-01 03:00:00",
    "2021-07-01 00:00:00",
]
PARSEABLE_NUMBERS = {
    "po": ["1", " 2 ", "+002", "-2147483648"],
    "pm": ["1", "\n2\t"],
    "sm": ["100", "1e2", "260.", "-.5", "0"],
}
UNPARSEABLE_NUMBERS = [
    None,
    "",
    "1,5",
    "1d",
    "0x1",
    "NaN",
    "Infinity",
    "1e999",
    "1 0",
    "１",
    "-",
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def identifiers(self) -> dict:
        doc_id = self.pick([0, self.random.randrange(40), self.random.randrange(40)])
        number_hash = self.pick(
            [
                None,
                None,
                "",
                f"n{doc_id // 2}",
                f"n{doc_id // 2}",
                f"n{(doc_id + 1) // 2}",
            ]
        )
        file_id = self.random.randrange(4)
        return {
            "hash_dc": f"d{doc_id}",
            "hash": number_hash,
            "table_name": f"f{file_id}_raw",
            "hash_table": f"{file_id * 4:x}",
        }

    def payment(self) -> dict:
        fields = {
            "vd": KINDS,
            "d": DAYS,
            "sm": AMOUNTS,
            "po": [None, 1, 2],
            "pm": [None, 1, 2],
        }
        return {
            name: self.pick(pool) for name, pool in fields.items()
        } | self.identifiers()

    def person(self) -> dict:
        fields = {
            "gn": NUMBERS,
            "nm_f": TEXTS,
            "nm_i": TEXTS[:5],
            "nm_o": TEXTS,
            "dc": TEXTS[1:],
            "ad": TEXTS[:6],
        }
        return {
            name: self.pick(pool) for name, pool in fields.items()
        } | self.identifiers()

    def keyed(self, person: dict) -> dict:
        return person | {
            "nk": self.pick([f"k-{person['hash_dc']}"] * 4 + ["k-d1", "k-d2"]),
            "dws_uniact": "I",
        }

    def staged(self) -> dict:
        constants = {
            "snapshot": 2,
            "creation_date": "2021-05-20",
            "deleted_flag": False,
            "system_id": "test_feed",
        }
        return constants | {"date": self.pick(STAGED_DAYS)}

    def logged(self) -> dict:
        day = self.pick(LOGGED_DAYS)
        time = self.pick(["03:00:00", "03:00:00", "12:00:00"])
        audit = {
            "date": day,
            "insert_date": f"{day} {time}",
            "dws_job": f"job-{day}{self.pick('aab')}",
        }
        return audit | {
            "dws_act": self.pick([None, None, "I", "U", "D"]),
            "deleted_flag": self.pick([None, "N", "Y"]),
        }

    def mirrored(self) -> dict:
        audit = {
            "dws_job": self.pick(["job-0", "job-1", "job-9"]),
            "insert_date": self.pick(MIRROR_STAMPS),
        }
        return audit | {"deleted_flag": self.pick("NNY"), "default_flag": "N"}

    def instant(self) -> datetime:
        offset = timedelta(
            minutes=30 * self.random.randrange(30),
            microseconds=self.pick([0, 0, 1, 999_999]),
        )
        return datetime(2021, 5, self.pick([9, 30, 30]), 20, tzinfo=UTC) + offset

    def record(self, valid: bool) -> dict:
        fields = {
            "vd": KINDS,
            "d": DAYS,
            "gn": [*NUMBERS, "9" * 21],
            "ad": [*TEXTS, "ж" * 251],
            "dc": TEXTS[1:],
        }
        record = {
            name: self.pick(pool) for name, pool in (fields | PARSEABLE_NUMBERS).items()
        }
        record["nm"] = self.pick([None, {part: self.pick(TEXTS) for part in "fio"}])
        invalid_field = self.pick(
            [
                {"dc": None},
                {"po": "2147483648"},
                {"pm": "5.0"},
                {"sm": self.pick(UNPARSEABLE_NUMBERS)},
            ]
        )
        return record if valid else record | invalid_field

    def xml(self, records: list[dict]) -> bytes:
        encoding = self.pick(["UTF-8", "windows-1251", "UTF-16"])
        body = "".join(_xml_element("cl", record) for record in records)
        text = f'<?xml version="1.0" encoding="{encoding}"?><any><!-- note --><head><cl/></head>{body}</any>'
        return text.encode(encoding, "xmlcharrefreplace")

    def files(self) -> dict[str, bytes]:
        def make_valid_xml() -> bytes:
            return self.xml(
                [self.record(valid=True) for _ in range(self.pick([0, 5, 30]))]
            )

        files = {
            f"SZN_{self.pick('abc')}_2105{self.pick([25, 27, 31, 31])}_{n}.xml": make_valid_xml()
            for n in range(20)
        }
        edge_case_names = [
            "SZN_a_210531_x.xml.xml",
            "SZN__210531_a b:%2F[1]/#?.xml",
            "SZN_a_210531.xml",
            "SZN.xml",
            "",
        ]
        edge_case_names += [
            "SZN_a_b_210531_1.xml",
            "SZN_a_210230_1.xml",
            "szn_a_210531_1.xml",
            "SZN_a_210531_1.XML",
        ]
        files |= dict.fromkeys(
            [*edge_case_names, "PFR_a_210531_1.xml"],
            self.xml([self.record(valid=True)] * 2),
        )
        return files | {
            "SZN_a_210526_cut.xml": make_valid_xml()[:-12],
            "SZN_d_210526_sound.xml": make_valid_xml(),
            "SZN_a_210529_invalid.xml": self.xml(
                [self.record(valid=n > 5) for n in range(12)]
            ),
            "SZN_a_210530_empty.xml": b"",
            "SZN_b_210530_sound.xml": self.xml([self.record(valid=True)]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 4)
            + [rows[0]] * (len(rows) // 3)
        )


def _xml_element(tag: str, value: dict | str | None) -> str:
    if value is None:
        return ""
    content = (
        escape(value)
        if isinstance(value, str)
        else "".join(_xml_element(*item) for item in value.items())
    )
    return f"<{tag}>{content}</{tag}>"


def _deduplicate(rows: list[dict], key_columns: tuple[str, ...]) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    gen = _DataGenerator(seed)
    files = gen.files()
    file_names = list(files)
    person_mirror = [gen.keyed(gen.person()) | gen.mirrored() for _ in range(90)]
    record_metadata = [
        {"file_name": gen.pick(file_names), "record_no": n, "arrived_at": gen.instant()}
        for n in range(400)
    ]
    skewed_days = [*STAGED_DAYS[:1] * 30, *STAGED_DAYS[1:4] * 4, STAGED_DAYS[4]]
    skewed_payments = [
        gen.payment() | gen.staged() | {"table_name": "no sender", "date": day}
        for day in skewed_days
    ]
    tables = {
        "feed_files": [
            {"file_name": name, "arrived_at": gen.instant(), "content": files[name]}
            for name in file_names
        ],
        "feed_records": gen.with_repeats(
            [gen.record(meta["record_no"] > 150) | meta for meta in record_metadata]
        ),
        "payment_staging": gen.with_repeats(
            [gen.payment() | gen.staged() for _ in range(2500)]
        )
        + skewed_payments,
        "payment_delta": gen.with_repeats(
            [gen.payment() | gen.logged() for _ in range(2500)]
        ),
        "payment_mirror": _deduplicate(
            [gen.payment() | gen.mirrored() for _ in range(1500)], PAYMENT_KEY
        ),
        "person_staging": gen.with_repeats(
            [gen.person() | gen.staged() for _ in range(200)]
        ),
        "person_delta": gen.with_repeats(
            [gen.keyed(gen.person()) | gen.logged() for _ in range(150)]
        ),
        "person_mirror": _deduplicate(person_mirror, ("hash", "hash_dc")),
        "load_runs": [
            {"dws_job": job, "started_at": gen.instant()}
            for job in ("job-0", "job-1", "job-2021-05-01a")
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )

    timestamps = [
        None,
        *(
            datetime(2024, 3, day, hour, 30)
            for day in range(8, 13)
            for hour in (0, 2, 3, 23)
        ),
    ]
    pools = {
        "event_id": [1, 2],
        "ts": timestamps,
        "user_id": [None, *range(12)],
        "event_type": [None, "a", "b"],
    }
    pools["value"] = [None, 1.0, 2.5]
    events = [
        {name: gen.pick(pool) for name, pool in pools.items()} for _ in range(300)
    ]
    pq.write_table(pa.Table.from_pylist(events), output_dir / "events.parquet")
