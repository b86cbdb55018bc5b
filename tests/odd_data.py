"""Generates a small test dataset dominated by edge cases.

All names, values and malformed documents are synthetic. Small value pools make key collisions,
timestamp ties and overlapping interval sets far more frequent than in real deliveries.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.documents import parse

TIMESTAMP_TYPE = pa.timestamp("us")
DELIVERIES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sender_id": pa.int64(),
        "file_path": pa.string(),
        "arrived_at": TIMESTAMP_TYPE,
        "xml_text": pa.string(),
    }
)
SCHEMAS = {
    **{
        f"{feed}_files": DELIVERIES_SCHEMA
        for feed in ("meter", "catalog", "portfolio", "adhoc")
    },
    "stage_files": pa.schema(
        {"file_path": pa.string(), "arrived_at": TIMESTAMP_TYPE, "content": pa.binary()}
    ),
    "landed_channels": pa.schema(
        {
            "run_id": pa.int64(),
            "run_table": pa.string(),
            "channels_channel": pa.string(),
        }
    ),
}

FIRST_DAY = datetime(2024, 10, 28)
VALID_NUMBERS = [
    "0",
    "-0.0",
    "0.5",
    "0.500",
    ".25",
    "1.",
    "+1.75",
    " 1.5\t",
    "-3",
    "2.000",
]
VALID_NUMBERS += ["25e-1", "007"]
INVALID_NUMBERS = [
    "",
    "N/A",
    "1,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p0",
    "١",
    "1 2",
    "\u00a01",
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2024-11-01",
    "2024-11-01T00:00:00",
    "2024-02-30T00:00:00Z",
]
INVALID_TIMESTAMPS += [
    "2024-11-01T24:00:00Z",
    "2024-11-01T00:00:00.5Z",
    " 2024-11-01T00:00:00Z",
]
DATES = [
    "2001-02-03",
    "2001-12-31",
    "2024-02-29",
    "2023-02-29",
    "1999",
    "2001-2-3",
    "0000-01-01",
]
TEXTS = [
    "",
    " \n ",
    "a &amp; b",
    "<![CDATA[ <x> ]]>",
    "two\r\n  lines",
    "x<!-- y -->z",
    "null",
]
TEXTS += [
    '"q" \\ /',
    "&#x1F600;\uff5e",
    "&#9;tab&#13;in&#10;",
    "\u00a0",
    "[1]",
    "{}",
    "a<b>c</b>d",
]
PROLOGS = ["", '<?xml version="1.0" encoding="ISO-8859-1"?>\n', '<?sml version="1.0"?>']
PROLOGS += ['<?xml:stylesheet href="x"?>\n<!-- <Channel> -->', "<!DOCTYPE anything>"]
CHANNEL_IDS = [
    "01:1",
    "01:1",
    "01:2",
    "01:3",
    "01:4",
    "a:b:1",
    "a:b:3",
    "é:1",
    "bare",
    ":1",
    ":3",
    "",
]
XML_NAMES = [
    "a",
    "b",
    "a.b",
    "A",
    "a_b",
    "a-b",
    "m:x",
    "größe",
    "shelf",
    "book",
    "title",
    "price",
]


def element(tag: str, content: str = "", **attributes: str | None) -> str:
    attrs_xml = "".join(
        f" {key}={quoteattr(v)}" for key, v in attributes.items() if v is not None
    )
    return f"<{tag}{attrs_xml}>{content}</{tag}>" if content else f"<{tag}{attrs_xml}/>"


class EdgeCaseGenerator(random.Random):
    def rarely(self, edge_cases, default, probability=0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def several(self, factory, counts=(0, 1, 1, 1, 1, 1, 1, 1, 1, 2)):
        return "\n".join(factory() for _ in range(self.choice(counts)))

    def children(self, tag, texts, **attribute_pools):
        def make_child():
            attributes = {
                key: self.choice(pool) for key, pool in attribute_pools.items()
            }
            return element(
                tag, self.rarely(TEXTS, self.choice(texts), 0.1), **attributes
            )

        return self.several(make_child)

    def time(self, timestamp):
        zone = timezone(timedelta(minutes=self.choice([0, -240, -300, 330, -30])))
        text = timestamp.replace(tzinfo=timezone.utc).astimezone(zone).isoformat()
        return self.rarely(
            [*INVALID_TIMESTAMPS, *[None] * 8], text.replace("+00:00", "Z"), 0.02
        )

    def interval_set(self):
        start = FIRST_DAY + timedelta(hours=self.randrange(0, 400, 6))
        duration = self.choice(
            [6, 12, 12, 24, 24, 25, 60, 0, -6, 1 / 1800]
        ) * timedelta(hours=1)
        base_value = self.choice(VALID_NUMBERS)

        def make_period():
            tag = self.rarely(["Outage", "TimePeriod"], "TimePerod", 0.3)
            return element(
                tag, StartTime=self.time(start), EndTime=self.time(start + duration)
            )

        def make_reading():
            value = self.rarely(
                [None], self.rarely(VALID_NUMBERS, base_value, 0.3), 0.15
            )
            return element(
                "Reading",
                self.rarely(["1", "<VALUE>1</VALUE>"], "", 0.02),
                VALUE=self.rarely(INVALID_NUMBERS, value, 0.01),
                STATUSREF=self.rarely([None, None, "0", "1", "2.0"], "2", 0.3),
                value=self.rarely(["1"], None),
            )

        def make_readings():
            items = self.several(make_reading, (0, 1, 1, 2, 3, 4, 7))
            return element(
                "Readings", items + self.rarely(['<!-- <Reading VALUE="1"/> -->'], "")
            )

        parts = [
            self.several(make_period),
            self.several(make_readings),
            self.rarely(["x", "<note/>"], ""),
        ]
        self.shuffle(parts)
        declared_count = self.choice(["1", "2", "2.0", " 3", "many", None])
        set_xml = element(
            "ContiguousIntervalSet", "".join(parts), NumberOfReadings=declared_count
        )
        return self.rarely(["<ContiguousIntervalSet/>"], set_xml)

    def channel(self):
        channel_id = self.choice(CHANNEL_IDS)
        is_register = (
            "true" if channel_id in ("01:3", "01:4", "a:b:3", ":3", "bare") else "false"
        )
        content = self.several(
            lambda: element("ChannelID", ServicePointChannelID=channel_id)
        )
        content += self.several(
            lambda: element(
                "ContiguousIntervalSets",
                self.several(self.interval_set, (0, 1, 1, 2, 3)),
            )
        )
        channel_xml = element(
            "Channel",
            content,
            StartDate=self.time(
                FIRST_DAY + timedelta(days=self.choice([0, 1, 2, 6, 9]))
            ),
            EndDate=self.time(FIRST_DAY + timedelta(days=14)),
            TimeZone=self.choice(["East", "east", "", None]),
            IsRegister=self.rarely(["TRUE", "true", None], is_register),
        )
        return self.rarely(
            ["<Channel/>", "<Channel>text</Channel>", "<channel/>"], channel_xml
        )

    def steady_meter(self, meter_id):
        """Generate three weeks of hourly readings with flatlines, spikes and a matching register."""
        interval_sets, register_sets, running_total = "", "", 0.0
        for day in range(21):
            start = FIRST_DAY + timedelta(days=day)
            bounds = [
                f"{(start + timedelta(days=offset)).isoformat()}Z" for offset in (0, 1)
            ]
            period = element("TimePerod", StartTime=bounds[0], EndTime=bounds[1])
            flatline_hours = self.choice(
                [(), (), range(24), range(10), range(14, 24), range(3, 21)]
            )
            scale = self.rarely([20], 1, 0.1)
            values = [
                (
                    0.25
                    if hour in flatline_hours
                    else scale * self.randint(1, 2 + hour * meter_id % 7) / 8
                )
                for hour in range(24)
            ]
            running_total += sum(values)
            items = "".join(
                element("Reading", VALUE=str(value), STATUSREF="2") for value in values
            )
            register_reading = element(
                "Readings", element("Reading", VALUE=str(running_total))
            )
            interval_sets += element(
                "ContiguousIntervalSet", period + element("Readings", items)
            )
            register_sets += element("ContiguousIntervalSet", period + register_reading)
        channels = [
            element(
                "Channel",
                element(
                    "ChannelID",
                    ServicePointChannelID=f"steady{meter_id}:{channel_number}",
                )
                + element("ContiguousIntervalSets", sets_xml),
                IsRegister=is_register,
            )
            for channel_number, sets_xml, is_register in [
                (1, interval_sets, "false"),
                (3, register_sets, "true"),
            ]
        ]
        return element("Channels", "".join(channels))

    def meter(self):
        return element("Channels", self.several(self.channel, (0, 1, 1, 2, 3)))

    def book(self):
        titles = [
            f"{word} {n}" for word in ("Tide", "tide", "Tide ") for n in range(12)
        ]
        descriptions = [f"Sequel to X. Sequel to\n Tide {n}." for n in range(12)] + [
            "Sequel to Tide 1"
        ]
        content = [
            self.children(
                "author", ["Ames", "Ames", "Ames", "ames", "Émile", "émile", "Bo", "Cy"]
            ),
            self.children("title", titles, lang=[None, None, "qaa"]),
            self.children("genre", ["Sea", "SEA", "Épic", "épic"]),
            self.children(
                "price", VALID_NUMBERS + INVALID_NUMBERS[:4], currency=[None, "", "XTS"]
            ),
            self.children("publish_date", DATES),
            self.children("description", descriptions),
            self.children("tags", ["<tag>t</tag>", "<tag/><tag>u</tag>"]),
            self.rarely(
                ["<shelf_code>007</shelf_code>", "<Title>x</Title>", "<book/>"], "", 0.3
            ),
        ]
        edge_case_ids = [None, "", " 7", "～", "\U0001f600"]
        book_id = self.rarely(edge_case_ids, f"{self.randrange(90):02}", 0.1)
        book_xml = element("book", "".join(content), id=book_id)
        return self.rarely(["<book/>", "<book>x</book>"], book_xml)

    def catalog(self):
        return element("catalog", self.several(self.book, (0, 1, 1, 2, 3)))

    def stock(self):
        prices = self.rarely([INVALID_NUMBERS], VALID_NUMBERS)
        content = self.children("name", ["Acme", "acme  ltd"])
        content += self.children("symbol", ["ab", "AB", "ß", "007"])
        content += self.children("price", prices, **{"dt:dt": ["number", None]})
        exchange = self.choice(["north", "north", "North", "", None])
        return self.rarely(["<stock/>"], element("stock", content, exchange=exchange))

    def portfolio(self):
        namespace = {"xmlns:dt": self.choice(["urn:example", "", None])}
        return element("portfolio", self.several(self.stock, (0, 1, 2, 4)), **namespace)

    def adhoc(self, depth=0):
        values = [
            *TEXTS,
            *VALID_NUMBERS,
            *DATES,
            "true",
            "2024-11-01T00:00:00Z",
            "9" * 19,
        ]
        counts = [(1, 2, 3, 5), (0, 1, 2, 4), (0, 0, 1, 2), (0, 1), (0,)][depth]
        content = self.several(lambda: self.adhoc(depth + 1), counts) + self.rarely(
            values, "", 0.6
        )
        keys = ("label", "id", "a.b")
        attributes = {key: self.rarely(["", "01", " x"], None, 0.2) for key in keys}
        tag = self.choice(
            XML_NAMES[: self.choice([3, 4, 12])] if depth else ["a", "A", "a.b", "book"]
        )
        return element(tag, content, **attributes)

    def damaged(self, text):
        offset = self.randrange(len(text))
        invalid_docs = [None, "", " \n", "no xml", "<html><p>busy</p></html>"]
        invalid_docs += [text + "junk", text + "<x/>"]
        invalid_docs += [
            text[:offset],
            text[:offset],
            f"{text[:offset]} & {text[offset:]}",
            text[: text.rindex("<")],
        ]
        invalid_docs += ['<!DOCTYPE x [<!ENTITY e SYSTEM "file:///nowhere">]>' + text]
        return self.rarely(invalid_docs, self.choice(PROLOGS) + text, 0.15)

    def arrival(self):
        jitter = timedelta(microseconds=self.rarely([1, 999_999], 0, 0.1))
        return FIRST_DAY + timedelta(hours=self.randrange(0, 480, 12)) + jitter

    def deliveries(self, factory, count, extra_texts=()):
        texts = [self.damaged(factory()) for _ in range(count)]
        texts += [*self.choices(texts, k=count // 8), *extra_texts]
        return [
            (
                file_id,
                self.choice([1, 1, 1, 2, 3, None]),
                "same.xml",
                self.arrival(),
                text,
            )
            for file_id, text in zip(self.sample(range(-50, 1000), len(texts)), texts)
        ]

    def stage_files(self):
        def make_content():
            factories = [
                self.meter,
                self.catalog,
                self.portfolio,
                self.portfolio,
                self.adhoc,
            ]
            text = self.choice(factories)()
            latin1_text = PROLOGS[1] + text
            valid = [text.encode(), text.encode("utf-8-sig"), text.encode("utf-16")]
            valid += [b"\xfe\xff" + text.encode("utf-16-be")]
            valid += [latin1_text.encode("latin-1", "xmlcharrefreplace")]
            invalid = [
                b"",
                b"<catalog>\xe9</catalog>",
                text.encode()[:-2],
                text.encode("utf-16")[:-1],
            ]
            invalid += [b'<?xml version="1.0" encoding="no-such"?><a/>']
            return self.rarely(invalid, self.choice(valid), 0.2)

        contents = [make_content() for _ in range(70)]
        folders = ["portfolio/2024-11-01/"] * 4
        folders += ["portfolio/2024-11-02/retry/", "meter/", "_in/", ""]
        name_templates = ["{}.xml", "{}.xml", "{}.XML", "{}.xml.tmp"]
        name_templates += ["_{}.xml", ".{}.xml", "é [{}] %41:+.xml"]
        return [
            (
                self.choice(folders) + self.choice(name_templates).format(i),
                self.arrival(),
                data,
            )
            for i, data in enumerate(contents + self.choices(contents, k=20))
        ]

    def landed_channels(self):
        def make_channel_json():
            text = json.dumps(parse(self.channel())[0].tree(), sort_keys=True, indent=1)
            return self.rarely(
                [None, "", "null", "[]", text[:-2], text + " junk"], text, 0.1
            )

        rows = [(self.randrange(60), "RUN", make_channel_json()) for _ in range(120)]
        return rows + self.choices(rows, k=10)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to `output_dir` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    portfolios = generator.deliveries(generator.portfolio, 90)
    return write_tables(
        output_dir,
        meter_files=generator.deliveries(
            generator.meter, 240, [generator.steady_meter(n) for n in range(12)]
        ),
        catalog_files=generator.deliveries(generator.catalog, 110),
        portfolio_files=portfolios + generator.choices(portfolios, k=30),
        adhoc_files=generator.deliveries(generator.adhoc, 90),
        stage_files=generator.stage_files(),
        landed_channels=generator.landed_channels(),
    )


def write_large_list_tables(output_dir: Path, size: int) -> str:
    """Write a few documents with `size` items in one list to expose quadratic behavior."""

    def make_period(start_hour, duration_hours):
        start, end = (
            f"{FIRST_DAY + timedelta(hours=h):%FT%T}Z"
            for h in (start_hour, start_hour + duration_hours)
        )
        return element("TimePerod", StartTime=start, EndTime=end)

    def make_channel(channel_id, interval_sets):
        content = "".join(
            element(
                "ContiguousIntervalSet", period + element("Readings", "".join(readings))
            )
            for period, readings in interval_sets
        )
        id_xml = element("ChannelID", ServicePointChannelID=channel_id)
        return element("Channel", id_xml + element("ContiguousIntervalSets", content))

    def make_deliveries(*texts):
        return [
            (n, 1, "big.xml", FIRST_DAY + timedelta(8 * n), t)
            for n, t in enumerate(texts)
        ]

    readings = [
        element("Reading", VALUE=str(n % 7 / 4), STATUSREF="2") for n in range(size)
    ]
    long_set = make_channel("long:1", [(make_period(0, 500), readings)])
    many_sets = make_channel(
        "many:1", [(make_period(n, 1), readings[:4]) for n in range(size // 4)]
    )
    books = "".join(
        element(
            "book",
            f"<author>A</author><title>T {n}</title><genre>G{n % 5}</genre>",
            id=str(n),
        )
        for n in range(size)
    )
    stocks = [
        element("stock", f"<symbol>S{n}</symbol><price>{n}</price>", exchange="north")
        for n in range(size)
    ]
    portfolios = [
        element("portfolio", "".join(holdings))
        for holdings in (stocks[9:], stocks[:-9])
    ]
    return write_tables(
        output_dir,
        meter_files=make_deliveries(
            element("Channels", long_set), element("Channels", many_sets)
        ),
        catalog_files=make_deliveries(*[element("catalog", books)] * 2),
        portfolio_files=make_deliveries(*portfolios),
        adhoc_files=make_deliveries(element("shelf", books, label="long")),
        stage_files=[("big.xml", FIRST_DAY, element("Channels", many_sets).encode())],
        landed_channels=[
            (1, "RUN", json.dumps(parse(c)[0].tree())) for c in (long_set, many_sets)
        ],
    )
