"""Generate small extracts with many nulls, duplicates, ties and boundary timestamps.

All names, identifiers and malformed documents are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.small import as_schema
from tests.support import at, make_document

WIDE_SCHEMA = """
    calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz,
    channel string, driver_age string, legacy_tariff string, product string"""
AMOUNTS = [
    None,
    *map(Decimal, ["0", "1.5", "-2", "0.0000000001", "98765432109876.0123456789"]),
]
EUROS = [None, *map(Decimal, ["0", "1.50", "-1.50", "3", "99999999999999.99"])]
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(microseconds=-500),
    timedelta(milliseconds=-1),
    timedelta(minutes=3),
    timedelta(minutes=-5),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=12),
]


def write_extracts(output_dir, rows_by_table):
    for name, schema in {**SCHEMAS, "calculation_inputs": WIDE_SCHEMA}.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(as_schema(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed):
    rng = Random(seed)

    def sample_rows(count, **domains):
        rows = [
            {name: rng.choice(domain) for name, domain in domains.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 5) + [rows[0]] * (count // 10)

    return {
        **_generate_rounds(sample_rows, rng),
        **_generate_calculations(sample_rows, rng),
        "fact_overview": _generate_activity(sample_rows),
        **_generate_leads(sample_rows),
        "raw_sales_agent": _generate_agents(sample_rows),
    }


def _boundary_timestamps(*days):
    return [at(day) + offset for day in days for offset in BOUNDARY_OFFSETS]


def _generate_rounds(sample_rows, rng):
    timestamps = _boundary_timestamps(
        "2025-02-01",
        "2025-02-10",
        "2025-02-15",
        "2025-02-21",
        "2025-02-24",
        "2025-03-01",
        "2025-03-02",
    )
    shared_domains = {
        "id": [None, b"", *(bytes([n, 255 - n]) for n in range(0, 256, 16))],
        "round_type": [None, "spin", "spin", "Spin ", "é" * 30, "x" * 31],
        "bonus": [None, True, False],
        "round_no": [None, -(2**31), -1, 1, 2, 3, 62, 63, 64, 66, 2**31 - 1],
        "pay_lines": [None, 5],
        "session_id": [None, b"\x00", b"\x80", b"\x80", b"\xff"],
        "setup": [None, 0, 1, 1, 2, 2],
    }
    source_rows = sample_rows(
        400,
        **shared_domains,
        total_bet=AMOUNTS,
        win=AMOUNTS,
        created_at=[None, *timestamps, *_boundary_timestamps("2025-03-04")],
        tenant=["north", "south", "North", "stray"],
        committed_at=timestamps,
    )
    staged_rows = sample_rows(
        150,
        **shared_domains,
        total_credit=AMOUNTS,
        debit=AMOUNTS,
        created_at=[None, *timestamps],
        is_valid=[True, False],
    )
    for row in staged_rows:
        use_random_date = row["created_at"] is None or rng.random() < 0.1
        row["round_date"] = (
            rng.choice(timestamps) if use_random_date else row["created_at"]
        ).date()
    for row in source_rows[:60]:
        if row["created_at"]:
            target_fields = {
                "total_credit": row["total_bet"],
                "debit": row["win"],
                "round_date": row["created_at"].date(),
            }
            staged_rows.append({**row, **target_fields, "is_valid": True})
    tenants = [
        {"tenant": name, "setup": setup}
        for setup, name in enumerate(["north", "south", "idle"], 1)
    ]
    return {
        "tenants": tenants,
        "tenant_rounds": source_rows,
        "staged_rounds": staged_rows,
    }


def _generate_calculations(sample_rows, rng):
    input_names = [
        "Product",
        "Channel",
        "Driver.Age",
        "driver age",
        "Post-Code",
        "Excess (%)",
        "Région",
        "a`b",
        "Order",
        "",
    ]
    input_names += [None, 5, "cells", "inputs", "input_name", "month"]
    input_values = [None, "", " ", "b", "B", "é", "unknown", "not applicable", "300"]
    input_values += [300, 12.5, True, ["a", 1], {"z": 1, "a": 2}]
    timestamps = [
        "2024-10-31T23:59:59.999",
        "2024-12-01",
        "2025-01-10T23:59:59.999",
        "2025-01-11",
        "2025-01-20T08:00",
    ]
    versions = sample_rows(
        70,
        oid=[f"oid{n}" for n in range(14)],
        modified=[*timestamps, "2025-01-20", "2025-03-03T23:59:59.999", "2025-03-04"],
        created=["2024-10-01", "2024-10-02"],
    )
    for version in versions:
        version.setdefault(
            "inputs",
            [
                (rng.choice(input_names), rng.choice(input_values))
                for _ in range(rng.randrange(8))
            ],
        )
    valid_doc = make_document("oid1", "2025-01-21", {"Product": "x"})
    malformed_docs = [
        None,
        "",
        "[]",
        "42",
        "null",
        "{}",
        valid_doc[:-1],
        valid_doc + "}",
    ]
    malformed_docs += [
        valid_doc + valid_doc,
        f"[{valid_doc}]",
        f"{valid_doc},{valid_doc}",
    ]
    malformed_docs += [
        valid_doc.replace('"oid1"', "7"),
        valid_doc.replace("created", "made"),
        valid_doc.replace("00000}", "00000.5}"),
    ]
    malformed_docs += [
        valid_doc.replace('"inputs": [', '"inputs": [1, null, [], '),
        valid_doc.replace('"inputs"', '"inputs": 3, "x"'),
    ]
    cell_values = ["not applicable", "b", "300", ""]
    wide_rows = sample_rows(
        12,
        calculation_oid=[f"oid{n}" for n in range(4, 18)],
        created_date=[at("2024-10-01")],
        last_modified_date=list(map(at, timestamps)),
        **dict.fromkeys(
            ["channel", "driver_age", "legacy_tariff", "product"], cell_values
        ),
    )
    all_docs = [make_document(**version) for version in versions] + malformed_docs
    return {
        "calculations": [{"json_string": doc} for doc in all_docs],
        "calculation_inputs": wide_rows,
    }


def _generate_activity(sample_rows):
    days = [
        "2024-08-15",
        "2024-08-31",
        "2024-09-01",
        "2024-09-07",
        "2024-09-08",
        "2024-11-30",
        "2024-12-01",
    ]
    days += [
        "2025-01-10",
        "2025-01-31",
        "2025-02-02",
        "2025-02-20",
        "2025-03-03",
        "2025-03-31",
        "2025-04-01",
    ]
    return sample_rows(
        300,
        site_id=[None, 1, 2],
        game_id=[None, *range(14)],
        player_id=[None, -1, 0, 0, 0, *range(1, 12)],
        setup=[None, 1, 2],
        currency_id=[None, 1, 1, 2],
        rounds_date_id=[
            None,
            0,
            -20240901,
            2024091,
            20240230,
            20241301,
            202409011,
            20240826,
            20240901,
            20250401,
        ],
        is_cash=[None, True, True, False],
        is_demo=[None, True, False],
        **dict.fromkeys(
            ["played_sessions", "bounce_sessions", "rounds"], [None, -1, 2, 2**31 - 1]
        ),
        **dict.fromkeys(
            ["bets", "wins", "ggr", "bets_eur", "wins_eur", "ggr_eur"], EUROS
        ),
        source_system=[None, "", "web"],
        table_date=list(map(date.fromisoformat, days)),
    )


def _generate_leads(sample_rows):
    timestamps = _boundary_timestamps(
        "2024-07-01",
        "2024-07-02",
        "2024-07-31",
        "2025-01-01",
        "2025-02-12",
        "2025-03-10",
    )
    leads = sample_rows(
        400,
        lead_id=[None, 0, 0, 0, *range(1, 25)],
        person_id=[None, 1, 1, *range(2, 9)],
        status=[
            None,
            "",
            "open",
            "OPEN ",
            *["OPEN", "CONTACTED", "QUALIFIED", "UNQUALIFIED"] * 3,
        ],
        kafka_created=[None, *timestamps],
        agent_id=[None, 0, 0, 1, 2, 3, 999],
    )
    persons = sample_rows(
        12,
        person_id=[None, 1, 1, *range(2, 7)],
        acquisition_id=[None, 1],
        **dict.fromkeys(["source_id", "country", "gender"], [None, "", "a", "Z", "é"]),
    )
    updated_persons = [
        person | {"country": "moved"} if person["person_id"] == 2 else person
        for person in persons
    ]
    return {
        "fact_leads": leads,
        "dim_persons": persons,
        "dim_persons_next": [*updated_persons[1:], {"person_id": 8}],
    }


def _generate_agents(sample_rows):
    timestamps = [
        f"{ts:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        for ts in _boundary_timestamps("2024-07-01", "2025-01-01", "2025-03-04")
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-02-30 00:00:00.000",
        "2024-07-01 24:00:00.000",
        "2024-07-01T00:00:00.000",
    ]
    invalid_timestamps += [
        "2024-7-1 00:00:00.000",
        "2024-07-01 00:00:00",
        "2024-07-01 00:00:00.000\n",
    ]
    missing_values = [None] * 60 + ["", " "]
    rows = sample_rows(
        300,
        id=[None, *[0] * 15, *range(-2, 30)],
        dis_id=[None, 999, *range(-2, 30)],
        kafka_topic=["agents", "Agents"],
        k_partition=[0, 1],
        kafka_offset=[*range(80), *range(16_370, 16_400), 2**40],
        k_timestamp=timestamps + invalid_timestamps,
        status=[None, "active", "active", "active"],
        area=[None, "", "east", "east"],
        country=[None, "a", "a", "A"],
        tax_id=[*missing_values, "T1", " T1", "t1"],
        email=[*missing_values, "a@example.org", "A@EXAMPLE.ORG "],
        mobile_num=[*missing_values, "T1", "\t"],
    )
    # Rows with the same topic, partition and offset are redeliveries of one message, so they must be identical.
    first_by_offset = {}
    return [
        first_by_offset.setdefault(
            (row["kafka_topic"], row["k_partition"], row["kafka_offset"]), row
        )
        for row in rows
    ]
