"""Test the file ingestion jobs against Python's parsers. The malformed files are synthetic."""

import datetime as dt
import json
import random
import zlib

import pytest

from tests.support import plain_files
from tests.support.comparing import assert_matches_reference, assert_rows_equal
from tests.support.tables import LANDED_AT, read_rows, make_upload, write_tables
from tillhouse.operators.frames import create_empty_df
from tillhouse.plans import files, streams
from tillhouse.plans.inputs import Exports
from tillhouse.sources import landing
from tillhouse.sources.export_files import file_records, parse_files
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.tables import TableSet
from tillhouse.warehouse import file_loading, star

HEADER = "sale_id,ts,location_name,total"
SALE = {"id": "j1", "ts": "2026-03-01", "store": "mill"}

# Edge cases as (expected status, upload) pairs.
EDGE_CASE_UPLOADS = [
    (
        "ok",
        make_upload(
            "a.csv",
            '\ufeff" ID ",SaleId,Store,Location,TimeStamp,total,TOTAL\r\na1,no,no,mill,2026-03-01,5,6',
        ),
    ),
    (
        "ok",
        make_upload(
            "own name wins.csv", "id,sale_id,ts,store\nno,007,2026-03-01,mill\n"
        ),
    ),
    (
        "ok",
        make_upload(
            "../quotes.json.csv", f'\n{HEADER}\n\n"q1",2026-03-01,"a, ""b""\r\nc",""\n'
        ),
    ),
    (
        "ok",
        make_upload(
            "stray quote and short records.csv",
            f'{HEADER}\nq2,2026-03-01,12" pipe\n \nq3\n',
        ),
    ),
    (
        "ok",
        make_upload(
            "_wide.csv",
            "x," * 3000 + f"{HEADER}\n" + "," * 3000 + "w1,2026-03-01,mill,1",
        ),
    ),
    (
        "ok",
        make_upload(
            "a.JSON",
            '[{"id": 1.50, "ts": "2026-03-01", "store": {"a": [1]}, "voided": true, "total": -1e1}]',
        ),
    ),
    (
        "ok",
        make_upload(
            "gaps.json",
            json.dumps(
                [{}, {"Id": "s1", "id": "no"}, SALE | {"store": '["é", "\\"]'}],
                indent=1,
            ),
        ),
    ),
    (
        "ok",
        make_upload(
            "a.json",
            '[{"id": 12, "saleid": "j1", "product_name": "x", "category": null, "qty": 2.9}]',
            "x",
        ),
    ),
    ("empty", make_upload("nothing.csv", "")),
    ("empty", make_upload("blank.json", " \n\xa0")),
    ("empty", make_upload("header.csv", "what,ever\r\n\r\n")),
    ("empty", make_upload("no objects.json", " [ ] ")),
    ("unreadable", make_upload("open quote.csv", f'{HEADER}\nu1,2026-03-01,"mill\n')),
    (
        "unreadable",
        make_upload("long record.csv", f"{HEADER}\nu2,2026-03-01,mill,1,\n"),
    ),
    ("unreadable", make_upload("cut off.json", json.dumps([SALE, SALE])[:-1])),
    (
        "unreadable",
        make_upload(
            "cut off in a long text.json", json.dumps([{"id": '"' * 200_000}])[:-4]
        ),
    ),
    ("unreadable", make_upload("cut off in a long number.json", "[" + "1" * 400_000)),
    ("unreadable", make_upload("two arrays.json", json.dumps([SALE]) * 2)),
    ("unreadable", make_upload("closed twice.json", json.dumps([SALE]) + "]")),
    ("unreadable", make_upload("one object.json", json.dumps(SALE))),
    ("unreadable", make_upload("null.json", "null")),
    ("unreadable", make_upload("null element.json", json.dumps([SALE, None]))),
    ("unreadable", make_upload("number element.json", json.dumps([SALE, 1]))),
    ("unreadable", make_upload("single quotes.json", str([SALE]))),
    ("unreadable", make_upload("really csv.json", f"{HEADER}\nu3,2026-03-01,mill,1")),
    ("missing_columns", make_upload("few.csv", "id,total\nm1,3")),
    ("missing_columns", make_upload("bare.json", "[{}]", "line_items")),
]


@pytest.fixture(scope="module")
def uploads(ordinary_dir):
    baseline_uploads = [
        file | {"file_id": -file["file_id"]}
        for file in read_rows(ordinary_dir, "uploaded_files")
    ]
    return baseline_uploads + [file for _, file in EDGE_CASE_UPLOADS]


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory, uploads, ordinary_dir):
    """Write the uploads and their Python-parsed reference records to a temporary directory."""
    tables = {
        "uploaded_files": uploads,
        "store_zones": read_rows(ordinary_dir, "store_zones"),
    }
    return write_tables(
        tmp_path_factory.mktemp("uploads"),
        **tables,
        **plain_files.build_record_tables(uploads),
    )


def random_csv(shuffler):
    return f"{HEADER}\n" + "".join(
        shuffler.choices(['"', '"', ",", "\n", "\r\n", " ", "a", "é"], k=9)
    )


def random_json(shuffler):
    tokens = [
        '"',
        '"',
        "\\",
        "[",
        "]",
        "{}",
        "}",
        ",",
        " ",
        "0",
        "12",
        ".",
        "-",
        "e",
        "true",
        "null",
        "é",
    ]
    value, suffix = (
        "".join(shuffler.choices(tokens, k=shuffler.randrange(limit)))
        for limit in (5, 2)
    )
    value = shuffler.choice([value, f'"{value}"'])
    return f'[{{"sale_id": {value}, "ts": 1, "location_name": "mill"}}]{suffix}'


@pytest.mark.parametrize(
    ("name", "random_body"), [("random.csv", random_csv), ("random.json", random_json)]
)
def test_parsing_matches_python_on_random_input(spark, name, random_body):
    rng = random.Random(10)
    uploads = [make_upload(name, random_body(rng)) for _ in range(10_000)]
    actual_df = file_records(
        parse_files(spark.createDataFrame(uploads, SCHEMAS["uploaded_files"])), "sales"
    )
    columns = ["export_id", "row_no", *HEADER.split(",")]
    expected = [
        map(record.get, columns)
        for record in plain_files.build_record_tables(uploads)["sale_exports"]
    ]
    assert_rows_equal(actual_df.select(columns), expected)


def test_line_item_files_use_line_item_headers(spark, uploads_dir):
    assert_matches_reference(
        files.read_line_item_files(spark, uploads_dir), uploads_dir, "typed_lines"
    )


def test_validation_ignores_file_size_and_preserves_rejected_bytes(spark, tmp_path):
    record = "u1," + "9" * 1000 + "\n"
    # Both invalid files are missing a required column and also have a record with too many fields.
    invalid_bodies = {
        name: f"id,total\n{record * count}1,2,3\n"
        for name, count in (("small.csv", 1), ("large.csv", 35_000))
    }
    valid_body = f"{HEADER},note\n" + "".join(
        f"s{n},2026-03-01,mill,1,{'x' * 1000}\n" for n in range(35_000)
    )
    for name, body in {**invalid_bodies, "good.csv": valid_body}.items():
        (tmp_path / name).write_text(body)
    warehouse = TableSet(spark, tmp_path / "warehouse")
    file_loading.load_files(
        warehouse,
        [tmp_path / "*.csv"],
        [],
        create_empty_df(spark, SCHEMAS["store_zones"]),
    )

    rejected_df = (
        warehouse.snapshot()
        .read(file_loading.REJECTED_FILES)
        .selectExpr("file_name", "status", "crc32(body)")
    )
    assert_rows_equal(
        rejected_df,
        [
            (name, "unreadable", zlib.crc32(body.encode()))
            for name, body in invalid_bodies.items()
        ],
    )
    assert warehouse.snapshot().read(star.FACT_SALES).count() == 35_000


def test_read_files_accepts_hidden_names_and_literal_glob_characters(spark, tmp_path):
    names = ["_march.csv", ".april.csv", "sales [1].csv", "{a,b}*.csv"]
    for name in [*names, "sales 1.csv"]:
        (tmp_path / name).write_text(name)
    results = [
        landing.read_files(spark, [tmp_path / name for name in names]) for _ in range(2)
    ]
    assert_rows_equal(
        results[0].selectExpr("file_name", "string(body)"),
        [(name, name) for name in names],
    )
    assert_rows_equal(results[0], results[1].collect())


def test_file_kind_is_inferred_from_top_level_directory_or_endpoint_partition(
    spark, tmp_path
):
    kinds = {
        "sales/2026-03-01": "sales",
        "line_items/sales": "line_items",
        "store=a/endpoint=sales/old": "sales",
    }
    for subdir in kinds:
        (tmp_path / "sales" / subdir).mkdir(parents=True)
        (tmp_path / "sales" / subdir / "a.csv").write_text(subdir)
    assert_rows_equal(
        landing.read_landing(spark, str(tmp_path / "sales")).selectExpr(
            "string(body)", "kind"
        ),
        kinds.items(),
    )


def test_landing_preserves_long_and_special_character_file_names(spark, tmp_path):
    names = [
        "März: 50% ~ a+b*.csv",
        "../up.json",
        "é" * 250 + ".JSON",
        "a._COPYING_",
        "",
    ]
    uploads = [make_upload(name, "x") for name in names]
    landing.land_uploads(
        spark.createDataFrame(uploads, SCHEMAS["uploaded_files"]), str(tmp_path / "a b")
    )
    actual_df = landing.read_landing(spark, str(tmp_path / "a b")).select(
        "file_id", "file_name", "kind"
    )
    assert_rows_equal(
        actual_df, [(file["file_id"], file["file_name"], "sales") for file in uploads]
    )


def pull_to_upload(pull):
    name = "answer.csv" if pull["endpoint"] == "sales" else "answer.json"
    return make_upload(
        name,
        pull["body"] or "",
        pull["endpoint"],
        file_id=pull["pull_id"],
        landed_at=pull["pulled_at"],
    )


def test_fetch_run_loads_atomically_and_only_once(spark, tmp_path):
    def make_run(run_id, http_status, body):
        common = {
            "run_id": run_id,
            "store_name": "A/B",
            "pulled_at": LANDED_AT + dt.timedelta(run_id),
        }
        sales_csv = (
            f"{HEADER}\nown{run_id},2026-03-01,mill,1\nshared,2026-03-01,mill,{run_id}"
        )
        return [
            common
            | {
                "pull_id": 10 * run_id,
                "endpoint": "sales",
                "http_status": 200,
                "body": sales_csv,
            },
            common
            | {
                "pull_id": 10 * run_id + 1,
                "endpoint": "line_items",
                "http_status": http_status,
                "body": body,
            },
        ]

    warehouse = TableSet(spark, tmp_path / "warehouse")
    landing_dir = str(tmp_path / "landing")
    nightly_pulls = make_run(1, 200, "[]") + make_run(2, 503, "busy"), make_run(
        3, 200, None
    ) + make_run(4, None, None) + make_run(5, 200, '[{"id"')
    for night, pulls in enumerate(nightly_pulls):
        exports = Exports(
            spark, write_tables(tmp_path / f"night{night}", store_pulls=pulls)
        )
        landing.land_pulls(exports.table("store_pulls"), landing_dir)
        file_loading.load_pulls(warehouse, landing_dir, exports.zones)

    read = warehouse.snapshot().read
    assert_rows_equal(
        read(star.FACT_SALES).select("sale_id", "total"),
        [("Own1", 1), ("Own3", 1), ("Shared", 3)],
    )
    skipped_runs = [
        (2, False, 21, "http_503"),
        (4, False, 41, "no_answer"),
        (5, False, 51, "unreadable"),
    ]
    assert_rows_equal(
        read(file_loading.FETCH_RUNS),
        [(1, True, None, None), (3, True, None, None), *skipped_runs],
    )
    latest_files_df = landing.read_landing(
        spark, landing_dir, since=LANDED_AT.date() + dt.timedelta(5)
    )
    assert_rows_equal(latest_files_df.select("file_id"), [(50,), (51,)])


@pytest.mark.parametrize(
    "job",
    [
        files.validate_export_files,
        files.read_sales_files,
        files.load_export_files,
        files.load_store_pulls,
        streams.stream_landing_files,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
