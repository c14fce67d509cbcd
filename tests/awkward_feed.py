"""A small feed of edge cases. All of the data, including the malformed text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.feed_rows import (
    DATA_HEADER,
    make_code_label,
    description,
    make_landed_file,
    make_links_page,
    make_observation,
    make_request,
    make_source,
)

HEADLINE_SERIES_ID = "PRS30006032"
HOST = "https://stats.example.org"
BEFORE_SECOND_DELIVERY = datetime(2025, 4, 9, 23, 59, tzinfo=UTC)
SECTORS_TSV = "sector_code\tsector_name\n30\t Works \n30\tAgain\n\tNo code\n"

EDGE_CASE_IDS = [None, "", "   ", "idx0", "IDX0\xa0", "IDX0\t", "島"]
EDGE_CASE_YEARS = [
    None,
    "",
    "n/a",
    "2013.5",
    "+2015",
    "02016",
    "2016\t",
    "1e3",
    "2147483648",
    "５",
]
EDGE_CASE_PERIODS = [None, "", "q01", "Q1", " Q02 ", "Q05", "Q06"]
EDGE_CASE_VALUES = [
    None,
    " ",
    "-",
    "1,5",
    "NaN",
    "Infinity",
    "1.5E0",
    ".5",
    "5.",
    "-0.0",
    "1.5d",
    "\t1",
]

EDGE_CASE_DOCUMENTS = [
    "",
    "<html>busy</html>",
    '{"data": [{"Nation ID": "N1", "Year": 2013, "Population": 1}',
    '{"data": [{"Nation ID": "N1", "Year": 2013, "Population": 2}]} and more',
    '{"data": [{"Nation ID": "N1", "Year": 2013, "Population": 3}]}, {"seal": true}]',
    "{'data': [{'Nation ID': 'N1', 'Year': 2013, 'Population': 4}]}",
    '{"data": [{"Nation ID": "N1", "Year": 2013, "Population": 5}], "note": NaN}',
    '[{"data": [{"Nation ID": "N1", "Year": 2013, "Population": 6}]}]',
    r'{"data": "[{\"Nation ID\": \"N1\", \"Year\": 2013, \"Population\": 7}]"}',
    '{"Data": [{"Nation ID": "N1", "Year": 2013, "Population": 8}], " a ": 1, "a": 2, "b": null}',
    '{"data": null}',
    '{"data": []}',
    '{"data": 5}',
    "{}",
    '"text"',
    '\n{"data":\n{"Nation ID": " N2 ", "Nation": "Lon\\u00e9", "Year": 2014, "Population": 9.9}}\n',
    """{"data": [1, null, "x", [{"Year": 2015, "Population": 1}],
        {"Nation ID": "N3", "Nation": "@ \\"quoted\\" \\\\", "Year": 2015, "Population": -3.9},
        {"Nation ID": "N3", "Year": "2016", "Population": 1},
        {"Nation ID": "N3", "Year": 2016.0, "Population": 1},
        {"Nation ID": "N3", "year": 2016, "Population": 1},
        {"Nation ID": "N3", "Year": 2147483648, "Population": 1},
        {"Nation ID": "N3", "Year": {"Year": 2016}, "Population": [1], "Estimated": true},
        {"Nation ID": "N3", "Year": 2016, "Population": "7"},
        {"Nation ID": "N3", "Year": 2016, "Population": 1e30},
        {"Nation ID": "N3", "Year": 2016, "Population": 9223372036854775808},
        {"Nation ID": "N3", "Year": 1990, "Population": 9007199254740993},
        {"Nation ID": "N3", "Year": "twice", "Year": 2017, "Population": 2.5e3},
        {"Nation ID": 44, "Year": 2017, "Population": 0},
        {"Nation ID": null, "Year": 2018, "Population": 12}]}""",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build the rows of all ten input tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "obs_current": _generate_observations(
            rng, "pr.data.0.Current", range(2014, 2024)
        ),
        "obs_alldata": _generate_observations(
            rng, "pr.data.1.AllData", range(2008, 2024)
        ),
        "series_raw": _series_description_rows(),
        "code_labels": _code_label_rows(),
        "column_specs": _column_spec_rows(),
        "landed_files": _landed_file_rows(),
        **_source_and_request_tables(),
    }


def _generate_observations(
    rng: random.Random, file_name: str, years: range
) -> list[dict]:
    periods = ["Q01", "Q02", "Q03", "Q04", "Q05"]
    rows = []
    for volume, release_no in [
        ("v1", 2),
        ("v1", 9),
        ("v1", 10),
        ("v2", 9),
        ("gone", 11),
    ]:
        metadata = {"source_file": f"{volume}/pr/{file_name}", "release_no": release_no}
        for series_id in [
            f"{HEADLINE_SERIES_ID}  ",
            "FLAT",
            "GAPS",
            *[f"IDX{n}" for n in range(5)],
        ]:
            for year, period in [
                (year, period) for year in years for period in periods
            ]:
                value = (
                    "100"
                    if series_id in ("FLAT", "IDX4")
                    else f" {rng.gauss(100, 3):.1f}"
                )
                if series_id == "GAPS" and rng.random() < 0.2:
                    value = rng.choice([*EDGE_CASE_VALUES, "1000.5"])
                if rng.random() < 0.9:
                    rows.append(
                        make_observation(
                            series_id, str(year), period, value, **metadata
                        )
                    )
        for _ in range(60):
            key_options = [
                [HEADLINE_SERIES_ID, *EDGE_CASE_IDS],
                ["2011", "2012", *EDGE_CASE_YEARS],
                ["Q01", *EDGE_CASE_PERIODS],
            ]
            fields = [
                rng.choice(options) for options in [*key_options, EDGE_CASE_VALUES]
            ]
            footnotes = rng.choice([None, " ", "P, R "])
            rows.append(make_observation(*fields, footnote_codes=footnotes, **metadata))
    rows += [
        make_observation("TIED", "2011", "Q01", "0.1"),
        make_observation("TIED", "2011", "Q02", "0.2"),
        make_observation("TIED", "2012", "Q01", "0.3"),
        make_observation("WITHHELD", "2011", "Q01", "-"),
        make_observation("WITHHELD", "2012", "Q01", None),
        make_observation("TWICE", "2011", "Q01", "0.0"),
        make_observation("TWICE", "2011", "Q01", "-0.0"),
        make_observation("TWICE", "2011", "Q01", "-"),
        make_observation("FAR", "-2147483648", "Q01", "1"),
        make_observation("FAR", "-1", "Q03", "1"),
        make_observation("FAR", "2147483647", "Q04", "1"),
        make_observation(
            None, "year", "period", "value", 12, source_file=f"v2/pr/{file_name}"
        ),
    ]
    for row in rng.sample(rows, 200):
        row["ingested_at"] = row["released_at"] + timedelta(
            days=rng.choice([-0.3, 7, 40.001])
        )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _series_description_rows() -> list[dict]:
    index_codes = {
        "sector_code": "30",
        "measure_code": "03",
        "duration_code": "3 ",
        "seasonal_code": "U",
    }
    rows = [
        description(
            HEADLINE_SERIES_ID,
            10,
            sector_code="30",
            class_code="6",
            footnote_codes="R, P,X,,R",
        ),
        description(
            HEADLINE_SERIES_ID,
            3,
            sector_code="30",
            class_code="6",
            footnote_codes="R, P,X,,R",
        ),
        description(HEADLINE_SERIES_ID, 9, sector_code="lost"),
        description(
            f" {HEADLINE_SERIES_ID}",
            9,
            sector_code="S",
            measure_code="3",
            footnote_codes="P",
        ),
        *[description(f"IDX{n}", **index_codes) for n in range(5)],
        description("FLAT", **index_codes),
        description(
            "GAPS", 1, duration_code="3", seasonal_code="U", footnote_codes=None
        ),
        description(
            "GAPS", 2, duration_code="3", seasonal_code="U", footnote_codes="  "
        ),
        description("GAPS", 5, duration_code="3", seasonal_code="U", footnote_codes=""),
        description("TIED", sector_code="40", seasonal_code="S", footnote_codes="N"),
        description("BLANK NOTE", footnote_codes="B"),
        description("NO CODES"),
        description("  ", sector_code=""),
        description(None, sector_code="99"),
    ]
    return rows + rows[:2]


def _code_label_rows() -> list[dict]:
    return [
        make_code_label("sector", "30 ", " Works"),
        make_code_label("sector", "30", "Works, renamed"),
        make_code_label("sector", "40", "Withdrawn"),
        make_code_label("sector", "40", None),
        make_code_label("sector", None, "No code"),
        make_code_label("sector", None, "No code"),
        make_code_label("measure", "03", "Yield\xa0"),
        make_code_label("class", "6", "Staff"),
        make_code_label("class", "6", "Staff"),
        make_code_label("duration", "3", "Index"),
        make_code_label("footnote", "P", "Preliminary"),
        make_code_label("footnote", "R", "Revised"),
        make_code_label("footnote", "N", None),
        make_code_label("footnote", "B", "  "),
        make_code_label("seasonal", "S", "Adjusted"),
        make_code_label("period", "Q01", "First quarter"),
    ]


def _column_spec_rows() -> list[dict]:
    specs = [
        ("pr.data.0.Current", "series_id", "string", True),
        ("pr.data.0.Current", "year", "int", True),
        ("pr.data.0.Current", "value", "double", False),
        ("pr.data.0.Current", "value", "int", True),
        ("pr.sector", "sector_code", "date", False),
        ("pr.unseen", "code", "string", True),
    ]
    column_names = ("spec_id", "file_name", "column_name", "data_type", "required")
    return [
        dict(zip(column_names, (spec_id, *spec), strict=True))
        for spec_id, spec in enumerate(specs)
    ]


def _population_json(nation_id: str, population_by_year: dict[int, int]) -> str:
    template = '{{"Nation ID": "{}", "Nation": "Né", "Year": {}, "Population": {}}}'
    return (
        '{"data": ['
        + ", ".join(
            template.format(nation_id, *item) for item in population_by_year.items()
        )
        + "]}"
    )


def _landed_file_rows() -> list[dict]:
    current_tsv = (
        "\n \t\xa0\r\n series_id \tyear\xa0\tperiod\t value\tfootnote_codes\r\n"
        f"{HEADLINE_SERIES_ID} \t2014\tQ01\t 1.5\t\r\n{HEADLINE_SERIES_ID}\t2014\tQ01\t2.5\n"
        f"\t\t\n{HEADLINE_SERIES_ID}\t2030\tQ01\n"
        f"{HEADLINE_SERIES_ID}\t2015\tQ01\t4\tP\textra\t\nIDX0\t2014\tQ01\tNaN\t\t\nIDX0\t2013.5\tQ01\t1\n"
        '\t2014\tQ01\t1\n"quoted\t2014\t\t1e999\nIDX1\t2015\tQ02\t7\rstray'
    )
    return [
        make_landed_file(
            "v1/pr/pr.data.0.Current", current_tsv, BEFORE_SECOND_DELIVERY
        ),
        make_landed_file(
            "v1/pr/pr.data.1.AllData", f"{DATA_HEADER}IDX0\t1999\tQ01\t1\t\n"
        ),
        make_landed_file(
            "v1/pr/pr.series",
            "sector_code\tseries_id\tmeasure_code\n"
            f"30\t{HEADLINE_SERIES_ID}\t03\n30 \t{HEADLINE_SERIES_ID}\n\tIDX0\n9\t\n",
        ),
        make_landed_file("v1/pr/pr.sector", SECTORS_TSV),
        make_landed_file(
            "v1/pr/PR.Sector",
            "SECTOR_CODE\tsector_name\n30\tShouted\n",
            BEFORE_SECOND_DELIVERY,
        ),
        make_landed_file(
            "v1/pr/pr.measure",
            "measure_text\tmeasure_code\tsort no. (new)\n  \t03\t1\n",
        ),
        make_landed_file(
            "v1/pr/pr.txt",
            "  Guide, ed. 2 {a=b}; `x`\n\n\tSee also:\n plain \n",
            BEFORE_SECOND_DELIVERY,
        ),
        make_landed_file("v1/pr/pr.notes[1].txt", "Notes\nbracketed\n"),
        make_landed_file("v1/pr/pr.notes1.txt", "Notes\nplain\n"),
        make_landed_file(
            "v1/pr/_it's {a,b}*-7-é",
            "source_file\tDelivery\tline\tfields\n1\t2\t3\t4\n",
        ),
        make_landed_file(
            "v1/pr/old/pr.data.0.Current", "year\tseries_id\n2014\tIDX0\n"
        ),
        make_landed_file(
            "v1/population.json",
            _population_json("N000000000", {2014: 100, 2015: 0, 2018: 140}),
        ),
        make_landed_file(
            "v1/deep/population.json",
            _population_json("N000000000", {2014: 120}),
            BEFORE_SECOND_DELIVERY,
        ),
        make_landed_file(
            "v1/population.json.bak", _population_json("N000000000", {2014: 999})
        ),
        make_landed_file(
            "v2/pr/pr.data.0.Current",
            f"value\tperiod\tyear\tseries_id\t\n9\tQ01\t2014\t{HEADLINE_SERIES_ID}\tx",
        ),
        make_landed_file(
            "v2/pr/PR.DATA.0.CURRENT",
            f"{DATA_HEADER}{HEADLINE_SERIES_ID}\t2016\tQ01\t99\t\n",
            BEFORE_SECOND_DELIVERY,
        ),
        make_landed_file(
            "v2/pr/pr.series",
            f"SERIES_ID\tsector_code\n{HEADLINE_SERIES_ID}\t30\n",
            BEFORE_SECOND_DELIVERY,
        ),
        make_landed_file(
            "v2/pr/pr.sector", "sector_code\tsector_name\n30\tOther works"
        ),
        make_landed_file("v2/pr/pr.class", "class_code\tCLASS_CODE\n1\t2\n"),
        make_landed_file("v2/pr/pr.period", "period\tperiod_name\r\n"),
        make_landed_file(
            "v3/pr/pr.data.0.Current",
            "series_id\tyear\tvalue\t year\nA\t2014\t1\t2015\n",
        ),
        make_landed_file("v3/pr/pr.sector", ""),
        make_landed_file("v3/pr/pr.footnote", " \n\n\t"),
        make_landed_file("pr/pr.contacts", "Desk\n desk@example.org \n"),
        make_landed_file(
            "pr.data.0.Current", f"{DATA_HEADER}{HEADLINE_SERIES_ID}\t2014\tQ01\t3\t\n"
        ),
        make_landed_file("population.json", _population_json("N7", {2013: 5})),
        make_landed_file(
            "gone/population.json", _population_json("N8", {2016: 50, 2017: -1})
        ),
        *[
            make_landed_file(f"d{n}/population.json", text)
            for n, text in enumerate(EDGE_CASE_DOCUMENTS)
        ],
    ]


def _source_and_request_tables() -> dict[str, list[dict]]:
    population_by_year = {
        2013: 90,
        2014: 100,
        2016: 130,
        2017: 131,
        2018: 140,
        2021: 150,
        2032: 170,
        2044: 200,
    }
    escaped_json = _population_json(
        "N000000000", {2014: 100, 2015: 0, 2018: 140}
    ).replace("é", "\\u00E9")
    documents = {
        10: (
            "v1/population.json",
            [_population_json("N000000000", population_by_year), escaped_json],
        ),
        11: (
            "population.json",
            [_population_json("N7", {2013: 5}).replace("5}", "5.0}")],
        ),
        12: (
            "new/population.json",
            [_population_json("N9", dict.fromkeys(range(2013, 2019), 70))],
        ),
        13: ("never/population.json", []),
        14: ("d1/population.json", ["[1, 2]"]),
        **{
            20 + n: (f"d{n}/population.json", [text])
            for n, text in enumerate(EDGE_CASE_DOCUMENTS)
        },
    }
    v1_url = f"{HOST}/v1/pr/"
    file_names = [
        "pr.data.0.Current",
        "pr.sector",
        "pr.sector",
        "pr&#46;txt",
        "pr.series",
    ]
    file_names += ["new", "late"]
    listing_html = (
        make_links_page(
            *[f"/v1/pr/{name}" for name in file_names],
            "/v1/pr/a/",
            "/v1/",
            "",
            "pr.measure",
        )
        + f'<!-- <a href="/v1/pr/hidden"> --><A title="a > b" HREF = /v1/pr/a/x ><a href="{v1_url}far">'
    )
    return {
        "source_list": [
            make_source(1, "website", v1_url, "v1/pr/"),
            make_source(2, "website", f"{HOST}/v2/pr/", "v2/pr/"),
            make_source(3, "website", f"{HOST}/v3/pr/", "v3/pr/"),
            make_source(4, "website", v1_url, "copy-of-"),
            make_source(5, "website", f"{HOST}/unfetched/", "pr/"),
            make_source(6, "Website", v1_url, "v6/pr/"),
            make_source(7, "api ", f"{HOST}/api", "v7/population.json"),
            *[
                make_source(source_id, "api", f"{HOST}/api?n={source_id}", path)
                for source_id, (path, _) in documents.items()
            ],
        ],
        "listing_pages": [
            make_request(
                v1_url,
                make_links_page("/v1/pr/pr.measure", "/v1/pr/late"),
                minutes=-370,
            ),
            make_request(v1_url, listing_html, minutes=30),
            make_request(
                f"{HOST}/v2/pr/",
                make_links_page("/v2/pr/pr.class", "/v1/pr/a/b/"),
                source_id=2,
            ),
            make_request(
                f"{HOST}/v2/pr/",
                make_links_page("/v2/pr/error"),
                503,
                source_id=2,
                minutes=1,
            ),
            make_request(f"{HOST}/v2/pr/", "", None, source_id=2, minutes=2),
            make_request(
                f"{HOST}/v3/pr/",
                "<p>Upkeep</p>" + make_links_page("/v1/pr/a/b/"),
                source_id=3,
            ),
            make_request(
                f"{v1_url}a/",
                make_links_page("/v1/pr/", "/v1/pr/a/", "/v1/pr/a/b/", "/dead/"),
            ),
            make_request(
                f"{v1_url}a/b/", make_links_page("/v1/pr/a/b/c/", "/v1/pr/a/")
            ),
            make_request(f"{v1_url}a/b/c/", ""),
            make_request(
                f"{v1_url}unlinked/", make_links_page("/v1/pr/"), source_id=99
            ),
        ],
        "file_fetches": [
            make_request(f"{v1_url}pr.data.0.Current", "first", minutes=29.999),
            make_request(f"{v1_url}pr.data.0.Current", "busy", 503, minutes=30),
            make_request(f"{v1_url}pr.data.0.Current", "", minutes=59),
            make_request(f"{v1_url}pr.data.0.Current", "", minutes=90),
            make_request(f"{v1_url}pr.data.0.Current", "first", minutes=90),
            make_request(
                f"{v1_url}pr.data.0.Current",
                f"{DATA_HEADER}É\t2020\tQ01\t1\t\n",
                minutes=90.001,
            ),
            make_request(f"{v1_url}pr.sector", SECTORS_TSV),
            make_request(f"{v1_url}pr.txt", "served once", minutes=61),
            make_request(f"{v1_url}pr.txt", "", None, minutes=62),
            make_request(f"{v1_url}new", "", minutes=31),
            make_request(f"{v1_url}late", "just after midnight", 500, minutes=-355),
        ],
        "api_responses": [
            *[
                make_request(
                    f"{HOST}/api?n={source_id}",
                    body,
                    source_id=source_id,
                    minutes=source_id + offset,
                )
                for source_id, (_, bodies) in documents.items()
                for offset, body in enumerate(bodies)
            ],
            make_request(
                f"{HOST}/api?n=33", _population_json("N9", {2013: 1}), 500, source_id=33
            ),
        ],
    }
